"""Conversations from reply trees.

Messages form trees by their parents. Self-joins that double their reach give
every leaf its path from the root in a logarithmic number of steps. Branches are
ranked by score and each chosen path becomes one formatted conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_root

START, END, LEARNED_ROLE = "<|im_start|>", "<|im_end|>", "assistant"
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.S)
_NODE = ["tree_id", "message_id"]


def escape(text: str) -> str:
    """Put one backslash more inside every ``<|``, so that a text holds no control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Take the backslash of ``escape`` away again."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """One text of all (role, text) turns, and the spans of it that a model learns."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{_escape_role(role or '')}\n", escape(text or "")
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def branches(messages: DataFrame) -> DataFrame:
    """Root-to-leaf paths: ``tree_id``, ``leaf_id``, ``message_id`` and ``above``, the steps up from the leaf.

    A parent that is missing makes its child a root. Parents that form a circle raise ValueError.
    """
    work_root(messages.sparkSession)
    nodes = messages.select(*_NODE, "parent_id")
    known = nodes.select("tree_id", F.col("message_id").alias("up"))
    jumps = (nodes.select(*_NODE, F.col("parent_id").alias("up")).join(known, ["tree_id", "up"], "left_semi")
             .select(*_NODE, "up").checkpoint())
    parents = jumps.select("tree_id", F.col("up").alias("message_id"))
    paths = (nodes.join(parents, _NODE, "left_anti")
             .select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("bigint").alias("above")))
    reach, total = 1, messages.count()
    while not jumps.isEmpty():
        if reach > total:
            raise ValueError("the parents of some messages form a circle")
        higher = paths.join(jumps, _NODE).select("tree_id", "leaf_id", F.col("up").alias("message_id"),
                                                 (F.col("above") + reach).alias("above"))
        paths = paths.unionByName(higher).checkpoint()
        onward = jumps.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("top"))
        jumps = jumps.join(onward, ["tree_id", "up"]).select(*_NODE, F.col("top").alias("up")).checkpoint()
        reach *= 2
    return paths


def format_conversations(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Format the ``best`` branches of each tree, or all, by the mean score of their messages.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``,
    ``text`` and ``score``. Null roles and texts are empty, null scores 0; rows
    without a tree or message id are left out, and of rows that share both the
    least counts. Returns ``tree_id``, ``leaf_id``, ``branch_rank`` (from 1,
    ties by leaf), ``formatted`` and ``loss_spans`` (``start`` and ``end`` in characters).
    """
    rows = F.struct("parent_id", F.coalesce("score", F.lit(0.0)).alias("score"), "role", "text")
    messages = (messages.dropna(subset=_NODE).groupBy(*_NODE).agg(F.min(rows).alias("row"))
                .select(*_NODE, "row.*"))
    paths = branches(messages).join(messages.drop("parent_id"), _NODE)
    turn = F.struct((-F.col("above")).alias("place"), "role", "text")
    grouped = paths.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"), F.collect_list(turn).alias("turns"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))
    chosen = grouped.withColumn("branch_rank", rank).drop("score")
    if best is not None:
        chosen = chosen.where(F.col("branch_rank") <= best)

    def format_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turns([(x["role"], x["text"]) for x in sorted(turns, key=lambda x: x["place"])])
                    for turns in batch.column("turns").to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in spans] for _, spans in made]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in ("tree_id", "leaf_id", "branch_rank")]
                + [pa.array([text for text, _ in made], pa.string()),
                   pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["tree_id", "leaf_id", "branch_rank", "formatted", "loss_spans"])

    ids = ", ".join(f"{name} {chosen.schema[name].dataType.simpleString()}" for name in ("tree_id", "leaf_id"))
    return (chosen.select("tree_id", "leaf_id", "branch_rank", "turns")
            .mapInArrow(format_all, f"{ids}, branch_rank int, formatted string, loss_spans array<struct<start:bigint,end:bigint>>"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What a trainer reads back: ``tree_id``, ``turns`` (``role``, ``text``), ``learned`` (the texts under the loss
    mask) and ``formatted_chars``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        for batch in batches:
            texts, spans = batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column("tree_id"),
                pa.array([[{"role": r, "text": t} for r, t in parse_turns(text)] for text in texts], pa.list_(turn)),
                pa.array([[unescape(text[s["start"]:s["end"]]) for s in own] for text, own in zip(texts, spans)],
                         pa.list_(pa.string())),
                pa.array([len(text) for text in texts], pa.int64())],
                ["tree_id", "turns", "learned", "formatted_chars"])

    kind = formatted.schema["tree_id"].dataType.simpleString()
    return formatted.select("tree_id", "formatted", "loss_spans").mapInArrow(
        read, f"tree_id {kind}, turns array<struct<role:string,text:string>>, learned array<string>, formatted_chars bigint")
