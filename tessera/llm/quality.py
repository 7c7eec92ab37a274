"""Line-first quality rules, in DataFrame functions only.

Every line is judged by itself: lines of navigation, boilerplate or broken
punctuation are removed. A document goes if it fails the base rules on length
and repetition, or if too many of its words went with the removed lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document goes if the removed lines held more than this share of its words.
MAX_REMOVED_SHARE = 0.5
#: A line has at most this many marks and symbols a word; menus, price lists and shouting have more.
MAX_MARKS_PER_WORD = 0.3
#: Lines this long are kept without closing punctuation; shorter ones are titles, links and buttons.
OPEN_LINE_WORDS = 12
_WORD = r"[^\x20\x09-\x0D]+"
_MARK = r"[#*$%&|<>!?;:=/\\{}\[\]~^_+@]"
_CLOSED = r"[.!?:;…。！？][\"'”’»)\]]*[\x20\x09-\x0D]*$"
#: Phrases that only page furniture has.
BOILERPLATE = ("all rights reserved", "cookie policy", "accept cookies", "accept all cookies", "privacy policy",
               "terms of service", "terms of use", "enable javascript", "subscribe to our newsletter")


def good_line(line: Column, words: Column) -> Column:
    """Whether a line of so many words reads as running text; lines without words do, so that paragraphs stay apart."""
    closed = (words >= OPEN_LINE_WORDS) | line.rlike(_CLOSED)
    marks = F.regexp_count(line, F.lit(_MARK)) <= MAX_MARKS_PER_WORD * words
    furniture = (words < OPEN_LINE_WORDS) & F.lower(line).rlike("|".join(BOILERPLATE))
    return (words == 0) | (closed & marks & ~furniture)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Judge every whole ``text``; null has no words and fails.

    Returns ``doc``, the input row as it came, ``cleaned`` (the text without
    its failed lines), ``kept``, ``base_failed`` and the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``: words
    in runs of three that the text has twice or more, which are told apart by
    64-bit hashes.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    step1 = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.split(text, "\n").alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"))
    step2 = step1.select("doc", "n_symbols", "lines", F.transform(
        "lines", lambda line: F.regexp_extract_all(line, F.lit(_WORD), F.lit(0))).alias("line_words"))

    def words_of(place: Column) -> Column:
        return F.size(F.get("line_words", place))

    step3 = step2.select(
        "doc", "n_symbols", F.flatten("line_words").alias("words"),
        F.filter("lines", lambda line, i: words_of(i) > 0).alias("worded"),
        F.filter(F.transform("lines", lambda line, i: F.struct(line.alias("line"), words_of(i).alias("words"))),
                 lambda x: good_line(x["line"], x["words"])).alias("good"))
    step4 = step3.select(
        "doc", "n_symbols", "words", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.array_join("good.line", "\n").alias("cleaned"),
        F.aggregate("good.words", F.lit(0), lambda total, n: total + n).alias("left"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("bigint").alias("n_dup_lines"))
    counts = ["doc", "cleaned", "n_words", "word_chars", "n_symbols", "n_dup_lines", "left"]

    def run_key(word: Column, place: Column) -> Column:
        key = F.xxhash64(word, F.get("words", place + 1), F.get("words", place + 2))
        return F.struct(key.alias("key"), place.cast("bigint").alias("place"))

    runs = F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))
    step5 = step4.select(*counts, F.sort_array(F.transform(runs, run_key)).alias("runs"))

    def same(run: Column, other: Column) -> Column:
        return F.coalesce(run["key"] == F.get("runs", other)["key"], F.lit(False))

    again = F.filter("runs", lambda run, i: same(run, i + 1) | same(run, i - 1))
    step6 = step5.select(*counts, F.sort_array(F.transform(again, lambda run: run["place"])).alias("starts"))
    covered = F.transform("starts", lambda start, i: F.least(
        F.lit(3).cast("bigint"), F.coalesce(F.get("starts", i + 1) - start, F.lit(3).cast("bigint"))))
    repeated = F.aggregate(covered, F.lit(0).cast("bigint"), lambda total, n: total + n)
    step7 = step6.select(*counts, repeated.alias("n_repeat_words"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough = F.col("left") >= (1 - MAX_REMOVED_SHARE) * F.col("n_words")
    # a generator's output can't be pushed down, so a filter on it doesn't repeat the steps above
    return step7.select(F.inline(F.array(F.struct(
        "doc", "cleaned", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & enough).alias("kept")))))
