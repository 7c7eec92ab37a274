"""Token ids from a tokenizer file, encoding each distinct word once per worker.

Byte-pair encoding never merges across the places where the file's own split
rule cuts a text. Texts are cut at spaces that are sure to be such places, the
distinct parts of a block are looked up or encoded, and the ids of every text
are gathered from them. They are those of the whole text.
"""

from __future__ import annotations

import array
import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tessera.llm.words import blocks

ID_BYTES = 4
_SPACES = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: White space at the start or end, or three in a row: their split depends on what follows.
_UNSURE = rf"\A{_SPACES}|{_SPACES}\z|{_SPACES}{{3}}"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + "".join(
    chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))
_STOPS = ".,;:!?"
#: A word of Latin letters with closing punctuation: two pieces under any of the split rules.
_PLAIN = re.compile(f"([{_LETTERS}]+)([{_STOPS}]*)")


class Encoder:
    """Encodes texts to unsigned 32-bit ids.

    ``max_words`` bounds the words remembered by a worker; results don't depend on it.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._max_words = max_words
        self._known: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        # texts that spell out one of the file's own tokens are encoded whole
        self._tokens = "|".join(re.escape(token["content"]) for token in rules.get("added_tokens") or ())
        split = rules.get("pre_tokenizer") or {}
        first = (split.get("pretokenizers") or [{}])[0]
        self._spaced = rules.get("normalizer") is None and split.get("type") == "ByteLevel" \
            and split.get("use_regex", True) and not split.get("add_prefix_space")
        self._spaceless = first.get("behavior") == "Removed" and bool(first.get("invert"))
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._alphabet = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in f" \n{_LETTERS}{_STOPS}"}
        self._stops: dict[str, bytes] = {"": b""}

    def _whole(self, text: str) -> bytes:
        return array.array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece of the split rule."""
        return array.array("I", [x.id for x in self._model.tokenize(piece.translate(self._alphabet))]).tobytes()

    def _part(self, part: str) -> bytes:
        """Ids of a part, which keeps its leading space or line end if that counts."""
        lead = part[:1] if self._spaced and part[:1] in (" ", "\n") else ""
        plain = _PLAIN.fullmatch(part, len(lead))
        if not plain:
            return self._whole(part)
        word, stops = plain.groups()
        if stops not in self._stops:
            self._stops[stops] = self._piece(stops)
        if lead == "\n":
            return self._piece(lead) + self._piece(word) + self._stops[stops]
        key = lead + word
        if not stops or key not in self._known:
            self._known[key] = self._piece(key.lower() if self._spaceless else key)
        return self._known[key] + self._stops[stops]

    def _parts(self, texts: pa.Array) -> pa.ListArray:
        if self._spaceless:
            return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n")
        return pc.split_pattern(marked, "\0")

    def _gather(self, texts: pa.Array) -> Iterator[np.ndarray]:
        parts = self._parts(texts)
        words = parts.flatten().dictionary_encode()
        distinct, known = words.dictionary.to_pylist(), self._known
        if len(known) > self._max_words:
            known.clear()
        for part in distinct:
            if part not in known:
                known[part] = self._part(part)
        ids = [known[part] for part in distinct]
        table = np.frombuffer(b"".join(ids), dtype="<u4")
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // ID_BYTES
        first = np.cumsum(size) - size
        code = words.indices.to_numpy()
        each = size[code]
        ends = np.concatenate([[0], np.cumsum(each)])
        out = table[np.repeat(first[code] - ends[:-1], each) + np.arange(ends[-1])]
        cuts = ends[parts.offsets.to_numpy() - parts.offsets[0].as_py()]
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield out[start:end]

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each whole text in turn; null and empty texts have none."""
        for block in blocks(pc.fill_null(texts.cast(pa.string()), "")):
            sure = np.full(len(block), self._spaceless)
            if self._spaced:
                odd = pc.or_(pc.match_substring_regex(block, _UNSURE), pc.match_substring(block, "\0"))
                sure = ~odd.to_numpy(zero_copy_only=False)
            if self._tokens:
                spelt = pc.match_substring_regex(block, self._tokens, ignore_case=self._spaceless)
                sure &= ~spelt.to_numpy(zero_copy_only=False)
            gathered = self._gather(block.filter(pa.array(sure)))
            for i, easy in enumerate(sure):
                yield next(gathered) if easy else np.frombuffer(self._whole(block[i].as_py()), dtype="<u4")


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    return Encoder(path)
