"""Token files, packing and the word-wise encoder, against the tokenizers library."""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import packing, token_codes
from tessera.llm.queries import BYTE_BPE, WORD_BPE
from tessera.llm.tokenise import encoder

TEXTS = [None, "", " ", "a\n\n\nb", "a \n b", "  x   y ", "it's  the\tend\r\n", "\0 a\0b", "É. ÿes!, d'or x,y ,a <|endoftext|>", "a<|endoftext|>b <|ENDOFTEXT|> <unk> c",
         "\x1c a", "a　 b", "word " * 5000, "same", "same"]


def _file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@functools.cache
def _library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def _direct(path: str, texts) -> list[list[int]]:
    tokenizer = _library(path)
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\t aéB,.'s1%"), st.characters(exclude_categories=["Cs"])))))
def test_encoder_matches_library(name, texts):
    path = _file(name)
    assert [x.tolist() for x in encoder(path)(pa.array(texts, pa.string()))] == _direct(path, texts)


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_texts_that_spell_out_tokens(name):
    """Made-up texts with the file's own tokens give the ids of the plain library call."""
    path = _file(name)
    for token in _library(path).get_added_tokens_decoder().values():
        texts = [f"a{token.content}b", token.content * 2, f"say {token.content.upper()} now", "plain words"]
        assert [x.tolist() for x in encoder(path)(pa.array(texts))] == _direct(path, texts)


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2 ** 32 - 1)), max_size=1500))
@settings(max_examples=60, deadline=None)
def test_codes_round_trip(ids):
    codes = token_codes.pack(np.array(ids, np.uint32))
    assert token_codes.unpack(codes).tolist() == ids
    assert [token_codes.token_at(codes, i) for i in range(len(ids))] == ids


def test_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_codes, "SEGMENT_TOKENS", 100)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").repartition(4)
    token_codes.write_token_files(docs, f"{tmp_path}/tokens", _file(BYTE_BPE), 2)
    rows = sorted(token_codes.read_documents(spark, f"{tmp_path}/tokens").collect())
    start = 0
    for (i, ids), row in zip(enumerate(_direct(_file(BYTE_BPE), TEXTS)), rows, strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids) + 1)
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 2]
        start += row.n_tokens


def test_packing(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS * 20)), "doc_id bigint, text string")
    rows = packing.pack_documents(docs, _file(WORD_BPE), 1, capacity=64).toPandas()
    size = [len(ids) + 1 for ids in _direct(_file(WORD_BPE), TEXTS * 20)]
    assert rows.groupby("doc_id")["length"].sum().tolist() == size
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]] and own["length"].sum() <= 64
    assert rows["sequence_id"].nunique() <= sum(size) / 64 + 2


def test_packing_fills_sequences_across_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    docs = spark.range(600).selectExpr("id AS doc_id", "'' AS text")
    rows = packing.pack_documents(docs, _file(WORD_BPE), 1, capacity=32).toPandas()
    assert sorted(rows["doc_id"]) == list(range(600))
    assert not rows.duplicated(["sequence_id", "offset"]).any()
    assert rows["sequence_id"].nunique() == 19


@given(st.lists(st.integers(1, 50), max_size=200))
@settings(max_examples=60, deadline=None)
def test_best_fit_takes_the_tightest_bin(lengths):
    bins, _ = packing.best_fit_decreasing(np.array(lengths, np.int64), 50)
    room: list[int] = []
    for i in np.argsort(-np.array(lengths, np.int64), kind="stable"):
        fits = [left for left in room if left >= lengths[i]]
        if bins[i] == len(room):
            assert not fits
            room.append(50)
        else:
            assert room[bins[i]] == min(fits)
        room[bins[i]] -= lengths[i]
