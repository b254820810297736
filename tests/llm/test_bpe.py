"""Byte-level BPE against the reference library, and as a round trip."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import bpe, queries

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
# Made-up texts with odd characters.
TEXTS = [None, "", " ", "it's  two\n\n words \t", "<|endoftext|>", "日本語とemoji 😀👩‍👩‍👧", "\x00\x1c\x85　x", "a" * 700, "ab ab ab", "1234567 ½ é é", "don't" * 40]


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_the_library(spark, library):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    encoded = docs.select("text", bpe.encode(docs["text"], PATH).alias("ids"))
    for row in encoded.select("text", "ids", bpe.decode(encoded["ids"], PATH).alias("back")).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]) == (row["text"] or "").encode()


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=60), max_size=5))
def test_any_text_survives_the_round_trip(library, texts):
    coder = bpe.coder(PATH)
    ids = coder.encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [library.encode_ordinary(t) for t in texts]
    assert coder.decode(ids) == [t.encode() for t in texts]


def test_long_sequences_are_decoded_in_parts(monkeypatch):
    monkeypatch.setattr(bpe, "QUERY_TOKENS", 7)
    coder = bpe.coder(PATH)
    texts = ["one two three four five six seven eight nine ten", "", "x y"]
    assert coder.decode(coder.encode(texts)) == [t.encode() for t in texts]


def test_an_unknown_id_is_an_error():
    with pytest.raises(ValueError):
        bpe.coder(PATH).decode([np.array([99_999_999], "<u4").tobytes()])


def test_documents_give_counts_and_digests(spark, tmp_path, library):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.document_token_ids(spark, str(tmp_path)).collect()}
    assert {i: r["n_tokens"] for i, r in found.items()} == {i: len(library.encode_ordinary(t or "")) for i, t in rows}
