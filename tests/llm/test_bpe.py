from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabweld.llm import bpe

# Made-up strings with odd characters, white space and special tokens.
ODD = [
    "",
    " ",
    "a\x1cb  \x85 c\x00",
    "ΣΑΣ ΣΑΣ. İstanbul <|endoftext|>x<|startoftext|> <|end",
    "don't I'LL 12345 ½ ² 日本語 😀👍🏽​zero",
    "a" * 300 + " " + "ha" * 99 + "!" * 77,
    "é ́ Å ﬁ ǅ ẞ",
]


@pytest.fixture(scope="module")
def pair():
    path = bpe.default_vocabulary()
    with open(path, encoding="utf-8") as f:
        return bpe.encoder_for(f.read()), Tokenizer.from_file(path)


def same(pair, text: str) -> None:
    mine, library = pair
    ids, decoded = mine.encode(text)
    wanted = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, np.int32).tolist() == wanted
    assert decoded == library.decode(wanted, skip_special_tokens=False)


def test_odd_texts_equal_the_library(pair):
    rng = random.Random(4)
    for text in ODD + ["".join(rng.choices("abcdeilnorst'<|>s ", k=80)) for _ in range(1500)]:
        same(pair, text)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_any_text_equals_the_library(pair, text):
    same(pair, text)


def test_columns_and_nulls(spark, pair):
    rows = [(1, None, "x"), (2, "", "y"), (2, "The same row", None), (2, "The same row", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    out = bpe.encode(docs)
    assert out.columns == ["doc_id", "text", "token_ids", "decoded"]
    got = sorted((r.doc_id, r.text or "", r.token_ids, r.decoded) for r in out.collect())
    ids = pair[1].encode("The same row", add_special_tokens=False).ids
    assert got[:2] == [(1, "", [], ""), (2, "", [], "")]
    assert [g[2] for g in got[2:]] == [ids, ids]
    again = bpe.decode(out.drop("decoded")).collect()
    assert sorted(r.decoded for r in again) == sorted(g[3] for g in got)
    assert bpe.encode(docs.limit(0)).count() == 0
