from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tabweld.llm import token_store
from tabweld.sources.tables import materialize, scratch_dir


@pytest.fixture(scope="module")
def texts():
    return {i: ("word " * (i * 7 % 90) + f"<|endoftext|> no. {i} é\x85  'll  ") for i in range(0, 400, 2)} | {-5: None, 7: ""}


def test_round_trip_in_id_order(spark, texts):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in texts.items()], "doc_id long, text string, ids string").repartition(5)
    folder = scratch_dir(spark, "test-tokens")
    encoded = materialize(spark, token_store.encode(docs).select("doc_id", "ids"))
    token_store.write(encoded, folder, file_tokens=2000)
    assert spark.read.format("binaryFile").load(folder).count() > 3
    library, start = Tokenizer.from_file(token_store.default_vocabulary()), 0
    got = {r.doc_id: r for r in token_store.read(spark, folder).collect()}
    assert len(got) == len(texts)
    for i in sorted(texts):
        ids = library.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].token_ids) == (start, ids)
        start += len(ids)
    some = token_store.read(spark, folder, [7, 12]).collect()
    assert {r.doc_id: (r.start, r.token_ids) for r in some} == {i: (got[i].start, got[i].token_ids) for i in (7, 12)}


def test_damage_is_noticed():
    content = bytearray(token_store.pack_file([(1, b"\x01\x00\x02\x00"), (2, b"\x03\x00")], 2))
    assert [(d, b, i.tolist()) for d, b, i in token_store.unpack_file(bytes(content))] == [(1, 0, [1, 2]), (2, 2, [3])]
    with pytest.raises(ValueError, match="cut short"):
        list(token_store.unpack_file(bytes(content[:-3])))
    content[-12] ^= 1  # a stored checksum
    with pytest.raises(ValueError):
        list(token_store.unpack_file(bytes(content)))


def test_empty_table(spark):
    folder = scratch_dir(spark, "test-tokens")
    token_store.store(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert token_store.read_digests(spark, folder).count() == 0
