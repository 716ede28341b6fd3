"""Scalar rules and the block parser, on small rows built here (odd ones included)."""

from __future__ import annotations

import gzip
import io
import tracemalloc
import zipfile

import pytest
from tabweld.functions.similarity import ratio
from tabweld.sources.extracts import open_container, parse_block, shape_record, sniff


@pytest.mark.parametrize(
    "a, b, score",
    [
        ("nombreestablecimiento", "nombreestablecimento", 0.9756),
        ("hospcode", "hospcod", 0.9333),
        ("prevision", "previsionn", 0.9474),
        ("numeroepisodio", "numerodeepisodio", 0.9333),
    ],
)
def test_fuzzy_scores(a, b, score):
    assert ratio(a, b) == pytest.approx(score, abs=1e-4)


def test_sniff_separator_priority_and_bom():
    enc, sep, text = sniff(b"\xef\xbb\xbfa;b~c\r\n1;2\r\n")
    assert (enc, sep) == ("UTF-8", "~") and not text.startswith("\ufeff")
    assert sniff(b"a;b\n")[1] == ";"
    assert sniff(b"a|b\n")[1] == ","
    # A Latin-1 byte anywhere makes the whole block ISO-8859-1.
    assert sniff("a,b\nñ,1\n".encode("latin-1"))[0] == "ISO-8859-1"


@pytest.mark.parametrize("last, encoding", [("ñ".encode(), "UTF-8"), (b"\xf1", "ISO-8859-1")])
def test_a_large_block_is_not_held_as_text(last, encoding):
    data = b"a;b\n" + "ñandú;€\n".encode() * (1 << 20) + last + b";1\n"
    tracemalloc.start()
    found, _, header, records = parse_block(data)
    n = sum(1 for _ in records)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (found, header, n) == (encoding, ["a", "b"], (1 << 20) + 1)
    assert most < len(data) / 2


def test_parse_quotes_ragged_and_blank_lines():
    data = b'h1,h2,h3\n"a,1","say ""hi""","two\nlines"\n\nshort\nx,,y,extra\n  ,"",z\n'
    enc, sep, header, records = parse_block(data)
    rows = [shape_record(r, len(header)) for r in records]
    assert header == ["h1", "h2", "h3"]
    assert rows == [
        ["a,1", 'say "hi"', "two\nlines"],
        ["short", None, None],
        ["x", None, "y"],
        ["  ", None, "z"],
    ]


def test_header_only_and_empty_blocks():
    assert list(parse_block(b"a;b\r\n")[3]) == []
    enc, sep, header, records = parse_block(b"")
    assert header == [] and list(records) == []


def test_containers():
    csv_bytes = b"a,b\n1,2\n"
    assert open_container("x.csv", csv_bytes) == [("x.csv", "csv", csv_bytes, None)]
    gz = open_container("x.zip", gzip.compress(csv_bytes))
    assert gz == [("x.zip", "gzip", csv_bytes, None)]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("m1.csv", csv_bytes)
        z.writestr("m2.CSV", b"c\n3\n")
        z.writestr("leeme.txt", b"ignored")
    members = open_container("j.zip", buf.getvalue())
    assert [(o, c) for o, c, _d, _e in members] == [("j.zip::m1.csv", "zip_member"), ("j.zip::m2.CSV", "zip_member")]
    # Random bytes and a truncated archive are corrupt (made-up bytes for the test).
    assert open_container("k.zip", b"\x00\x01garbage")[0][1] == "corrupt"
    assert open_container("t.zip", buf.getvalue()[:40])[0][1] == "corrupt"
    assert open_container("g.zip", gzip.compress(csv_bytes)[:12])[0][1] == "corrupt"


def test_parsing_holds_one_file_at_a_time():
    import tracemalloc

    import pyarrow as pa

    from tabweld.sources import extracts

    text = "a;b;c\n" + "12345;;x\n" * 60_000
    files = pa.RecordBatch.from_pylist([{"batch_id": 1, "file_id": i, "file_name": f"{i}.csv", "content": text.encode()} for i in range(12)])
    tracemalloc.start()
    n = 0
    for batch in extracts._record_batches(iter([files])):
        assert batch.column("fields")[0].as_py() == ["12345", None, "x"]
        n += batch.num_rows
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 12 * 60_000
    assert peak < 5 * len(text)


def test_memory_does_not_grow_with_a_file(spark):
    import tracemalloc

    from tabweld.sources import extracts

    text = b"a;b\n" + b"".join(b"%d;%s\n" % (i, b"\xc3\xb1" * 500) for i in range(30_000))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr("m.csv", text)
    contents = [("a.csv", text), ("b.zip", gzip.compress(text, 0)), ("c.zip", packed.getvalue()), ("d.csv", b"")]
    rows = [(1, i, name, bytearray(content)) for i, (name, content) in enumerate(contents)]
    files = spark.createDataFrame(rows, "batch_id long, file_id long, file_name string, content binary").coalesce(1)
    given = extracts._parse_input(files).toArrow().to_batches(max_chunksize=1)
    tracemalloc.start()
    found = [row for batch in extracts._catalogue_batches(iter(given)) for row in batch.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(f["file_id"], f["container"], f["n_bytes"], f["n_records"]) for f in found] == [
        (0, "csv", len(text), 30_000), (1, "gzip", len(text), 30_000), (2, "zip_member", len(text), 30_000), (3, "csv", 0, 0)
    ]
    assert peak < len(text) / 2
    last = extracts.records(spark, files).where("record_no = 30000").select("file_id", "fields").collect()
    assert [tuple(r) for r in last] == [(i, ["29999", "ñ" * 500]) for i in range(3)]
