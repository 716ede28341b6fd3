"""Files read piece by piece give the records that reading them whole gives."""

from __future__ import annotations

import gzip
import io
import random
import tempfile
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tabweld.sources import extracts, pieces
from tabweld.sources.folder import read_extract_folder

# Made-up extracts that break lines, quotes and encodings in every way the parser knows.
TRICKY = {
    "quotes.csv": b'Id;Note\n1;"a\nb;""c""\n"\n2;x"y\n3;"open ""\n\n\n4;5"\n6;"q"r"s\n7;8\n' * 3,
    "unclosed.csv": b'Id,Note\n1,"never closed\n2,b\n3,c\n4,d\n',
    "mark.csv": "﻿Id~Ñandú\r\n1~\"é\r\nü\"\r\n\r\n2~ö\r\n".encode(),
    "latin.csv": "Id;Año\n1;ñ\n2;\"ü\n;é\"\n3;á\n".encode("latin-1"),
    "returns.csv": b'Id,B\r1,2\r3,"4\r5"\r6,7\n8,9\r\n10,"11\r12"\r13,14',
    "blank.csv": b"\n\n\nId,B\n\n1,2\n\n",
    "header.csv": b'"Id\nlong",B\n1,2\n3,4\n',
    "one line.csv": b"Id,B",
    "empty.csv": b"",
}


def random_extract(seed: int) -> bytes:
    rng = random.Random(seed)
    return b"Id;B\n" + "".join(rng.choices(['"', '""', ";", "\n", "\r\n", "\r", "ab", "é", "1"], [3, 2, 3, 3, 1, 1, 4, 1, 2], k=400)).encode()


@pytest.fixture(scope="module")
def folder():
    path = Path(tempfile.mkdtemp(prefix="tw-pieces-"))
    for name, data in (TRICKY | {f"random{i}.csv": random_extract(i) for i in range(12)}).items():
        (path / name).write_bytes(data)
    (path / "a.zip").write_bytes(gzip.compress(TRICKY["quotes.csv"]))
    made = io.BytesIO()
    with zipfile.ZipFile(made, "w", zipfile.ZIP_DEFLATED) as archive:
        for name in ("mark.csv", "latin.csv", "empty.csv"):
            archive.writestr(f"in/{name.upper()}", TRICKY[name])
        archive.writestr("leeme.txt", b"no extract")
    (path / "b.zip").write_bytes(made.getvalue())
    (path / "cut.zip").write_bytes(made.getvalue()[:-60])
    (path / "half.zip").write_bytes(gzip.compress(TRICKY["quotes.csv"] * 50)[:-30])
    return str(path)


def rows(df, leave=()):
    return sorted((tuple(map(str, r)) for r in df.select(sorted(set(df.columns) - set(leave))).collect()))


@pytest.mark.parametrize("size", [16, 37, pieces.PIECE_BYTES])
def test_equals_reading_whole_files(spark, folder, size):
    files = read_extract_folder(spark, folder, batch_id=1)
    content = spark.read.format("binaryFile").load(folder).select("path", "content")
    whole = files.join(content, "path")
    planned = pieces.plan(files, size).cache()
    leave = ("error", *(["digest"] if size < 1000 else []))
    assert rows(pieces.catalogue(planned), leave) == rows(extracts.catalogue(spark, whole), leave)
    assert rows(pieces.records(planned)) == rows(extracts.records(spark, whole))
    assert rows(pieces.records(planned, first=2)) == rows(extracts.records(spark, whole, first=2))
    if size == 16:
        assert planned.agg(F.max(F.size("ranges"))).first()[0] > 10


@pytest.mark.parametrize("sep", ["||", '"', "\n", "é", ";"])
def test_given_separators(spark, folder, sep):
    files = read_extract_folder(spark, folder, batch_id=1).withColumn("sep_override", F.lit(sep))
    whole = files.join(spark.read.format("binaryFile").load(folder).select("path", "content"), "path")
    assert rows(pieces.records(pieces.plan(files, 37))) == rows(extracts.records(spark, whole))


def test_long_separators_keep_values():
    text = 'a||b\n"x||y"||\x1f\n"1""\n2"z||3||\n\n||"open\n4'
    assert list(extracts.iter_records(text, "||")) == [["a", "b"], ["x||y", "\x1f"], ['1"\n2z', "3", ""], ["", "open\n4"]]
    for seed in range(50):  # the same rules as for one character
        plain = random_extract(seed).decode()
        found = extracts.iter_records(plain.replace(";", "||"), "||")
        assert [[v.replace("||", ";") for v in r] for r in found] == list(extracts.iter_records(plain, ";")), seed
    assert list(extracts.iter_records('a"b\n\nc', '"')) == [["a", "b"], ["c"]]
