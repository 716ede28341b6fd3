"""Upload reports against plain loops over the same files."""

from __future__ import annotations

import datetime as dt
import re
import pytest

from tabweld.operators import uploads as U
from tabweld.plans.run import ConsolidationRun
from tabweld.sources.extracts import open_container, parse_block, shape_record
from tabweld.sources.tables import read_table

SETS = ["sf0.001", "odd"]


def opened(f):
    """``(origin, header, records)`` of each block; None for a file that cannot be opened."""
    found = []
    for origin, _, data, _ in open_container(f["file_name"], f["content"]):
        if data is None:
            return None
        _, _, header, records = parse_block(data)
        found.append((origin, header, [shape_record(r, len(header)) for r in records]))
    return found


T0 = dt.datetime(2025, 3, 1, 9)


def made(spark, data_dir, rows):
    """A run over files made up for the test: ``(batch, name, hours, selected, content)``."""
    files = [(i, b, n, T0 + dt.timedelta(hours=h), i, T0, len(c), s, c) for i, (b, n, h, s, c) in enumerate(rows)]
    schema = "file_id long, batch_id long, file_name string, uploaded_at timestamp, upload_pos int, modified_at timestamp, size_bytes long, selected boolean, content binary"
    base = f"{data_dir}/sf0.001"
    return ConsolidationRun(spark, spark.createDataFrame(files, schema), read_table(spark, base, "dictionaries"), read_table(spark, base, "dictionary_terms"))


def test_losses_of_made_up_files(spark, data_dir):
    run = made(spark, data_dir, [
        (1, "a.csv", 0, True, b"A;B\n1;2\n1;2\n;3\n"),
        (1, "a.zip", 0, True, b"PK broken"),
        (1, "a.csv", 1, True, b"A,B,_archivo_origen\n1,2,x\n3,,x\n,3,x\n4,4,x\n4,4,x\n"),
        (2, "b.csv", 0, False, b"A;B\n1;2\n"),
        (2, "b.csv", 1, True, b"A;B\n1;2\n5;6\n"),
    ])
    got = {r.file_id: tuple(r)[3:] for r in U.skipped_upload_losses(run).collect()}
    assert got == {1: (False, None, None), 2: (True, 5, 3), 4: (True, 2, 2)}
