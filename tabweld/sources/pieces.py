"""Read extract files piece by piece, however large one file is.

A large CSV file is cut into byte ranges, an archive into its members, and each of
these pieces is read as a stream by a task of its own.  No row or task holds a whole file.

Where a range begins, a quoted value may still be open, and only the file's earlier
ranges tell.  So files are read twice.  The first pass notes for each range what it
would leave open, and how many records begin in it, for both cases.  Following these notes from
the start of the file gives every range its true case and first record number.  The
second pass then parses each range by itself; a record belongs to the range in which it
begins.  Both passes read each line with the rules of :mod:`tabweld.sources.extracts`.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweld.sources import extracts as X
from tabweld.sources.stores import open_input
from tabweld.sources.tables import materialize

PIECE_BYTES = 64 << 20

FILE = "batch_id long, file_id long, file_name string, path string, uploaded_us long, given_sep string"
PIECE = f"{FILE}, origin string, container string, member int, start long, stop long, error string"
NOTES = f"{PIECE}, n_bytes long, utf8 boolean, sep string, digest string, left_open array<boolean>, begun array<long>"
BLOCK = (
    f"{FILE}, origin string, container string, member int, n_bytes long, encoding string, sep string, header array<string>, "
    "header_key string, n_records long, status string, error string, digest string, "
    "ranges array<struct<start:bigint,stop:bigint,is_open:boolean,first_no:bigint>>"
)
RECORD = "batch_id long, file_id long, file_name string, origin string, header_key string, record_no long, fields array<string>"


@contextmanager
def _opened(piece: dict) -> Iterator[BinaryIO]:
    """The bytes of a piece's file or archive member as a stream, without a byte-order mark."""
    with open_input(piece["path"]) as raw:
        if piece["container"] == "csv":
            stream = io.BufferedReader(raw, 1 << 20)
        elif piece["container"] == "gzip":
            stream = io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)
        else:
            archive = zipfile.ZipFile(raw)
            stream = io.BufferedReader(archive.open(archive.infolist()[piece["member"]]), 1 << 20)
        yield stream


def _after_mark(stream: BinaryIO) -> int:
    """Skip a byte-order mark; returns where the text begins."""
    if stream.peek(len(X.UTF8_BOM)).startswith(X.UTF8_BOM):
        return len(stream.read(len(X.UTF8_BOM)))
    return 0


def _to_first_line(stream: BinaryIO, start: int) -> int:
    """Go to the first line that begins at ``start`` or later; returns its place."""
    if not start:
        return _after_mark(stream)
    stream.seek(start - 1)
    return start - 1 + len(stream.readline())


def _map_rows(df: DataFrame, make: Callable[[dict], Iterator[dict]], schema: str) -> DataFrame:
    """Turn each row into any number of rows, a batch at a time."""
    arrow = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (made for batch in batches for row in batch.to_pylist() for made in make(row))
        while some := list(islice(rows, X.OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(some, schema=arrow)

    return df.mapInArrow(run, schema)


def _dealt(rows: DataFrame, n_bytes: DataFrame) -> DataFrame:
    """Deal rows to tasks of about the same size, so that small files share a task."""
    total = n_bytes.agg(F.sum(n_bytes.columns[0])).first()[0] or 0
    return rows.repartition(max(total // PIECE_BYTES + 1, 2 * rows.sparkSession.sparkContext.defaultParallelism))


# -- pieces --------------------------------------------------------------------


def _archive_pieces(file: dict) -> list[dict]:
    """One piece for gzip bytes, else one for each ``.csv`` member of the archive."""
    try:
        with open_input(file["path"]) as raw:
            gzipped = raw.read(2) == X.GZIP_MAGIC
            if gzipped:
                return [file | {"origin": file["file_name"], "container": "gzip", "start": 0}]
            raw.seek(0)
            members = enumerate(zipfile.ZipFile(raw).infolist())
            return [
                file | {"origin": f"{file['file_name']}::{m.filename}", "container": "zip_member", "member": i, "start": 0}
                for i, m in members if m.filename.lower().endswith(".csv")
            ]
    except Exception as exc:  # damaged archives raise many kinds of errors
        return [file | {"origin": file["file_name"], "container": "corrupt", "error": f"{type(exc).__name__}: {exc}"}]


def pieces(files: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Cut files ``(batch_id, file_id, file_name, path, size_bytes, uploaded_at)`` into pieces.

    A column ``sep_override`` may fix the separator.
    """
    given = F.col("sep_override") if "sep_override" in files.columns else F.lit(None).cast("string")
    own = files.select(
        "batch_id", "file_id", "file_name", "path", F.unix_micros("uploaded_at").alias("uploaded_us"), given.alias("given_sep"), "size_bytes"
    )
    last = F.greatest(F.col("size_bytes") - 1, F.lit(0))
    plain = own.where(F.col("file_name").endswith(".csv")).withColumn("start", F.explode(F.sequence(F.lit(0), last, F.lit(piece_bytes))))
    plain = plain.withColumns({
        "origin": F.col("file_name"), "container": F.lit("csv"), "member": F.lit(None).cast("int"),
        "stop": F.col("start") + piece_bytes, "error": F.lit(None).cast("string"),
    })
    zipped = own.where(F.col("file_name").endswith(".zip")).drop("size_bytes")
    inside = _map_rows(zipped, _archive_pieces, PIECE)
    return plain.select(inside.columns).unionByName(inside)


# -- first pass: what each piece leaves open --------------------------------------


class Quotes:
    """Tells whether a line leaves a quoted value open, as the csv module reads it.

    A quote opens a value only at its start, and two quotes inside one stand for a quote.
    """

    def __init__(self, sep: str):
        self.none = any(c in sep for c in '"\r\n')  # then nothing can be quoted
        forms = {sep.encode(), sep.encode("latin-1", "ignore")} - {b""}
        s = b"(?:%b)" % b"|".join(map(re.escape, forms))
        rest = b"[^%b]*+" % re.escape(sep.encode()) if len(sep.encode()) == 1 else b"(?:(?!%b).)*+" % s
        closing = b'(?:[^"]|"")*+"' + rest
        value = b'(?:"%b|(?!")%b)' % (closing, rest)
        more = b"(?:%b%b)*+" % (s, value)
        self.closed = re.compile(value + more, re.DOTALL), re.compile(closing + more, re.DOTALL)

    def open_after(self, line: bytes, is_open: bool) -> bool:
        if b'"' not in line or self.none:
            return is_open
        return self.closed[is_open].fullmatch(line) is None


def _is_utf8(line: bytes) -> bool:
    try:
        return line.isascii() or bool(line.decode())
    except UnicodeDecodeError:
        return False


def _noted(piece: dict) -> Iterator[dict]:
    if piece["error"] is not None:
        yield piece
        return
    try:
        with _opened(piece) as stream:
            at = _after_mark(stream)
            first = stream.readline()
            sep = piece["given_sep"] or X.separator(first)
            quotes, digest, utf8, size, left, begun = Quotes(sep), hashlib.sha256(), True, 0, [False, True], [0, 0]
            lines = chain([first], stream)
            if piece["start"]:
                at, lines = _to_first_line(stream, piece["start"]), stream
            elif at:
                digest.update(X.UTF8_BOM)
                size = at
            for line in lines:
                if piece["stop"] is not None and at >= piece["stop"]:
                    break
                at += len(line)
                size += len(line)
                digest.update(line)
                utf8 = utf8 and _is_utf8(line)
                for part in line.splitlines():
                    if part:
                        begun[0] += not left[0]
                        begun[1] += not left[1]
                    if b'"' in part:
                        now = quotes.open_after(part, left[0])
                        left = [now, now if left[0] == left[1] else quotes.open_after(part, left[1])]
        yield piece | {"n_bytes": size, "utf8": utf8, "sep": sep, "digest": digest.hexdigest(), "left_open": left, "begun": begun}
    except Exception as exc:  # damaged bytes raise many kinds of errors
        yield piece | {"error": f"{type(exc).__name__}: {exc}"}


# -- the plan of each block -----------------------------------------------------------


def _lines(stream: BinaryIO, encoding: str, place: list[int]) -> Iterator[str]:
    """Decoded lines, ending where the csv module ends them.

    ``place`` moves on when the last part of a line is handed out.
    """
    for line in stream:
        text = line.decode(encoding)
        if "\r" in text.removesuffix("\n").removesuffix("\r"):
            *parts, text = io.StringIO(text, newline="")
            yield from parts
        place[0] += len(line)
        yield text


def _planned(block: dict) -> Iterator[dict]:
    """Follow a block's notes from its start: encoding, header, and the true case of every range."""
    notes = sorted(block.pop("notes") or [], key=lambda n: n["start"] or 0)
    if block["error"] is not None:
        yield block | {"status": "corrupt", "container": "corrupt", "origin": block["file_name"]}
        return
    encoding = "UTF-8" if all(n["utf8"] for n in notes) else "ISO-8859-1"
    ranges, is_open, number = [], False, 0
    for n in notes:
        ranges.append({"start": n["start"], "stop": n["stop"], "is_open": is_open, "first_no": number})
        number += n["begun"][is_open]
        is_open = n["left_open"][is_open]
    with _opened(block) as stream:
        _after_mark(stream)
        first = next(filter(None, X.record_reader(_lines(stream, encoding, [0]), notes[0]["sep"])), [])
    header = [name.strip() for name in first]
    digests = [n["digest"] for n in notes]
    yield block | {
        "n_bytes": sum(n["n_bytes"] for n in notes), "encoding": encoding, "sep": notes[0]["sep"], "header": header, "header_key": X.header_key(header),
        "n_records": max(0, number - 1), "status": "ok" if number > 1 else "empty", "ranges": ranges,
        "digest": digests[0] if len(digests) == 1 else hashlib.sha256("".join(digests).encode()).hexdigest(),
    }


def plan(files: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """One row per block of the files: what it holds, and the byte ranges in which to parse it.

    A file with a damaged part is one corrupt block.  ``digest`` is that of the block's bytes, or of
    its ranges' digests if it has several.
    """
    spark = files.sparkSession
    found = _dealt(pieces(files, piece_bytes), files.select("size_bytes"))
    noted = materialize(spark, _map_rows(found, _noted, NOTES))
    file = [c.split()[0] for c in FILE.split(", ")]
    bad = noted.where("error is not null").groupBy(*file).agg(F.min("error").alias("error"))
    good = noted.where("error is null").join(bad.select("file_id"), "file_id", "left_anti")
    notes = F.collect_list(F.struct("start", "stop", "n_bytes", "utf8", "sep", "digest", "left_open", "begun")).alias("notes")
    blocks = good.groupBy(*file, "origin", "container", "member").agg(notes).withColumn("error", F.lit(None).cast("string"))
    blocks = blocks.unionByName(bad, allowMissingColumns=True)
    return _map_rows(blocks, _planned, BLOCK)


def catalogue(planned: DataFrame) -> DataFrame:
    """The plan as a block catalogue (see :func:`tabweld.sources.extracts.catalogue`)."""
    return planned.withColumn("uploaded_at", F.timestamp_micros("uploaded_us")).drop("uploaded_us", "given_sep", "path", "member", "ranges")


# -- second pass: records -----------------------------------------------------------------


def _parsed(piece: dict, first: int | None) -> Iterator[dict]:
    number, width, stop = piece["first_no"], len(piece["header"]), piece["stop"] or float("inf")
    own = {k: piece[k] for k in ("batch_id", "file_id", "file_name", "origin", "header_key")}
    with _opened(piece) as stream:
        place = [_to_first_line(stream, piece["start"])]
        lines, is_open = _lines(stream, piece["encoding"], place), piece["is_open"]
        quotes = Quotes(piece["sep"])
        while is_open and place[0] < stop and (line := next(lines, None)) is not None:  # a record that began earlier
            is_open = quotes.open_after(line.rstrip("\r\n").encode(piece["encoding"]), True)
        reader = X.record_reader(lines, piece["sep"])
        while place[0] < stop and (fields := next(reader, None)) is not None:
            if fields:
                if first is not None and number > first:
                    return
                if number:
                    yield own | {"record_no": number, "fields": X.shape_record(fields, width)}
                number += 1


def records(planned: DataFrame, first: int | None = None) -> DataFrame:
    """One row per data record, as :func:`tabweld.sources.extracts.records` gives them.

    Every range is parsed by a task of its own.  With ``first``, only so many records of each block are read.
    """
    ranges = planned.where("status = 'ok'").select(
        "batch_id", "file_id", "file_name", "path", "origin", "container", "member", "encoding", "sep", "header", "header_key", F.inline("ranges")
    )
    if first is not None:
        ranges = ranges.where(F.col("first_no") <= first)
    return _map_rows(_dealt(ranges, planned.select("n_bytes")), partial(_parsed, first=first), RECORD)
