"""Open uploaded extracts and parse them into header and record rows.

Uploaded files live as raw bytes in a table (one row per file).  A file is
opened by its real container, not by its extension: a ``.csv`` file is one
block, a ``.zip`` file holding gzip bytes is one block, a real ZIP archive
yields one block per ``.csv`` member, and anything that cannot be opened is
reported as a single ``corrupt`` row.  Each block is then sniffed
(encoding, separator) and parsed with double-quote CSV rules.

Spark has no reader for CSV held in a binary column, nor codecs for ZIP
archives, so this step runs as a ``mapInArrow`` over Arrow batches of file
rows: each task decompresses and parses the files it already holds, and
emits either one catalogue row per block or one row per data record.  Files
reach a task's Python in parts and are read as streams, so it never holds a
large file in memory.  All later work (mapping, gating, merging, union) is
plain DataFrame code.
"""

from __future__ import annotations

import codecs
import csv
import gzip
import hashlib
import io
import json
import logging
import sys
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from typing import BinaryIO, TextIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

csv.field_size_limit(sys.maxsize)
log = logging.getLogger(__name__)

UTF8_BOM = b"\xef\xbb\xbf"
GZIP_MAGIC = b"\x1f\x8b"

# Rows handed to Python per Arrow batch are capped by bytes, because rows
# carry files.  Only applied when the session has no value.
ARROW_BATCH_BYTES = str(4 * 1024 * 1024)
OUTPUT_BATCH_ROWS = 1024
SNIFF_BYTES = 1 << 20
READ_BYTES = 1 << 16
PART_BYTES = 1 << 20  # of a file's bytes that one row hands to Python
HELD_BYTES = 4 << 20  # of a file's bytes that a task keeps in memory

BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("container", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("sep", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("header_key", T.StringType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("digest", T.StringType()),
        T.StructField("uploaded_us", T.LongType()),
    ]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("header_key", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)

BLOCK_ARROW = pa.schema(
    [
        ("batch_id", pa.int64()),
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("origin", pa.string()),
        ("container", pa.string()),
        ("n_bytes", pa.int64()),
        ("encoding", pa.string()),
        ("sep", pa.string()),
        ("header", pa.list_(pa.string())),
        ("header_key", pa.string()),
        ("n_records", pa.int64()),
        ("status", pa.string()),
        ("error", pa.string()),
        ("digest", pa.string()),
        ("uploaded_us", pa.int64()),
    ]
)

RECORD_ARROW = pa.schema(
    [
        ("batch_id", pa.int64()),
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("origin", pa.string()),
        ("header_key", pa.string()),
        ("record_no", pa.int64()),
        ("fields", pa.list_(pa.string())),
    ]
)


def block_streams(file_name: str, file: BinaryIO) -> list[tuple[str, str, Callable[[], BinaryIO]]]:
    """The blocks ``(origin, container, open)`` of one uploaded file; ``open`` reads a block from its start.

    ``.csv`` is one block as is.  ``.zip`` starting with the gzip magic is
    gzip whatever its name; any other ``.zip`` is read as a ZIP archive whose
    ``.csv`` members (any case) are blocks in archive order.
    """

    def rewound() -> BinaryIO:
        file.seek(0)
        return file

    if not file_name.endswith(".zip"):
        return [(file_name, "csv", rewound)]
    if rewound().read(2) == GZIP_MAGIC:
        return [(file_name, "gzip", lambda: gzip.GzipFile(fileobj=rewound(), mode="rb"))]
    archive = zipfile.ZipFile(file)
    members = [m for m in archive.infolist() if m.filename.lower().endswith(".csv")]
    return [(f"{file_name}::{m.filename}", "zip_member", partial(archive.open, m)) for m in members]


def open_container(file_name: str, content: bytes) -> list[tuple[str, str, bytes | None, str | None]]:
    """Split one uploaded file into blocks ``(origin, container, bytes, error)``.

    A file that cannot be opened gives one ``corrupt`` block with no bytes.
    """
    try:
        return [(origin, container, start().read(), None) for origin, container, start in block_streams(file_name, io.BytesIO(content))]
    except Exception as exc:  # each codec raises its own kinds of errors on damaged bytes
        return [(file_name, "corrupt", None, f"{type(exc).__name__}: {exc}")]


def read_through(stream: BinaryIO, digest: bool = False) -> tuple[int, str, str | None]:
    """Size, encoding and (if asked for) SHA-256 of a block, read a part at a time.

    A block is UTF-8 when all of it decodes as UTF-8, else ISO-8859-1.
    """
    decoder, found, size, total = codecs.getincrementaldecoder("utf-8")(), "UTF-8", 0, hashlib.sha256()
    while True:
        part = stream.read(SNIFF_BYTES)
        size += len(part)
        if digest:
            total.update(part)
        if found == "UTF-8":
            try:
                decoder.decode(part, final=not part)
            except UnicodeDecodeError:
                found = "ISO-8859-1"
        if not part:
            return size, found, total.hexdigest() if digest else None


def sniff(data: bytes) -> tuple[str, str, str]:
    """Return ``(encoding, separator, text)`` of a block.

    A leading UTF-8 byte-order mark is dropped.  The block is UTF-8 when all
    of it decodes as UTF-8, else ISO-8859-1.  The separator is looked for in
    the first line only, with priority ``~`` then ``;``, else ``,``.
    """
    encoding = read_through(io.BytesIO(data))[1]
    return encoding, separator(io.BytesIO(data).readline()), data.removeprefix(UTF8_BOM).decode(encoding)


def separator(first_line: bytes) -> str:
    """The separator that a block's first line shows."""
    return next((s for s in "~;" if s.encode() in first_line), ",")


def record_reader(lines: Iterator[str], sep: str) -> Iterator[list[str]]:
    """Records of text lines; takes no more lines than the records asked for need.

    The csv module reads separators of one character.  A longer one follows the same
    rules here.  With a separator that holds a quote or a line break nothing can be
    quoted: every line is a record.
    """
    if any(c in sep for c in '"\r\n'):
        return (line.rstrip("\r\n").split(sep) if line.strip("\r\n") else [] for line in lines)
    if len(sep) == 1:
        return csv.reader(lines, delimiter=sep, quotechar='"', doublequote=True, strict=False)
    return _long_separated(lines, sep)


def _long_separated(lines: Iterator[str], sep: str) -> Iterator[list[str]]:
    for line in lines:
        text, at, fields = line.rstrip("\r\n"), 0, []
        while text and at >= 0:
            value = ""
            if text.startswith('"', at):
                at += 1
                while (end := text.find('"', at)) < 0 or text.startswith('""', end):
                    if end >= 0:
                        value, at = value + text[at : end + 1], end + 2
                        continue
                    value += text[at:] + line[len(line.rstrip("\r\n")) :]
                    line = next(lines, None)
                    if line is None:
                        break
                    text, at = line.rstrip("\r\n"), 0
                value, at = (value + text[at:end], end + 1) if end >= 0 else (value, len(text))
            cut = text.find(sep, at)
            fields.append(value + (text[at:cut] if cut >= 0 else text[at:]))
            at = cut + len(sep) if cut >= 0 else -1
        yield fields


def iter_records(text: str | TextIO, sep: str) -> Iterator[list[str]]:
    """Yield the non-blank records of ``text`` (double-quote quoting, quoted line breaks kept)."""
    lines = io.StringIO(text, newline="") if isinstance(text, str) else text
    return filter(None, record_reader(lines, sep))


def parse_stream(stream: BinaryIO, encoding: str, sep_override: str | None = None) -> tuple[str, list[str], Iterator[list[str]]]:
    """The separator, header and data records of a block whose encoding is known.

    ``sep_override`` replaces the sniffed separator when the caller fixes one.
    """
    first = stream.readline()
    sep = sep_override or separator(first)
    stream.seek(len(UTF8_BOM) if first.startswith(UTF8_BOM) else 0)
    records = iter_records(io.TextIOWrapper(io.BufferedReader(stream, READ_BYTES), encoding, newline=""), sep)
    header = [name.strip() for name in next(records, [])]
    return sep, header, records


def parse_block(data: bytes, sep_override: str | None = None) -> tuple[str, str, list[str], Iterator[list[str]]]:
    """Sniff a block and return ``(encoding, sep, header, data_records)``."""
    encoding = read_through(io.BytesIO(data))[1]
    return encoding, *parse_stream(io.BytesIO(data), encoding, sep_override)


def header_key(header: list[str]) -> str:
    """Key naming an exact header (names, order and case): blocks with equal keys map alike."""
    return hashlib.sha256(json.dumps(header, ensure_ascii=False).encode("utf-8")).hexdigest()


def shape_record(fields: list[str], width: int) -> list[str | None]:
    """Cut or pad a record to the header width; empty fields become null."""
    out: list[str | None] = [f if f != "" else None for f in fields[:width]]
    if len(out) < width:
        out.extend([None] * (width - len(out)))
    return out


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The files of batches, one at a time, with ``content`` as a binary stream.

    A long file comes in several rows, all but the last marked by ``goes_on``.  Its bytes wait on
    disk, so that a task's memory does not depend on how large a file is.
    """
    content = None
    for batch in batches:
        names = [name for name in batch.schema.names if name != "content"]
        for i in range(batch.num_rows):
            content = content or tempfile.SpooledTemporaryFile(HELD_BYTES)
            if (part := batch.column("content")[i].as_buffer()) is not None:
                content.write(part)
            file = {name: batch.column(name)[i].as_py() for name in names}
            if not file.get("goes_on"):
                with content:
                    yield file | {"content": content}
                content = None


def _blocks(file: dict, digest: bool = False) -> list[tuple]:
    """``(origin, container, open, size, encoding, digest, error)`` of a file's blocks, all read through once.

    A file with a damaged part is one ``corrupt`` block that cannot be opened.
    """
    try:
        return [(*block, *read_through(block[2](), digest), None) for block in block_streams(file["file_name"], file["content"])]
    except Exception as exc:  # each codec raises its own kinds of errors on damaged bytes
        return [(file["file_name"], "corrupt", None, None, None, None, f"{type(exc).__name__}: {exc}")]


def _catalogue_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: dict[str, list] = {name: [] for name in BLOCK_ARROW.names}

    def add(**values):
        for key in rows:
            rows[key].append(values.get(key))

    for file in _files(batches):
        own = {k: file.get(k) for k in ("batch_id", "file_id", "file_name", "uploaded_us")}
        for origin, container, start, n_bytes, encoding, digest, error in _blocks(file, digest=True):
            base = own | {"origin": origin, "container": container}
            if start is None:
                log.warning("batch %s: file %s (%s) cannot be opened: %s", file["batch_id"], file["file_id"], file["file_name"], error)
                add(**base, status="corrupt", error=error)
                continue
            sep, header, records = parse_stream(start(), encoding, file.get("sep_override"))
            n_records = sum(1 for _ in records)
            add(**base, n_bytes=n_bytes, encoding=encoding, sep=sep, header=header,
                header_key=header_key(header), n_records=n_records, status="ok" if n_records > 0 else "empty",
                digest=digest)
        if len(rows["origin"]) >= OUTPUT_BATCH_ROWS:
            yield pa.RecordBatch.from_pydict(rows, schema=BLOCK_ARROW)
            rows = {name: [] for name in BLOCK_ARROW.names}
    if rows["origin"]:
        yield pa.RecordBatch.from_pydict(rows, schema=BLOCK_ARROW)


def _record_batch(rows: dict[str, list], values: list[str], ends: list[int]) -> pa.RecordBatch:
    """Records whose fields lie one after the other in ``values``; empty ones become null."""
    cells = pa.array(values, pa.string())
    fields = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pc.if_else(pc.equal(cells, ""), pa.scalar(None, pa.string()), cells))
    return pa.RecordBatch.from_arrays([*(pa.array(rows[f.name], f.type) for f in RECORD_ARROW if f.name != "fields"), fields], schema=RECORD_ARROW)


def _record_batches(batches: Iterator[pa.RecordBatch], first: int | None = None) -> Iterator[pa.RecordBatch]:
    rows: dict[str, list] = {name: [] for name in RECORD_ARROW.names if name != "fields"}
    values, ends = [], [0]
    for file in _files(batches):
        for origin, _container, start, _size, encoding, _digest, _error in _blocks(file):
            if start is None:
                continue
            _sep, header, records = parse_stream(start(), encoding, file.get("sep_override"))
            width = len(header)
            own = {k: file[k] for k in ("batch_id", "file_id", "file_name")} | {"origin": origin, "header_key": header_key(header)}
            for record_no, fields in enumerate(islice(records, first), start=1):
                for name, value in own.items():
                    rows[name].append(value)
                rows["record_no"].append(record_no)
                values += fields[:width]
                values += [""] * (width - len(fields))
                ends.append(len(values))
                if len(ends) > OUTPUT_BATCH_ROWS:
                    yield _record_batch(rows, values, ends)
                    rows = {name: [] for name in rows}
                    values, ends = [], [0]
    if len(ends) > 1:
        yield _record_batch(rows, values, ends)


def _limit_arrow_batches(spark: SparkSession) -> None:
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) in (None, "", str(2**31 - 1)):
        spark.conf.set(key, ARROW_BATCH_BYTES)


def _parse_input(files: DataFrame, with_upload_time: bool = False) -> DataFrame:
    """The columns the parser reads; ``sep_override`` (optional) fixes the separator per file.

    The catalogue carries each file's upload time through (as microseconds),
    so no join back to the file table is needed.  A long file is cut into
    several rows, which stay together and in order.
    """
    size = F.coalesce(F.length("content"), F.lit(0))
    starts = F.explode(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(PART_BYTES))).alias("_start")
    files = files.select("*", starts)
    part = F.substring("content", F.col("_start") + 1, F.lit(PART_BYTES)).alias("content")
    cols = [F.col("batch_id"), F.col("file_id"), F.col("file_name"), part, (F.col("_start") + PART_BYTES < size).alias("goes_on")]
    if "sep_override" in files.columns:
        cols.append(F.col("sep_override"))
    if with_upload_time and "uploaded_at" in files.columns:
        cols.append(F.unix_micros("uploaded_at").alias("uploaded_us"))
    return files.select(*cols)


def catalogue(spark: SparkSession, files: DataFrame) -> DataFrame:
    """One row per block of the given files: container, bytes, encoding, separator, header, record count.

    ``files`` needs ``batch_id, file_id, file_name, content``.  Corrupt
    containers give one row with status ``corrupt``; blocks without data
    records have status ``empty``.  The catalogue is small (headers only),
    so later joins against it are cheap.
    """
    _limit_arrow_batches(spark)
    blocks = _parse_input(files, with_upload_time=True).mapInArrow(_catalogue_batches, BLOCK_SCHEMA)
    return blocks.withColumn("uploaded_at", F.timestamp_micros("uploaded_us")).drop("uploaded_us")


def records(spark: SparkSession, files: DataFrame, first: int | None = None) -> DataFrame:
    """One row per data record of every readable block: ``fields`` cut or padded to the header width.

    Empty fields are null; ``record_no`` counts data records from 1 in
    block order, blank lines skipped.  ``header_key`` names the block's
    header, so records find their column plan by (batch, header) without
    any per-block lookup.  With ``first``, reading a block ends after so many
    records.
    """
    _limit_arrow_batches(spark)
    return _parse_input(files).mapInArrow(partial(_record_batches, first=first), RECORD_SCHEMA)


def usable_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks that hold at least one data record."""
    return blocks.filter(F.col("status") == "ok")
