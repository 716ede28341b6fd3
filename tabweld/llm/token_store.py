"""Token ids of a corpus in seekable binary files.

A file holds one independent zstandard frame per document, then one skippable
frame with the seek table.  Standard tools can therefore decompress the file,
and a reader that wants a few documents decompresses only their frames.

Layout of the seek table (all numbers little-endian), inside the skippable
frame: for each document its id (int64), the sizes of its frame before and
after compression (uint32 each) and the crc32 of the decompressed bytes
(uint32); then the number of documents (uint32), the width of one token id in
bytes (uint8), the mark ``TOKS`` and a line feed.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabweld.llm.arrow import with_batch_columns
from tabweld.llm.bpe import byte_characters
from tabweld.session import ship_package
from tabweld.sources.tables import materialize

ENTRY = np.dtype([("doc_id", "<i8"), ("packed", "<u4"), ("plain", "<u4"), ("crc32", "<u4")])
MARK = b"TOKS\n"
SKIPPABLE = 0x184D2A50
FILE_TOKENS = 16_000_000  # ids in one file, at most (a longer document gets its own file)
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict[str, tiktoken.Encoding] = {}


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoding_for(spec_text: str) -> tiktoken.Encoding:
    """One encoder for each vocabulary and Python worker."""
    if spec_text not in _encodings:
        spec = json.loads(spec_text)
        byte = {c: b for b, c in byte_characters().items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        _encodings.clear()
        _encodings[spec_text] = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _encodings[spec_text]


def encode(docs: DataFrame, vocabulary: str | None = None, end_id: int = 2, text: str = "text") -> DataFrame:
    """Add ``ids``: the document's token ids and ``end_id``, packed as little-endian integers.

    An id takes two bytes where the vocabulary allows it, else four.  A null
    text counts as empty, so its only id is ``end_id``.
    """
    spec_text = Path(vocabulary or default_vocabulary()).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(spec_text)
    width = id_width(spec_text, end_id)

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoding = encoding_for(shared.value)
        packed = []
        for t in texts:
            ids = encoding.encode(t.as_py() or "", allowed_special="all")
            ids.append(end_id)
            packed.append(np.array(ids, f"<u{width}").tobytes())
        return [pa.array(packed, pa.binary())]

    return with_batch_columns(docs, [text], [T.StructField("ids", T.BinaryType())], compute)


def id_width(spec_text: str, end_id: int) -> int:
    spec = json.loads(spec_text)
    top = max([end_id, *spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])
    return 2 if top < 1 << 16 else 4


def pack_file(rows: list[tuple[int, bytes]], width: int) -> bytes:
    """One file's bytes for documents ``(doc_id, packed ids)``."""
    packer = zstandard.ZstdCompressor(level=1)
    frames = [packer.compress(ids) for _, ids in rows]
    table = np.empty(len(rows), ENTRY)
    table["doc_id"] = [doc for doc, _ in rows]
    table["packed"] = [len(f) for f in frames]
    table["plain"] = [len(ids) for _, ids in rows]
    table["crc32"] = [zlib.crc32(ids) for _, ids in rows]
    tail = table.tobytes() + len(rows).to_bytes(4, "little") + bytes([width]) + MARK
    return b"".join(frames) + SKIPPABLE.to_bytes(4, "little") + len(tail).to_bytes(4, "little") + tail


def unpack_file(content: bytes, wanted: set[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(doc_id, ids before it in the file, ids)``; only wanted frames are decompressed."""
    if content[-len(MARK) :] != MARK:
        raise ValueError("not a token file, or cut short")
    end = len(content) - len(MARK) - 5
    count, width = int.from_bytes(content[end : end + 4], "little"), content[end + 4]
    table = np.frombuffer(content, ENTRY, count, end - count * ENTRY.itemsize)
    unpacker, at, before = zstandard.ZstdDecompressor(), 0, 0
    for doc, packed, plain, crc in table.tolist():
        if wanted is None or doc in wanted:
            ids = unpacker.decompress(content[at : at + packed], max_output_size=plain)
            if zlib.crc32(ids) != crc:
                raise ValueError(f"checksum of document {doc} differs")
            yield doc, before, np.frombuffer(ids, f"<u{width}")
        at += packed
        before += plain // width


def write(encoded: DataFrame, folder: str, width: int = 2, file_tokens: int = FILE_TOKENS) -> None:
    """Write documents with ``doc_id`` and ``ids`` as token files in ascending ``doc_id`` order.

    ``encoded`` is read twice (once to find the ranges), so it should be a
    stored table.  Rows without an id come first.  Spark's own writer commits
    the files, so a lost executor leaves no partial file and any file system
    works.  A file's bytes end in a line feed, which that writer adds.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    total = encoded.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    parts = int(total // width // (file_tokens // 2)) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if rows and size + len(ids) > file_tokens * width:
                    yield pa.RecordBatch.from_arrays([pa.array([pack_file(rows, width)[:-1]])], names=["file"])
                    rows, size = [], 0
                rows.append((doc, ids))
                size += len(ids)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([pack_file(rows, width)[:-1]])], names=["file"])

    ordered = (
        encoded.select(F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long").alias("doc_id"), "ids")
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id", "ids")
    )
    files = ordered.mapInArrow(pack, "file binary").select(F.col("file").cast("string").alias("value"))
    files.write.option("maxRecordsPerFile", 1).text(folder)


def read(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a folder of token files: ``doc_id``, ``start``, ``token_ids``.

    ``start`` counts the ids of all documents before it in the whole corpus.
    With ``doc_ids``, a short list, only those documents are decompressed.
    """
    return _read(spark, folder, doc_ids, "token_ids array<long>", lambda ids: ids.astype(np.int64).tolist())


def read_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, and ``digest``: number and crc32 (over 32-bit ids) of each document's ids."""
    return _read(
        spark, folder, None, "digest struct<n_tokens: long, ids_crc32: long>",
        lambda ids: {"n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())},
    )


def _read(spark: SparkSession, folder: str, doc_ids: list[int] | None, column: str, value) -> DataFrame:
    ship_package(spark)
    wanted = None if doc_ids is None else set(doc_ids)
    files = spark.read.format("binaryFile").load(folder)
    name = column.split()[0]
    out_type = spark.createDataFrame([], column).schema[0].dataType
    arrow = pa.struct([("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]) if isinstance(out_type, T.StructType) else pa.list_(pa.int64())
    fields = ["path", "doc_id", "before", name]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows: list[tuple] = []
                for doc, before, ids in unpack_file(content.as_py(), wanted):
                    rows.append((path, doc, before, value(ids)))
                    if len(rows) == 2000:
                        yield _batch(rows, fields, arrow)
                        rows = []
                if rows:
                    yield _batch(rows, fields, arrow)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = content.as_py()
                end = len(data) - len(MARK) - 5
                count = int.from_bytes(data[end : end + 4], "little")
                table = np.frombuffer(data, ENTRY, count, end - count * ENTRY.itemsize)
                row = [path], [int(table["doc_id"][0])], [int(table["plain"].sum(dtype=np.int64)) // data[end + 4]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in row], names=["path", "first_id", "n_ids"])

    docs = files.select("path", "content").mapInArrow(unpack, f"path string, doc_id long, before long, {column}")
    sizes = files.select("path", "content").mapInArrow(measure, "path string, first_id long, n_ids long")
    # One row per file, so the running sum stays small.  Part names follow the id order.
    earlier = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("file_start"))
    return docs.join(starts, "path").select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), name)


def _batch(rows: list[tuple], fields: list[str], arrow: pa.DataType) -> pa.RecordBatch:
    path, doc, before, value = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(path), pa.array(doc), pa.array(before), pa.array(value, arrow)], names=fields)


def store(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = 2) -> None:
    """Encode documents and write them as token files.

    Null and empty texts become documents that hold only the end id.  Repeated
    ids keep all their rows.  An empty table gives an empty folder.
    """
    spec_text = Path(vocabulary or default_vocabulary()).read_text(encoding="utf-8")
    encoded = encode(docs.select("doc_id", "text"), vocabulary, end_id).select("doc_id", "ids")
    write(materialize(docs.sparkSession, encoded), folder, id_width(spec_text, end_id))
