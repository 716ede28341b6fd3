"""A folder of extract files, written here, consolidated end to end as the command-line run does."""

from __future__ import annotations

import gzip
import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from tabweld.plans.folder_run import FolderRun, consolidate_folder
from tabweld.sources.folder import read_extract_folder
from tabweld.sources.tables import read_table


def _write(folder, name, data: bytes):
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)


def _csv_folder():
    # Made-up extracts for the test, one per reading rule.
    folder = tempfile.mkdtemp(prefix="tw-folder-")
    _write(folder, "a.csv", b"\xef\xbb\xbfId;Nombre\r\n1;Ana\r\n2;Luis\r\n")
    _write(folder, "b.csv", "Id~Nombre\n3~Sofía\n".encode("utf-8"))
    _write(folder, "c.csv", "Id,Nombre\n4,Müller\n".encode("latin-1"))
    _write(folder, "d.csv", b"Solo\nx\n")
    _write(folder, "e.csv", b"Id;Nombre\r\n")
    _write(folder, "f.csv", b"Id,Nombre\n5\n6,Eva,extra\n")
    _write(folder, "g.csv", b"Id,_archivo_origen,Nombre\n7,fake.csv,Rut\n")
    _write(folder, "h.csv", b'Id,Nombre\n8,"Perez, ""Pepe""\nsegunda linea"\n')
    _write(folder, "i.zip", gzip.compress(b"Id,Nombre\n9,Zip\n"))  # dropped: CSV files are present
    return folder


def _zip_folder():
    folder = tempfile.mkdtemp(prefix="tw-folder-")
    _write(folder, "i.zip", gzip.compress(b"Id,Nombre\n9,Gz\n"))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as archive:
        archive.writestr("x.csv", b"Id,Nombre\n10,X\n")
        archive.writestr("y.CSV", b"Id,Nombre\n11,Y\n")
        archive.writestr("z.txt", b"not an extract")
    _write(folder, "j.zip", buf.getvalue())
    _write(folder, "k.zip", os.urandom(64))
    return folder


def _dicts(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    return read_table(spark, base, "dictionaries"), read_table(spark, base, "dictionary_terms")


def test_csv_folder(spark, data_dir):
    dictionaries, terms = _dicts(spark, data_dir)
    run = FolderRun(spark, read_extract_folder(spark, _csv_folder(), batch_id=1), dictionaries, terms)
    cat = {r.origin: r for r in run.blocks.collect()}
    assert "i.zip" not in cat
    assert (cat["a.csv"].sep, cat["a.csv"].encoding, cat["a.csv"].header) == (";", "UTF-8", ["Id", "Nombre"])
    assert cat["b.csv"].sep == "~" and cat["c.csv"].encoding == "ISO-8859-1"
    assert cat["e.csv"].status == "empty" and cat["d.csv"].header == ["Solo"]
    rows = {(r._archivo_origen, r.record_no, r.column_name): r.value for r in run.long().collect()}
    assert rows[("c.csv", 1, "Nombre")] == "Müller"
    assert rows[("b.csv", 1, "Nombre")] == "Sofía"
    assert rows[("f.csv", 1, "Nombre")] is None and rows[("f.csv", 2, "Nombre")] == "Eva"
    assert rows[("g.csv", 1, "Nombre")] == "Rut"
    assert rows[("h.csv", 1, "Nombre")] == 'Perez, "Pepe"\nsegunda linea'
    assert rows[("a.csv", 2, "Nombre")] == "Luis"
    assert not any(origin == "e.csv" for origin, _n, _c in rows)


def test_zip_folder_and_outputs(spark, data_dir):
    dictionaries, terms = _dicts(spark, data_dir)
    out = tempfile.mkdtemp(prefix="tw-out-")
    meta = consolidate_folder(spark, _zip_folder(), dictionaries, terms, out).collect()
    assert meta[0].archivos == 3 and meta[0].filas == 3
    wide = spark.read.parquet(f"{out}/wide_parquet")
    got = {(r._archivo_origen, r.Nombre) for r in wide.collect()}
    assert got == {("i.zip", "Gz"), ("j.zip::x.csv", "X"), ("j.zip::y.CSV", "Y")}
    quarantine = {(r.origin, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert quarantine == {("k.zip", "corrupt")}
    parts = sorted(f for f in os.listdir(f"{out}/wide_csv/batch_id=0") if f.startswith("part-"))
    whole = b"".join(open(f"{out}/wide_csv/batch_id=0/{f}", "rb").read() for f in parts)
    assert whole.decode("utf-8-sig").splitlines() == ["_archivo_origen;Id;Nombre", "i.zip;9;Gz", "j.zip::x.csv;10;X", "j.zip::y.CSV;11;Y"]
    assert whole.startswith(b"\xef\xbb\xbf")
    lines = spark.read.text(f"{out}/metadata_json").filter(F.col("value").startswith("METADATA::")).count()
    assert lines == 1
