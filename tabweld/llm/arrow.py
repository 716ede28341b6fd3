"""Helpers to add Python-computed columns to a DataFrame batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabweld.session import ship_package


_kept: dict[str, object] = {}


def kept(key: str, make: Callable[[], object]) -> object:
    """What ``make`` gives, made once per process; only the newest such object is held."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def free() -> None:
    """Give up what earlier tasks of this process kept, so that memory does not add up over stages."""
    _kept.clear()
    pa.default_memory_pool().release_unused()


def with_batch_columns(
    df: DataFrame,
    inputs: list[str],
    added: list[T.StructField],
    compute: Callable[..., list[pa.Array]],
    reuse: bool = False,
) -> DataFrame:
    """Append columns computed from each Arrow batch of ``inputs``.

    ``compute`` gets one Arrow array per input column and returns one array
    per added field.  All other columns pass through unchanged.  A column
    that already has the name of an added field is replaced.  With ``reuse``, what
    ``compute`` has :func:`kept` stays for later tasks of its kind; other tasks free it first.
    """
    ship_package(df.sparkSession)
    names = {f.name.lower() for f in added}
    kept = [c for c in df.columns if c.lower() not in names]
    # Inputs travel under private names, so they survive even when replaced.
    carried = df.select(*[df[c] for c in kept], *[df[c].alias(f"__in{i}") for i, c in enumerate(inputs)])
    n_kept = len(kept)
    schema = T.StructType(carried.schema.fields[:n_kept] + added)
    out_names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not reuse:
            free()
        for batch in batches:
            arrays = batch.columns[:n_kept] + compute(*batch.columns[n_kept:])
            yield pa.RecordBatch.from_arrays(arrays, names=out_names)

    return carried.mapInArrow(run, schema)
