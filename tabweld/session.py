"""Make the package importable by the session's Python workers.

Arrow UDFs and ``mapInArrow`` functions refer to this package's modules by
name, so every executor's Python workers must be able to import it.  On a
cluster it is usually shipped with ``--py-files``; :func:`ship_package`
does the same from inside a running session, once per SparkContext, by
zipping the package's sources and adding the archive with ``addPyFile``.
"""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).resolve().parent
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    archive = Path(tempfile.mkdtemp(prefix="tabweld-pkg-")) / "tabweld.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(_PACKAGE_DIR.rglob("*.py")):
            zf.write(path, Path("tabweld") / path.relative_to(_PACKAGE_DIR))
    sc.addPyFile(str(archive))
    _shipped.add(key)
