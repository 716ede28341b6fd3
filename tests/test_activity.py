"""Files consolidated by their own report, and the activity tables built from them."""

from __future__ import annotations

import random
from datetime import datetime

from pyspark.sql import functions as F
from tabweld.operators import queue as Q
from tabweld.operators import run_reports as R


def test_ranks_do_not_depend_on_reused_exchanges(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(300_000).select((F.col("id") % 3).alias("k"), F.hash("id").alias("t"), "id")
        ranked = Q.rank_within(rows, "k", [F.col("t"), F.col("id")], partitions=16)
        assert ranked.groupBy("k").agg(F.count_distinct("rank").alias("n"), F.max("rank").alias("top")).where("n <> 100000 or top <> 100000").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_draft_dictionary(spark):
    blocks = spark.createDataFrame(
        [("r", 1, "a", ["Fecha", "Código", "_archivo_origen"]), ("r", 2, "b", ["fecha", "Fecha.1", "Zeta"]), ("r", 3, "c", ["Fecha", "***"])],
        "report string, file_id long, origin string, header array<string>",
    )
    got = sorted((r.pos, r.term, r.norm, r.n_blocks, round(r.share, 3)) for r in R.draft_dictionary(blocks).collect())
    assert got == [(0, "Fecha", "fecha", 3, 1.0), (1, "Código", "codigo", 1, 0.333), (2, "Zeta", "zeta", 1, 0.333)]


SEEN = ["HOSP_Code", "NumeroEpisodio", "IDPaciente", "RutPaciente", "FechaNacimiento", "SexoPaciente", "FechaAtencion"]
ASKED = ["HOSP_Code", "TipoProfesionalAten", "NroEpisodio"]
