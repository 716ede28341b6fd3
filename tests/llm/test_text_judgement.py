from __future__ import annotations

from pyspark.sql import functions as F

from tabweld.llm import mixing, quality


def test_quality_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    rated = quality.rate_documents(docs, labels.where(~held), F.col("source"), F.col("lang"))
    rows = labels.where(held).join(rated, "doc_id").collect()
    good = [r.accepted for r in rows if r.quality == 1 and r.toxic == 0]
    poor = [r.accepted for r in rows if r.quality == 0]
    toxic = [r.accepted for r in rows if r.toxic == 1]
    assert sum(good) / len(good) > 0.97
    assert sum(poor) / len(poor) < 0.05
    assert sum(toxic) / len(toxic) < 0.15


def test_sites_shift_unclear_documents(spark):
    """Made-up texts: one host holds only junk, so its unclear pages fall below those of a good host."""
    good, junk = "a calm and useful page about rivers", "BUY!! NOW!! $$$ CHEAP!! $$$"
    rows, labels = [], []
    for i in range(400):
        bad = i % 2
        rows.append((i, (junk if bad else good) + f" {i % 7}", "bad.example" if bad else "good.example", "news" if i % 4 < 2 else None))
        labels.append((i, 1 - bad, 0))
    rows += [(1000, "", "bad.example", "news"), (1001, "", "good.example", "news"), (1002, None, None, None), (1003, "", "new.example", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    got = {r.doc_id: r for r in quality.rate_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), F.col("host"), F.col("path")).collect()}
    assert len(got) == len(rows)
    assert all(got[i].accepted == (i % 2 == 0) for i in range(400))
    assert got[1000].site_rate < 0.2 < got[1003].site_rate < 0.8 < got[1001].site_rate
    assert got[1000].posterior < got[1002].posterior < got[1001].posterior


def test_quality_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], "doc_id long, text string, host string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rated = quality.rate_documents(docs, labels, F.col("host"), F.lit(None), least=0.3)
    assert [r.accepted for r in rated.collect()] == [True] * 3
    assert quality.rate_documents(docs.limit(0), labels, F.col("host"), F.lit(None)).count() == 0


def test_mix_meets_targets(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text", "lang", F.lit(1).alias("rate"))
    labelled = docs.where("doc_id % 3 = 0").select("doc_id", F.col("lang").alias("domain"))
    targets = {"en": 0.4, "de": 0.3, "fr": 0.2, "es": 0.1}
    for least in (0.0, 1.0):
        rates = mixing.fit_rates(docs, labelled, targets, least=least)
        rows = docs.select("doc_id", "lang").join(rates, "doc_id").collect()
        assert min(r.rate for r in rows) >= least
        total = sum(r.rate * r.n_tokens for r in rows)
        for name, share in targets.items():
            assert abs(sum(r.rate * r.n_tokens for r in rows if r.lang == name) / total - share) < 0.01
    mixed = mixing.mix(docs, rates)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert len(counts) == docs.count()
    assert all(abs(counts[r.doc_id] - r.rate) < 1 for r in rows)


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "a b c"), (None, "a b")], "doc_id long, text string")
    labelled = spark.createDataFrame([(1, "x"), (2, None), (3, "other")], "doc_id long, domain string")
    rates = mixing.fit_rates(docs, labelled, {"x": 1, "y": 1})
    assert rates.count() == 4
    assert mixing.mix(docs, rates).where("doc_id is null").count() == 1
    assert mixing.fit_rates(docs.limit(0), labelled, {"x": 1, "y": 1}).count() == 0
