"""Map block headers onto their batch dictionary, gate blocks, and report drift.

The unit of work is the *header signature*: a distinct (dictionary, header)
pair.  Thousands of blocks exported from one report share a handful of
signatures, so mapping, fuzzy matching and the core gate run once per
signature and are joined back to blocks by the signature key.

Per header position, in order of precedence:

* ``alias``      the position's key equals the norm of an alias term,
* ``normalized`` the key equals the norm of a core, recommended or order term
                 (the later one in that sequence wins),
* ``original``   otherwise; the final name is the name without ``.<digits>``,
* ``fuzzy(S)``   core terms still missing take, one to one and in core
                 order, the best remaining ``original`` position when its
                 Ratcliff/Obershelp score is at least 0.94 and leads the
                 runner-up by at least 0.02.

The key of a position is the norm of its suffix-stripped name, so a name
with two suffixes (``X.1.2``) loses both.

Fuzzy candidates are found without forming every (term, position) pair:
a term meets only positions whose key length lies in the band its score
floor allows, then a Levenshtein bound prunes further; both are lossless.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabweld.functions.names import norm_name, strip_suffix
from tabweld.functions.similarity import may_reach, ratio_udf
from tabweld.operators.dictionary import KIND_RANK

LINEAGE = "_archivo_origen"
FUZZY_THRESHOLD = 0.94
FUZZY_MARGIN = 0.02
# Pairs below this score can neither win nor spoil a winner's margin.
FUZZY_RELEVANT = 0.9
NEAR_MISS_FLOOR = 0.8

FUZZY_SCHEMA = T.StructType(
    [
        T.StructField("sig", T.StringType()),
        T.StructField("core_column", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("reason", T.StringType()),
    ]
)


def signature_key(dict_id: Column, header_key: Column) -> Column:
    """Stable key of a (dictionary, header) pair from the header's key; order and case matter."""
    return F.sha2(F.concat_ws("|", dict_id, header_key), 256)


def alias_map(terms: DataFrame) -> DataFrame:
    """(dict_id, norm) -> alias target; the later alias wins on equal norms."""
    return (
        terms.filter(F.col("kind") == "alias")
        .groupBy("dict_id", F.col("term_norm").alias("key"))
        .agg(F.max_by("target", "pos").alias("alias_target"))
    )


def canonical_map(terms: DataFrame) -> DataFrame:
    """(dict_id, norm) -> canonical term over core, recommended and order terms (later wins)."""
    rank = F.create_map(*[x for k, v in KIND_RANK.items() for x in (F.lit(k), F.lit(v))])
    return (
        terms.filter(F.col("kind").isin(*KIND_RANK))
        .withColumn("_seq", rank[F.col("kind")] * 1_000_000 + F.col("pos"))
        .groupBy("dict_id", F.col("term_norm").alias("key"))
        .agg(F.max_by("term", "_seq").alias("canonical"))
    )


def _greedy_fuzzy(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One-to-one assignment of missing core terms (core order) to candidate positions."""
    for pairs in groups:
        sig = pairs["sig"].iloc[0]
        taken: set[int] = set()
        out = []
        for (core_pos, term), cand in pairs.sort_values(["core_pos", "pos"]).groupby(
            ["core_pos", "term"], sort=True
        ):
            scored = [(s, p) for s, p in zip(cand["score"], cand["pos"]) if p not in taken]
            if not scored:
                continue
            # Highest score first; equal scores keep the lower position first.
            scored.sort(key=lambda sp: (-sp[0], sp[1]))
            best, best_pos = scored[0]
            second = scored[1][0] if len(scored) > 1 else 0.0
            if best < FUZZY_THRESHOLD or (best - second) < FUZZY_MARGIN:
                continue
            taken.add(best_pos)
            out.append((sig, term, int(best_pos), float(best), f"fuzzy({best:.2f})"))
        yield pd.DataFrame(out, columns=FUZZY_SCHEMA.fieldNames())


@dataclass
class HeaderMapping:
    """Header mapping of every usable block, computed once per signature.

    ``blocks``     usable blocks with batch_id, file_id, origin, dict_id, sig, n_records
    ``sigs``       distinct signatures: sig, dict_id, header
    ``positions``  per signature and position: original, base, key, final, reason,
                   plus reason0/final0 (before the fuzzy step)
    ``fuzzy``      per signature, the fuzzy pairs taken
    ``gate``       per signature: matched, total, ratio, accepted
    ``pairs``      scored candidate pairs (score >= 0.8) for near-miss reports
    """

    blocks: DataFrame
    sigs: DataFrame
    positions: DataFrame
    fuzzy: DataFrame
    gate: DataFrame
    pairs: DataFrame
    rules: DataFrame

    def block_positions(self) -> DataFrame:
        """One row per usable block and mapped position."""
        return self.blocks.join(self.positions, "sig")

    def block_gate(self) -> DataFrame:
        return self.blocks.join(self.gate, "sig")

    def accepted_blocks(self) -> DataFrame:
        return self.block_gate().filter("accepted")

    def accepted_positions(self) -> DataFrame:
        accepted_sigs = self.gate.filter("accepted").select("sig")
        return self.blocks.join(accepted_sigs, "sig", "left_semi").join(self.positions, "sig")


Keep = Callable[[DataFrame], DataFrame]


def _same(df: DataFrame) -> DataFrame:
    return df


def map_headers(
    usable: DataFrame, batch_dict: DataFrame, rules: DataFrame, terms: DataFrame, keep: Keep = _same
) -> HeaderMapping:
    """Map every usable block (catalogue rows with status ``ok``) onto its batch dictionary.

    ``batch_dict`` gives ``batch_id -> dict_id``; ``rules`` and ``terms``
    come from :mod:`tabweld.operators.dictionary` (``terms`` with norms).
    ``keep`` is applied to the small intermediate tables that later steps
    read several times (for example, saving them to the checkpoint folder).
    """
    blocks = (
        usable.join(batch_dict.select("batch_id", "dict_id"), "batch_id")
        .withColumn("sig", signature_key(F.col("dict_id"), F.col("header_key")))
    )
    blocks = keep(blocks)
    sigs = blocks.select("sig", "dict_id", "header").dropDuplicates(["sig"])
    return map_signatures(blocks.drop("header"), sigs, rules, terms, keep)


def first_pass(sigs: DataFrame, terms: DataFrame) -> DataFrame:
    """Alias and normalised mapping of every position of the given signatures.

    Columns: sig, dict_id, pos, original, base, key, reason0, final0.
    """
    positions = (
        sigs.select("sig", "dict_id", F.posexplode("header").alias("pos", "original"))
        .filter(F.col("original") != LINEAGE)
        .withColumn("base", strip_suffix("original"))
        .withColumn("key", norm_name("base"))
    )
    aliases = F.broadcast(alias_map(terms))
    canon = F.broadcast(canonical_map(terms))
    return (
        positions.join(aliases, ["dict_id", "key"], "left")
        .join(canon, ["dict_id", "key"], "left")
        .withColumn(
            "reason0",
            F.when(F.col("alias_target").isNotNull(), "alias")
            .when(F.col("canonical").isNotNull(), "normalized")
            .otherwise("original"),
        )
        .withColumn("final0", F.coalesce("alias_target", "canonical", "base"))
        .drop("alias_target", "canonical")
    )


def map_signatures(
    blocks: DataFrame, sigs: DataFrame, rules: DataFrame, terms: DataFrame, keep: Keep = _same
) -> HeaderMapping:
    positions0 = first_pass(sigs, terms)

    core_terms = F.broadcast(
        terms.filter(F.col("kind") == "core").select(
            "dict_id", F.col("pos").alias("core_pos"), F.col("term"), F.col("term_norm")
        )
    )
    present = positions0.select("sig", F.col("final0").alias("term")).distinct()
    missing = (
        sigs.select("sig", "dict_id")
        .join(core_terms, "dict_id")
        .join(present, ["sig", "term"], "left_anti")
    )
    candidates = positions0.filter(F.col("reason0") == "original").select(
        "sig", "pos", "original", "key", F.length("key").alias("_len")
    )
    # Length band: ratio >= 0.8 needs 2*min(la, lb) >= 0.8*(la + lb), i.e. lb in
    # [ceil(2*la/3), floor(3*la/2)].  Each missing term is listed under every length in
    # its band and meets only candidates of those lengths: no pair outside the band is formed.
    term_len = F.length("term_norm")
    banded = missing.withColumn(
        "_len",
        F.explode(F.sequence(F.ceil(term_len * 2 / 3).cast("int"), F.floor(term_len * 3 / 2).cast("int"))),
    )
    pairs = (
        banded.join(candidates, ["sig", "_len"])
        .drop("_len")
        .filter(may_reach(F.col("term_norm"), F.col("key"), NEAR_MISS_FLOOR))
        .withColumn("score", ratio_udf(F.col("term_norm"), F.col("key")))
        .filter(F.col("score") >= NEAR_MISS_FLOOR)
    )
    fuzzy = (
        pairs.filter(F.col("score") >= FUZZY_RELEVANT)
        .select("sig", "core_pos", "term", "pos", "score")
        .groupBy("sig")
        .applyInPandas(_greedy_fuzzy, FUZZY_SCHEMA)
    )

    positions = (
        positions0.join(
            fuzzy.select("sig", "pos", F.col("core_column").alias("_fz_final"), F.col("reason").alias("_fz_reason")),
            ["sig", "pos"],
            "left",
        )
        .withColumn("final", F.coalesce("_fz_final", "final0"))
        .withColumn("reason", F.coalesce("_fz_reason", "reason0"))
        .drop("_fz_final", "_fz_reason")
    )
    positions = keep(positions)

    finals = positions.groupBy("sig").agg(F.collect_set("final").alias("_finals"))
    gate = (
        sigs.select("sig", "dict_id")
        .join(F.broadcast(rules.select("dict_id", "core", "min_required_match")), "dict_id", "left")
        .join(finals, "sig", "left")
        .withColumn("_finals", F.coalesce("_finals", F.array().cast("array<string>")))
        .withColumn("core", F.coalesce("core", F.array().cast("array<string>")))
        .withColumn("total", F.size("core"))
        .withColumn(
            "matched", F.size(F.filter("core", lambda t: F.array_contains(F.col("_finals"), t)))
        )
        .withColumn(
            "_ratio",
            F.when(F.col("total") == 0, F.lit(1.0)).otherwise(F.col("matched") / F.col("total")),
        )
        .withColumn("ratio", F.round("_ratio", 3))
        .withColumn("accepted", F.col("_ratio") >= F.coalesce("min_required_match", F.lit(0.6)))
        .select("sig", "matched", "total", "ratio", "accepted", "core")
    )
    gate = keep(gate)
    return HeaderMapping(blocks=blocks, sigs=sigs, positions=positions, fuzzy=fuzzy, gate=gate, pairs=pairs, rules=rules)


# ---------------------------------------------------------------------------
# Per-block results


def header_mapping(m: HeaderMapping) -> DataFrame:
    return m.block_positions().select("batch_id", "origin", "pos", "original", "final", "reason")


def fuzzy_header_match(m: HeaderMapping) -> DataFrame:
    pos_names = m.positions.select("sig", "pos", F.col("original").alias("source"))
    return (
        m.blocks.select("sig", "batch_id", "origin")
        .join(m.fuzzy, "sig")
        .join(pos_names, ["sig", "pos"])
        .select("batch_id", "origin", "core_column", "pos", "source", "score")
    )


def core_gate(m: HeaderMapping) -> DataFrame:
    return m.block_gate().select("batch_id", "origin", "matched", "total", "ratio", "accepted")


def missing_core_report(m: HeaderMapping) -> DataFrame:
    """Faltantes: each core term an accepted block's header lacks."""
    present = m.positions.select("sig", F.col("final").alias("ColumnaRequerida")).distinct()
    missing = (
        m.gate.filter("accepted")
        .select("sig", "matched", "total", "ratio", F.explode("core").alias("ColumnaRequerida"))
        .join(present, ["sig", "ColumnaRequerida"], "left_anti")
    )
    return (
        m.blocks.select("sig", "batch_id", "origin")
        .join(missing, "sig")
        .select(
            "batch_id",
            F.col("origin").alias("Archivo"),
            "ColumnaRequerida",
            F.lit("core").alias("Tipo"),
            F.concat_ws("/", F.col("matched").cast("string"), F.col("total").cast("string")).alias("MatchCore"),
            F.col("ratio").alias("Ratio"),
        )
    )


def _known_terms(rules: DataFrame) -> DataFrame:
    return rules.select(
        "dict_id",
        F.array_union(F.array_union("core", "recommended"), "order_terms").alias("_known"),
        "core", "recommended", "order_terms", "patterns",
    )


def sig_extras(m: HeaderMapping) -> DataFrame:
    """Per signature, the distinct final names outside the dictionary, with pattern hits."""
    rules = F.broadcast(_known_terms(m.rules))
    finals = m.positions.select("sig", "dict_id", F.col("final").alias("ColumnaExtra")).distinct()
    lowered = F.lower(F.col("ColumnaExtra"))
    return (
        finals.join(rules, "dict_id", "left")
        .filter(~F.coalesce(F.array_contains("_known", F.col("ColumnaExtra")), F.lit(False)))
        .withColumn(
            "MatchOptionalPattern",
            F.array_join(
                F.filter(
                    F.coalesce("patterns", F.array().cast("array<string>")),
                    lambda p: (p != "") & (F.instr(lowered, F.lower(p)) > 0),
                ),
                " | ",
            ),
        )
        .select("sig", "ColumnaExtra", "MatchOptionalPattern")
    )


def dropped_extras(m: HeaderMapping) -> DataFrame:
    """``sig, ColumnaExtra``: the extras that a dictionary without extra columns leaves out."""
    strict = F.broadcast(m.rules.filter(~F.col("allow_extra_columns")).select("dict_id"))
    sigs = m.sigs.join(strict, "dict_id", "left_semi").select("sig")
    return sig_extras(m).join(sigs, "sig", "left_semi").select("sig", "ColumnaExtra")


def extras_report(m: HeaderMapping) -> DataFrame:
    accepted = m.gate.filter("accepted").select("sig")
    return (
        m.blocks.select("sig", "batch_id", "origin")
        .join(accepted, "sig", "left_semi")
        .join(sig_extras(m), "sig")
        .select("batch_id", F.col("origin").alias("Archivo"), "ColumnaExtra", "MatchOptionalPattern")
    )


def renamed_report(m: HeaderMapping) -> DataFrame:
    return (
        m.accepted_positions()
        .filter(F.col("final") != F.col("original"))
        .select(
            "batch_id",
            F.col("origin").alias("Archivo"),
            "pos",
            F.col("original").alias("ColumnaOriginal"),
            F.col("final").alias("ColumnaFinal"),
            F.col("reason").alias("Motivo"),
        )
    )


def detected_report(m: HeaderMapping) -> DataFrame:
    rules = F.broadcast(_known_terms(m.rules).select("dict_id", "core", "recommended", "order_terms"))
    f = F.col("final")
    return (
        m.accepted_positions()
        .join(rules, "dict_id", "left")
        .withColumn(
            "Clasificacion",
            F.when(F.coalesce(F.array_contains("core", f), F.lit(False)), "core")
            .when(F.coalesce(F.array_contains("recommended", f), F.lit(False)), "recommended")
            .when(F.coalesce(F.array_contains("order_terms", f), F.lit(False)), "ordered")
            .otherwise("extra"),
        )
        .select(
            "batch_id",
            F.col("origin").alias("Archivo"),
            "pos",
            F.col("original").alias("ColumnaOriginal"),
            F.col("final").alias("ColumnaFinal"),
            "Clasificacion",
            F.col("reason").alias("Motivo"),
        )
    )


def near_miss_headers(m: HeaderMapping) -> DataFrame:
    """Header names that nearly match a missing core column: alias candidates.

    Pairs of an accepted block's missing core term and one of its
    ``original`` positions scoring in [0.8, 0.94), or higher but not taken.
    """
    taken = m.fuzzy.select("sig", "pos")
    present = m.positions.select("sig", F.col("final").alias("term")).distinct()
    accepted = m.gate.filter("accepted").select("sig")
    near = (
        m.pairs.join(accepted, "sig", "left_semi")
        .join(present, ["sig", "term"], "left_anti")
        .join(taken, ["sig", "pos"], "left_anti")
        .select("sig", "dict_id", F.col("term").alias("core_column"), F.col("key").alias("source_norm"), "score")
    )
    per_sig = near.groupBy("sig", "dict_id", "core_column", "source_norm").agg(F.max("score").alias("score"))
    block_counts = m.blocks.groupBy("sig").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_sig.join(block_counts, "sig")
        .groupBy("dict_id", "core_column", "source_norm")
        .agg(F.max("score").alias("score"), F.sum("_n").cast("bigint").alias("n_blocks"))
    )
