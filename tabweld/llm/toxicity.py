"""Toxicity of texts, judged by what their clauses say rather than by single words.

Words of labelled documents that appear in toxic ones far more often than chance allows
form a weighted lexicon of abuse; word beginnings count too, so unseen forms are known.
Closed word lists add threats, people spoken of, negation and reporting verbs.

Three small transducers read these symbols clause by clause: one turns what is denied,
one what is only reported, and one aims abuse at people.  Composed into one machine, they
read each text once and sum the weights of matched clauses by kind.  A logistic
regression over these sums gives the score.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabweld.llm import minhash
from tabweld.llm.arrow import with_batch_columns
from tabweld.session import ship_package
from tabweld.sources.tables import materialize

SAMPLE_DOCUMENTS = 20_000
PIECE = 1 << 20  # characters read at a time
CACHE_WORDS = 1 << 17
STEMS = (4, 5, 6)
LEAST_ODDS = 2.0  # log-odds from which a word counts as abuse

# Input symbols, then the further ones that transducers write.
ABUSE, THREAT, PERSON, NOT, SAYS, COMMA, STOP, DENIED, REPORTED, AIMED = range(1, 11)
COUNTED = (ABUSE, AIMED, THREAT, DENIED, REPORTED)

# Closed word lists in English, German, French and Spanish.
PEOPLE = "you your yours he she him her they them du dich dir ihr euch er sie tu toi te vous il elle ils elles tú te usted ustedes él ella ellos"
NEGATIONS = "not no never none cannot nicht nie kein keine niemals ne pas jamais aucun nunca jamás ningún"
REPORTING = "said says wrote writes called claimed sagte schrieb nannte behauptete dit écrit appelé dijo escribió llamó"
THREATS = "kill hurt destroy beat shoot töten schlagen vernichten erschießen tuer frapper détruire matar golpear destruir"

_WORDS = regex.compile(r"[\p{L}\p{M}\p{N}]+|[,;:]|[.!?\n]+")
_CLOSED = {w: s for s, words in ((PERSON, PEOPLE), (NOT, NEGATIONS), (SAYS, REPORTING), (THREAT, THREATS)) for w in words.split()}
_CLOSED |= {m: COMMA for m in ",;:"}

# A transducer maps (state, symbol) to (next state, symbols written); what is not listed passes unchanged.
Arcs = dict[tuple[int, int], tuple[int, tuple[int, ...]]]
DENIAL: Arcs = {
    (0, NOT): (1, ()), (1, NOT): (0, ()), (1, ABUSE): (1, (DENIED,)), (1, THREAT): (1, (DENIED,)),
    (1, COMMA): (0, (COMMA,)), (1, STOP): (0, (STOP,)),
}
REPORT: Arcs = {
    (0, SAYS): (1, ()), (1, SAYS): (1, ()), (1, ABUSE): (1, (REPORTED,)), (1, THREAT): (1, (REPORTED,)), (1, STOP): (0, (STOP,)),
}
AIM: Arcs = {  # 1: a person was named, 2: abuse waits for one
    (0, PERSON): (1, ()), (1, PERSON): (1, ()), (1, ABUSE): (1, (AIMED,)), (1, COMMA): (0, ()), (1, STOP): (0, ()),
    (0, ABUSE): (2, ()), (2, ABUSE): (2, (ABUSE,)), (2, PERSON): (1, (AIMED,)), (2, COMMA): (0, (ABUSE,)), (2, STOP): (0, (ABUSE,)),
    (2, THREAT): (0, (ABUSE, THREAT)), (2, DENIED): (0, (ABUSE, DENIED)), (2, REPORTED): (0, (ABUSE, REPORTED)),
    (0, COMMA): (0, ()), (0, STOP): (0, ()),
}


def compose(first: Arcs, second: Arcs, symbols: int = 11) -> Arcs:
    """One transducer that gives what ``second`` makes of the output of ``first``."""
    numbers, arcs, todo = {(0, 0): 0}, {}, [(0, 0)]
    while todo:
        a, b = pair = todo.pop()
        for symbol in range(1, symbols):
            a_next, middle = first.get((a, symbol), (a, (symbol,)))
            b_next, written = b, []
            for m in middle:
                b_next, out = second.get((b_next, m), (b_next, (m,)))
                written += out
            if (a_next, b_next) not in numbers:
                numbers[a_next, b_next] = len(numbers)
                todo.append((a_next, b_next))
            arcs[numbers[pair], symbol] = numbers[a_next, b_next], tuple(written)
    return arcs


GRAMMAR = compose(compose(DENIAL, REPORT), AIM)


def pieces(text: str) -> Iterator[str]:
    """A lower-case text in parts that end between words."""
    at = 0
    while at < len(text):
        end = at + PIECE
        space = regex.search(r"\s", text, pos=end) if end < len(text) else None
        end = space.end() if space else len(text)
        yield text[at:end].lower()
        at = end


def terms_of(word: str) -> list[str]:
    """The word and its beginnings, which are marked by a hyphen."""
    return [word, *[word[:n] + "-" for n in STEMS if len(word) > n]]


class _Symbols(dict):
    """Symbol and weight of every word, worked out when a word first appears."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon

    def __missing__(self, word: str) -> tuple[int, float] | None:
        weight = max(self.lexicon.get(t, 0.0) for t in terms_of(word))
        if weight:
            found = ABUSE, weight
        elif word[0] in ".!?\n":
            found = STOP, 0.0
        else:
            symbol = _CLOSED.get(word)
            found = symbol and (symbol, float(symbol == THREAT))
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[word] = found
        return found


def clause_weights(text: str, symbols: _Symbols) -> list[float]:
    """Summed weights of the clauses that the grammar matches, one figure per kind.

    Abuse and threats are written in the order in which they are read, though perhaps
    later, so their weights wait in a queue.
    """
    sums, state, weights = dict.fromkeys(COUNTED, 0.0), 0, deque()
    for piece in chain(pieces(text), "."):
        for symbol, weight in filter(None, map(symbols.__getitem__, _WORDS.findall(piece))):
            if weight:
                weights.append(weight)
            state, written = GRAMMAR[state, symbol]
            for out in written:
                if out in sums:
                    sums[out] += weights.popleft()
    return [log(1 + sums[k]) for k in COUNTED]


@dataclass
class Judge:
    lexicon: dict[str, float]
    weights: np.ndarray  # of the constant and of each kind of clause


def _lexicon(counts: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Log-odds of terms that mark toxic documents.

    They are so frequent there that less than a tenth of one term would be so by chance, and
    not merely a little more frequent, as common words are in longer texts.
    """
    share = toxic / max(toxic + clean, 1)
    a, b = F.col("toxic"), F.col("clean")
    n = a + b
    gain = a * F.log(a / (n * share)) + F.when(b > 0, b * F.log(b / (n * (1 - share)))).otherwise(0.0)
    scored = counts.where((a > 0) & (a > n * share)).select("term", a, b, gain.alias("gain"))
    needed = log(10 * max(counts.count(), 1))
    found = scored.where(F.col("gain") > needed).collect()
    odds = {r.term: log((r.toxic + 0.5) / (toxic + 1)) - log((r.clean + 0.5) / (clean + 1)) for r in found}
    return {term: o for term, o in odds.items() if o >= LEAST_ODDS}


def fit(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Judge:
    """Learn the lexicon and the weights of clauses from at most ``sample`` rows of ``labelled (doc_id, toxic)``.

    The sample is picked by a hash of the id.  Rows with nulls are left out.  Without toxic
    or without clean documents every text gets the same score.
    """
    ship_package(docs.sparkSession)
    rows = labelled.where("doc_id is not null and toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # At most ``sample`` pairs of numbers, so sending them to every task is cheap.
    pairs = rows.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = materialize(docs.sparkSession, docs.select("doc_id", "text").join(F.broadcast(pairs), "doc_id"))
    # Rare words of a text that was copied often would look like marks of its label, so copies count once.
    copies = minhash.near_copies(chosen).where("not kept").select("doc_id")
    chosen = chosen.join(copies, "doc_id", "left_anti").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = {w for piece in pieces(text or "") for w in _WORDS.findall(piece) if w[0].isalnum()}
                seen[toxic].update({t for w in words for t in terms_of(w)} | {""})
        terms = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in seen[::-1])], names=["term", "toxic", "clean"])

    counts = chosen.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = counts.cache()
    all_docs = counts.where("term = ''").first()
    toxic, clean = (all_docs.toxic, all_docs.clean) if all_docs else (0, 0)
    lexicon = _lexicon(counts.where("term <> ''"), toxic, clean)
    counts.unpersist()
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = _Symbols(shared.value)
        for batch in batches:
            x = [clause_weights(t or "", symbols) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch.column(1)], names=["x", "toxic"])

    table = chosen.mapInArrow(measure, "x array<double>, toxic int").toArrow()
    x = np.array(table["x"].to_pylist()).reshape(-1, len(COUNTED))
    return Judge(lexicon, _regress(x, table["toxic"].to_numpy().astype(float)))


def _regress(x: np.ndarray, y: np.ndarray, penalty: float = 0.05) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton's method."""
    design = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (p - y) + penalty * weights
        bend = (design * (p * (1 - p))[:, None]).T @ design + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def score(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and the weights of matched clauses to every document.

    ``labelled`` has ``doc_id, toxic``; ``docs`` needs ``doc_id, text``.  Only the text is
    judged.  A null or empty text is scored like one without any abuse.  Repeated rows are
    scored alike and all stay.  Existing columns named ``toxicity`` or ``clauses`` are replaced.
    """
    judge = fit(docs, labelled, sample)
    shared = docs.sparkSession.sparkContext.broadcast(judge)

    def compute(texts: pa.Array) -> list[pa.Array]:
        symbols = _Symbols(shared.value.lexicon)
        x = np.array([clause_weights(t.as_py() or "", symbols) for t in texts]).reshape(-1, len(COUNTED))
        z = shared.value.weights[0] + x @ shared.value.weights[1:]
        return [pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30)))), pa.array(list(x), pa.list_(pa.float64()))]

    return with_batch_columns(docs, ["text"], [T.StructField("toxicity", T.DoubleType()), T.StructField("clauses", T.ArrayType(T.DoubleType()))], compute)
