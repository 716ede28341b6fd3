"""String similarity used to recover misspelt header names.

The score is the Ratcliff/Obershelp ratio ``2M/T`` (``difflib``), taken
with the dictionary term first.  Spark has no such function; the pandas UDF
below is only applied to candidate pairs that survive a lossless
Levenshtein prefilter:

    levenshtein(a, b) <= indel(a, b) = T - 2*LCS(a, b) <= T - 2*M = T * (1 - ratio)

so ``ratio >= r`` implies ``levenshtein(a, b) <= (1 - r) * T``.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def ratio(a: str, b: str) -> float:
    """Ratcliff/Obershelp similarity of ``a`` (term) and ``b`` (candidate)."""
    return SequenceMatcher(a=a, b=b).ratio()


@pandas_udf(T.DoubleType())
def ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([ratio(x, y) for x, y in zip(a, b)], dtype="float64")


def may_reach(a: Column, b: Column, min_ratio: float) -> Column:
    """Cheap necessary condition for ``ratio(a, b) >= min_ratio`` (never drops a qualifying pair)."""
    total = F.length(a) + F.length(b)
    # A small slack keeps exact boundary cases that float rounding would cut.
    return F.levenshtein(a, b) <= (F.lit(1.0 - min_ratio) * total + F.lit(1e-6))
