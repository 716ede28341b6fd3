"""Reason mix, drift, best dictionary, near misses, request checks and roster runs against plain Python."""

from __future__ import annotations

import re

import pytest

from tabweld.operators import dictionary as D
from tabweld.sources.tables import read_table


def test_lookup_and_search_norm(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r.raw: r.norm for r in D.search_normalize(read_table(spark, base, "dictionary_searches"),
                                                      read_table(spark, base, "dictionaries")).collect()}
    assert got["Percápita FONASA"] == "percapita fonasa"
    assert all(v == v.strip() and "  " not in v for v in got.values())
