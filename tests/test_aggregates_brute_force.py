"""Catalogue views, profiles and analytics agree with plain-Python answers on small tables."""

from __future__ import annotations

import json
import math
import re
import unicodedata

import pytest

from tabweld.operators import dictionary as D


def test_dictionary_search(spark):
    """Scores and ranks worked out by hand on a small catalogue."""
    names = [("RM-Atenciones-A01", True), ("RM-ProduccionCitas", True), ("RM-Citas", False)]
    dictionaries = spark.createDataFrame([(n, "rm", n.lower() if i else None, i) for n, i in names], "nombre string, tipo string, dict_id string, implemented boolean")
    asked = [(1, "RM produccionCITAS", "rm"), (2, "citas", "rm"), (3, "rm", "rm"), (4, "", "rm"), (5, None, "rm"), (6, "citas", "percapita")]
    searches = spark.createDataFrame(asked, "search_id long, query string, tipo string")
    got = sorted(tuple(r) for r in D.dictionary_search(searches, dictionaries).collect())
    first, second, third = (n for n, _ in names)
    assert got == [
        (1, 1, second, 1200, True),  # the whole name
        (1, 2, first, 460, True),  # shares the word at place 0
        (1, 3, third, 460, False),
        (2, 1, second, 867, True),  # found at place 13 of the name; available ones come first
        (2, 2, third, 877, False),
        (3, 1, first, 985, True),  # the name goes on for 15 characters
        (3, 2, second, 984, True),
        (3, 3, third, 994, False),
        (4, 1, first, 1, True),
        (4, 2, second, 1, True),
        (4, 3, third, 1, False),
    ]
