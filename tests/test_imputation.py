"""Filled-in cells against brute force over the same distinct rows."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hearth.functions import rules
from hearth.operators.impute import FILLED_COLUMNS
from hearth.plans import cleaning
from hearth.schema import DATA_COLUMNS, DOMAINS, MEASURE_COLUMNS, RANGES
from tests.compare import assert_same_rows


def missing(value):
    return value is None or (isinstance(value, float) and math.isnan(value))


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_fills_equal_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    is_flag = F.array(*[F.when(rules.is_flag(c), F.lit(c)) for c in ("FastingBS", "HeartDisease")]).alias("flags")
    rows = cleaning.dedup_rows(spark, folder).select("*", is_flag).collect()
    flag_texts = {r.FastingBS for r in rows if r.flags[0]}

    def valid(name, value):
        if missing(value):
            return False
        if name in RANGES:
            return RANGES[name][0] <= value <= RANGES[name][1]
        return value in (DOMAINS[name] if name in DOMAINS else flag_texts)

    counts = defaultdict(Counter)
    for r in rows:
        for c in FILLED_COLUMNS:
            if valid(c, r[c]):
                counts[r.path, c][r[c]] += 1

    def usual(path, name):
        seen = counts[path, name]
        if name in MEASURE_COLUMNS:
            return sorted(seen.elements())[(seen.total() - 1) // 2] if seen else None
        return min(seen, key=lambda v: (-seen[v], v.encode()), default=None)

    want = []
    for r in rows:
        gaps = [c for c in FILLED_COLUMNS if missing(r[c]) and usual(r.path, c) is not None]
        values = {c: usual(r.path, c) if c in gaps else r[c] for c in DATA_COLUMNS}
        if all(valid(c, values[c]) for c in FILLED_COLUMNS) and r.flags[1]:
            want.append((r.path, *values.values(), sorted(gaps)))
    got = cleaning.clean_with_imputation(spark, folder)
    found = got.collect()
    assert any(r.filled for r in found)
    assert_same_rows(found, want)
    whole = got.where(F.size("filled") == 0).withColumn("batch_id", F.regexp_extract("path", r"([^/]*)\.csv$", 1))
    assert_same_rows(whole.select("batch_id", *DATA_COLUMNS).collect(), cleaning.clean_records(spark, folder).collect())
