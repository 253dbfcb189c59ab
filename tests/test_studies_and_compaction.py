"""Filling methods, odds ratios, counts taken during a write, and the rewritten table, against plain computations."""

import math
from collections import defaultdict

import pytest
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from hearth.plans import cleaning, compaction, missing_values, odds_ratios, quality
from hearth.plans.compaction import CompactedTable
from hearth.plans.workspace import run_folder
from hearth.schema import CATEGORY_COLUMNS, PUBLISHED_COLUMNS, PUBLISHED_SCHEMA, RANGES, SOURCE_SCHEMA
from hearth.sinks.parquet import overwrite_partitions
from hearth.sources.tables import Tables
from tests.compare import assert_same_rows


def lower_median(values):
    return sorted(values)[(len(values) + 1) // 2 - 1]


def hide_each(rows):
    """Every known value hidden in turn and estimated from a list of all others."""
    want = []
    for column, (low, high) in RANGES.items():
        known = [(r.Sex, r.ChestPainType, r.ExerciseAngina, r[column]) for r in rows if r[column] is not None and low <= r[column] <= high]
        misses = defaultdict(list)
        for i, (*group, value) in enumerate(known if len(known) > 1 else []):
            others = known[:i] + known[i + 1 :]
            values, alike = [v for *_, v in others], [v for *g, v in others if g == group]
            misses["mean"].append(sum(values) / len(values) - value)
            misses["median"].append(lower_median(values) - value)
            misses["group_median"].append(lower_median(alike or values) - value)
        for method, found in misses.items():
            want.append((column, method, len(found), sum(map(abs, found)) / len(found), math.sqrt(sum(m * m for m in found) / len(found))))
    return want


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_methods_equal_hiding_each_value(spark, request, tables):
    master = Tables(spark, request.getfixturevalue(tables)).patient_master.orderBy("record_id").limit(400)
    for rows in (master, master.limit(7)):
        assert_same_rows(missing_values.compare_methods(rows).collect(), hide_each(rows.collect()))


def test_methods_need_two_known_values(spark):
    row = (1, 40, None, "ASY", 120, 0, 0, "Normal", 150, None, float("nan"), "Flat", 1)
    one = spark.createDataFrame([row], SOURCE_SCHEMA)
    assert missing_values.compare_methods(one).count() == missing_values.compare_methods(one.limit(0)).count() == 0
    assert {r.column for r in missing_values.compare_methods(one.union(one)).collect()} == {"Age", "RestingBP", "MaxHR"}


def test_odds_ratios_equal_a_general_linear_model(spark, small):
    published = Tables(spark, small).published_rows
    got = {(r.factor, r.level): r for r in odds_ratios.odds_ratios(published).collect()}
    plain = published.select(*[F.col(c).cast("double").cast("int").alias(c) if c in ("FastingBS", "HeartDisease") else c for c in PUBLISHED_COLUMNS[2:]])
    names = [(c, "") for c in odds_ratios.NUMBERS]
    for column in CATEGORY_COLUMNS:
        levels = sorted(r[0] for r in plain.select(column).distinct().collect())[1:]
        plain = plain.select("*", *[(F.col(column) == level).cast("int").alias(f"{column}_{level}") for level in levels])
        names += [(column, level) for level in levels]
    formula = "HeartDisease ~ " + " + ".join("_".join(filter(None, name)) for name in names)
    rows = RFormula(formula=formula).fit(plain).transform(plain)
    model = GeneralizedLinearRegression(family="binomial", link="logit", tol=1e-12, maxIter=50).fit(rows)
    assert set(got) == set(names)
    for name, weight, error in zip(names, model.coefficients, model.summary.coefficientStandardErrors):
        want = [math.exp(weight), math.exp(weight - 1.96 * error), math.exp(weight + 1.96 * error)]
        assert list(got[name])[2:] == pytest.approx(want, rel=1e-6)


def test_no_odds_ratios_without_a_maximum(spark, small):
    published = Tables(spark, small).published_rows
    told_apart = published.withColumn("HeartDisease", F.when(F.col("Sex") == "M", "1").otherwise("0"))
    twice = published.withColumn("FastingBS", F.when(F.col("ExerciseAngina") == "Y", "1").otherwise("0"))
    for rows in (published.limit(0), published.withColumn("HeartDisease", F.lit("1")), published.withColumn("Age", F.lit(50)), told_apart, twice):
        assert odds_ratios.odds_ratios(rows).count() == 0


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_counts_during_the_write_equal_a_second_scan(spark, request, tables):
    folder = request.getfixturevalue(tables)
    out = run_folder(spark, "counted")
    got = quality.clean_with_reject_counts(spark, folder, out)
    want = quality.rule_violation_counts(spark, folder).groupBy("rule").agg(F.sum("rows"), F.sum("failed"))
    assert_same_rows(got.collect(), want.collect())
    assert cleaning.read_staged(spark, out).exceptAll(cleaning.clean_records(spark, folder)).count() == 0


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_rewritten_table_has_the_same_rows_in_few_files(spark, request, tables):
    published = Tables(spark, request.getfixturevalue(tables)).published_rows.select(*PUBLISHED_COLUMNS)
    assert_same_rows(compaction.compact_published_table(spark, request.getfixturevalue(tables)).collect(), published.collect())
    root = run_folder(spark, "compacted")
    overwrite_partitions(published, f"{root}/first")
    table = CompactedTable.over(spark, f"{root}/first", root)
    for size in (10_000, 1 << 27):
        files, total = compaction.data_files(spark, table.compact(size))
        assert files <= 1 + 2 * total // size
        assert_same_rows(table.read().collect(), published.collect())


def batch(spark, *names):
    row = ("run", 40, "M", "ASY", 120, 200, "1.0", "Normal", 150, "N", -0.0, "Flat", "1")
    return spark.createDataFrame([(name, *row) for name in names], PUBLISHED_SCHEMA)


def names(table):
    return sorted(r.batch_id for r in table.read().collect())


def test_rewrites_that_stop_and_batches_that_come_meanwhile(spark, monkeypatch):
    root = run_folder(spark, "compacted")
    overwrite_partitions(batch(spark, "007", "007", "b"), f"{root}/first")
    table = CompactedTable.over(spark, f"{root}/first", root)
    write = CompactedTable._write

    def stop(self, rows, *sizes):
        write(self, rows, *sizes)
        raise KeyboardInterrupt

    monkeypatch.setattr(CompactedTable, "_write", stop)
    with pytest.raises(KeyboardInterrupt):
        table.compact()
    assert names(table) == ["007", "007", "b"]

    def publish_meanwhile(self, rows, *sizes):
        self.publish(batch(spark, "during"))
        return write(self, rows, *sizes)

    monkeypatch.setattr(CompactedTable, "_write", publish_meanwhile)
    reader = table.read()
    table.compact()
    assert names(table) == ["007", "007", "b", "during"] and reader.count() == 3

    def publish_late(self, rows, *sizes):
        overwrite_partitions(batch(spark, "late"), slow)
        return write(self, rows, *sizes)

    slow = table.folder()
    monkeypatch.setattr(CompactedTable, "_write", publish_late)
    with pytest.raises(RuntimeError, match="old files stay"):
        table.compact()
    monkeypatch.setattr(CompactedTable, "_write", write)
    table.compact()
    assert names(table) == ["007", "007", "b", "during", "late"]


def test_an_empty_table_stays_readable(spark):
    root = run_folder(spark, "compacted")
    table = CompactedTable.over(spark, f"{root}/first", root)
    table.compact()
    assert table.read().columns == PUBLISHED_COLUMNS and names(table) == []
    table.publish(batch(spark, "new"))
    assert names(table) == ["new"]


def test_no_task_sorts_a_whole_file(spark, monkeypatch):
    parts, write = [], compaction.freeze
    monkeypatch.setattr(compaction, "freeze", lambda *args: parts.append(write(*args)) or parts[-1])
    root = run_folder(spark, "compacted")
    overwrite_partitions(batch(spark, *map(str, range(200))), f"{root}/first")
    table = CompactedTable.over(spark, f"{root}/first", root)
    assert compaction.data_files(spark, table.compact())[0] == 1
    assert len(parts[0].inputFiles()) > 8 and table.read().count() == 200
