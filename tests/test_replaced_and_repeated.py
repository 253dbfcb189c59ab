"""Replaced batches under open readers, refreshed figures, and rows seen before, against plain comparisons."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hearth.operators.clean import apply_rules, drop_missing
from hearth.plans import archive, history
from hearth.plans.catalog import VersionedTable
from hearth.plans.cleaning import Inbox, dedup_rows
from hearth.plans.figures import GROUPS, Figures
from hearth.plans.workspace import run_folder
from hearth.schema import DATA_COLUMNS, PUBLISHED_SCHEMA
from hearth.sources.inbox import name_of
from tests.compare import assert_same_rows


def counted(rows, reader):
    return rows.groupBy("batch_id", "run_label").count().select(F.lit(reader), "batch_id", "run_label", "count").collect()


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_open_readers_keep_the_old_rows(spark, request, tables):
    folder = request.getfixturevalue(tables)
    old, new = Inbox(spark, folder).tables.published_rows, archive.reclean_published(spark, folder)
    assert_same_rows(archive.reclean_under_open_reader(spark, folder).collect(), counted(old, "before") + counted(new, "after"))


def test_batches_with_odd_names_are_switched(spark):
    row = (40, "M", "ASY", 120, 200, "0", "Normal", 150, "N", 1.0, "Flat", "1")
    names = ["a=b", "100%", "o'brien", "two words", "réel", "a+b", "back\\slash", "kept"]
    rows = lambda label, names: spark.createDataFrame([(n, label, *row) for n in names], PUBLISHED_SCHEMA)
    table = VersionedTable.create(spark, rows("old", names))
    table.replace_batches(rows("new", names[:-1] + ["added"]), "second")
    want = {(n, "new") for n in names[:-1] + ["added"]} | {("kept", "old")}
    assert {(r.batch_id, r.run_label) for r in table.read().collect()} == want
    assert {(r.batch_id, r.run_label) for r in spark.table(table.name).collect()} == want


def test_refresh_reads_only_replaced_batches(spark, small):
    published = Inbox(spark, small).tables.published_rows
    table, figures = VersionedTable.create(spark, published), Figures(spark, run_folder(spark, "figures"))
    assert len(figures.refresh(table)) == published.select("batch_id").distinct().count()
    assert figures.refresh(table) == []
    one = published.select("batch_id").first().batch_id
    table.replace_batches(published.where(F.col("batch_id") == one).limit(3).withColumn("run_label", F.lit("x")), "x")
    assert len(figures.refresh(table)) == 1
    assert sum(r.rows for r in figures.current(table).collect() if r.Sex is r.ChestPainType is r.ExerciseAngina is None) == table.read().count()


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_figures_equal_a_full_scan(spark, request, tables):
    folder = request.getfixturevalue(tables)
    positive = F.count_if(F.col("HeartDisease") == "1")
    want = archive.reclean_published(spark, folder).cube(*GROUPS).agg(
        F.count(F.lit(1)), F.count_distinct("batch_id"), positive, positive / F.count(F.lit(1)), F.avg("Cholesterol")
    )
    assert_same_rows(archive.dashboard_figures_refresh(spark, folder).collect(), want.collect())


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_rows_seen_before_equal_full_comparison(spark, request, tables):
    folder = request.getfixturevalue(tables)
    box = Inbox(spark, folder)
    zero = lambda row: tuple(0.0 if v == 0.0 and isinstance(v, float) else v for v in row)
    values = lambda r: zero(r[c] for c in DATA_COLUMNS)
    published = defaultdict(set)
    for r in box.tables.published_rows.collect():
        published[values(r)].add((r.run_label, r.batch_id))
    arrived = {r.path: (r.arrived_at, r.path) for r in box.files.collect()}
    names = {r.path: r.name.removesuffix(".csv") for r in box.files.select("path", name_of(F.col("path")).alias("name")).collect()}
    cleaned = apply_rules(drop_missing(dedup_rows(spark, folder))).collect()
    files = defaultdict(list)
    for r in cleaned:
        files[values(r)].append(arrived[r.path])
    want = []
    for r in cleaned:
        batch = min((p for p in published[values(r)] if p[1] != names[r.path]), default=(None, None))[1]
        earlier = min(files[values(r)])[1]
        earlier = None if earlier == r.path else earlier
        if batch or earlier:
            want.append((r.path, *values(r), batch, earlier))
    record = history.PublishedRecord(spark, f"record_{tables}", run_folder(spark, "record"), buckets=8)
    got = history.rows_seen_before(spark, folder, record)
    assert want and record.add(box.tables.published_rows) == 0
    assert_same_rows(got.collect(), want)
    assert record.read().count() == sum(len({b for _, b in found}) for found in published.values() if found)


def test_published_rows_are_not_shuffled(spark, small):
    record = history.PublishedRecord(spark, "record_plan", run_folder(spark, "record"), buckets=8)
    published = Inbox(spark, small).tables.published_rows
    record.add(published)
    found = record.first_batches(published.select(history._digest(), *DATA_COLUMNS).hint("merge"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "record_plan" in line)
    above = plan.splitlines()[: plan.splitlines().index(scan)]
    depth = lambda line: len(line) - len(line.lstrip(" :+-*"))
    ancestors, level = [], depth(scan)
    for line in reversed(above):
        if depth(line) < level:
            ancestors.append(line)
            level = depth(line)
    assert ancestors and not any("Exchange" in line for line in ancestors), plan


def test_files_and_catalog_changes_do_not_grow_with_the_batches(spark, monkeypatch):
    row = (40, "M", "ASY", 120, 200, "0", "Normal", 150, "N", 1.0, "Flat", "1")
    rows = lambda label: spark.createDataFrame([(f"b{n}", label, *row) for n in range(300)], PUBLISHED_SCHEMA)
    table = VersionedTable.create(spark, rows("old"))
    before, statements, run = table.read(), [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda session, *args, **kw: statements.append(args) or run(session, *args, **kw))
    table.replace_batches(rows("new"), "second")
    assert len(statements) == 1 and len(table.read().inputFiles()) < 30
    assert {r.run_label for r in before.collect()} == {"old"} and {r.run_label for r in table.read().collect()} == {"new"}
