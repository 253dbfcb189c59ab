"""Jobs over archived, staged and published batches, against their laws and plain restatements."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearth.functions import rules
from hearth.operators import clean
from hearth.operators.quality import header_status
from hearth.plans import archive, catalog, cleaning, ledger, publish, quality, shift
from hearth.plans.cleaning import Inbox
from hearth.plans.workspace import run_folder
from hearth.schema import (
    CATEGORY_COLUMNS, DATA_COLUMNS, DOMAINS, EXPECTED_HEADER, LEDGER_SCHEMA, MEASURE_COLUMNS, PUBLISHED_COLUMNS, PUBLISHED_SCHEMA,
)
from tests.compare import assert_same_rows


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def cleaned_by_path(spark, tables):
    return clean.clean_records(Inbox(spark, tables).typed().drop("line_no"), ("path",))


def test_days_on_one_store_give_what_one_run_gives(spark, tables):
    root = run_folder(spark, "store")
    got = publish.daily_runs_on_one_store(spark, tables, store_root=root)
    assert same(got.drop("run_label"), publish.clean_and_publish(spark, tables).drop("run_label"))
    assert got.where("run_label = '2027_01_02_020000'").isEmpty()


def test_recleaned_batches_replace_old_rows_once(spark, tables):
    root = f"{run_folder(spark, 'recleaned')}/published"
    rows = archive.reclean_published(spark, tables, root).toPandas()
    again = archive.reclean_published(spark, tables, root).toPandas()
    order = list(rows.columns)
    assert rows.sort_values(order, ignore_index=True).equals(again.sort_values(order, ignore_index=True))
    drift = archive.published_batch_drift(spark, tables).toPandas()
    assert set(rows.batch_id) == set(drift.batch_id) and (drift.drift.dropna() == (drift.recleaned - drift.published).dropna()).all()
    for batch, runs in drift.groupby("batch_id"):
        found = rows[rows.batch_id == batch]
        if runs.recleaned.iloc[0] > 0:
            assert len(found) == runs.recleaned.iloc[0] and set(found.run_label) == {publish.DEFAULT_RUN}
        else:
            assert len(found) == runs.published.sum() and publish.DEFAULT_RUN not in set(found.run_label)


def test_staged_partitions_without_an_entry(spark):
    folder, when = run_folder(spark, "made-tables"), dt.datetime(2026, 5, 1)
    paths = ["b/run_label=r1/part-0.parquet", "b/run_label=r1/part-1.parquet", "b/run_label=r1/_SUCCESS", "b/run_label=r2/part-0.parquet",
             "c/run_label=r1/_SUCCESS", "d/run_label=r1/_temporary/part-0.parquet", "a=%20/run_label=r1/x.parquet"]
    staged = [(f"staged/batch_id={p}", when, 10) for p in paths] + [("staged/processed/batch_id=e/run_label=r1/x.parquet", when, 10)]
    spark.createDataFrame(staged, "path string, written_at timestamp_ntz, bytes long").write.parquet(f"{folder}/staged_files.parquet")
    spark.createDataFrame([(1, "ingest", "batches/b.csv", "b", "r2", when)], LEDGER_SCHEMA).write.parquet(f"{folder}/run_ledger.parquet")
    spark.createDataFrame([("b", "r2", *[None] * 12)], PUBLISHED_SCHEMA).write.parquet(f"{folder}/published_rows.parquet")
    got = {tuple(r) for r in ledger.staged_orphans(spark, folder).collect()}
    assert got == {("b", "r1", 2, 20, when, True, 1, True), ("a=%20", "r1", 1, 10, when, False, 0, False)}


def test_rows_bound_by_the_names_in_their_header(spark, tables):
    box = Inbox(spark, tables)
    headers = {r.path: r.line.split(",") for r in box.lines.where("line_no = 1").collect()}
    reordered = {r.path for r in quality.header_check(spark, tables).where("status = 'order'").collect()}
    got = quality.header_rebind_preview(spark, tables).collect()
    typed = {(r.path, r.line_no): r for r in box.typed().where(F.col("path").isin(*reordered)).collect()}
    assert {(r.path, r.line_no) for r in got} == set(typed)
    for r in got:
        in_place = [c for i, c in enumerate(DATA_COLUMNS) if headers[r.path][i] == c]
        assert all(str(r[c]) == str(typed[r.path, r.line_no][c]) for c in in_place)


def test_shift_by_definition(spark, tables):
    published = spark.read.parquet(f"{tables}/published_rows.parquet").toPandas()
    rows = cleaned_by_path(spark, tables).toPandas()
    got = {(r.path, r.column): (r.rows, r["shift"]) for r in shift.batch_shift_check(spark, tables).collect()}
    assert len(got) == 10 * rows.path.nunique()
    for path, own in rows.groupby("path"):
        for c in MEASURE_COLUMNS:
            values = sorted(set(own[c]) | set(published[c]))
            gap = max(abs((own[c] <= v).mean() - (published[c] <= v).mean()) for v in values)
            assert got[path, c] == (len(own), pytest.approx(gap))
        for c in CATEGORY_COLUMNS:
            values = set(own[c]) | set(published[c])
            gap = sum(abs((own[c] == v).mean() - (published[c] == v).mean()) for v in values) / 2
            assert got[path, c] == (len(own), pytest.approx(gap, abs=1e-9))


def test_gate_publishes_passing_files_and_holds_the_rest(spark, small):
    box = Inbox(spark, small)
    distinct = {r.path: r["count"] for r in cleaning.dedup_rows(spark, small).groupBy("path").count().collect()}
    kept = {r.batch_id: r["count"] for r in box.cleaned(box.pending()).groupBy("batch_id").count().collect()}
    pending = {r.path: r.batch_id for r in box.pending().collect()}
    root = run_folder(spark, "store")
    rows = publish.publish_with_gate(spark, small, root).collect()
    assert {r.path: (r.distinct_rows, r.kept_rows) for r in rows} == {p: (distinct.get(p, 0), kept.get(b, 0)) for p, b in pending.items()}
    assert all(r.distinct_rows == r.missing_rows + r.invalid_rows + r.kept_rows and r.invalid_rows >= 0 for r in rows)
    passing = {p for p, b in pending.items() if distinct.get(p, 0) and 2 * kept.get(b, 0) >= distinct[p]}
    assert {r.path for r in rows if r.decision != "held"} == passing and passing != set(pending)
    store = publish.Store(spark, root)
    added = {r.batch_id for r in store.published().select("batch_id").distinct().collect()} - {r.batch_id for r in box.tables.published_rows.collect()}
    assert added == {pending[r.path] for r in rows if r.decision == "published"}
    assert {r.path for r in publish.publish_with_gate(spark, small, root).collect()} == set(pending) - passing


def test_runs_skip_quarantined_files(spark, small):
    root = run_folder(spark, "store")
    marked = {r.path for r in quality.file_quarantine(spark, small, f"{root}/quarantine").collect()}
    taken = {r.path for r in publish.ingest_once(spark, small, root).collect()}
    pending = {r.path for r in Inbox(spark, small).pending().collect()}
    assert taken == pending - marked and pending & marked


def test_cleaning_bias_equals_plain_counts(spark, small):
    flag = lambda text: int(float(text.strip() + "0" if text.strip().endswith(".") else text))
    before = cleaning.dedup_rows(spark, small).where(rules.is_flag("HeartDisease")).select("*", rules.is_clean().alias("kept")).collect()
    want = {}
    for column in ["all", *DOMAINS]:
        for value in DOMAINS.get(column, ["all"]):
            group = [r for r in before if column == "all" or r[column] == value]
            kept = [flag(r.HeartDisease) for r in group if r.kept]
            if group:
                rate = sum(flag(r.HeartDisease) for r in group) / len(group)
                want[column, value] = (len(group), len(kept), pytest.approx(rate), pytest.approx(sum(kept) / len(kept)) if kept else None)
    assert {(r.column, r.value): tuple(r)[2:] for r in quality.cleaning_bias(spark, small).collect()} == want


def test_header_case_is_ascii_case(spark):
    lines = [("kelvin", EXPECTED_HEADER.replace("k", "\u212a")), ("upper", EXPECTED_HEADER.upper())]
    got = spark.createDataFrame(lines, "path string, line string").select("path", header_status(F.col("line")).alias("s")).collect()
    assert {r.path: r.s for r in got} == {"kelvin": "other", "upper": "case"}


def test_registered_table_holds_every_row(spark, small):
    want = Inbox(spark, small).tables.published_rows.select(*PUBLISHED_COLUMNS)
    assert_same_rows(catalog.register_published_table(spark, small).collect(), want.collect())
