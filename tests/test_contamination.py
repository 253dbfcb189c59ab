"""Laws of the seeded contamination operators, checked by brute force on the small tables."""

import math

from pyspark.sql import functions as F

from hearth.operators import contaminate as C
from hearth.plans import contamination
from hearth.plans.workspace import run_folder
from hearth.schema import DATA_COLUMNS, SOURCE_NUMERIC_COLUMNS
from hearth.sources.tables import Tables
from tests.compare import assert_same_rows


def test_split_sizes_and_order(spark, small):
    master = Tables(spark, small).patient_master
    n = master.count()
    out = contamination.split_batches(spark, small).toPandas().sort_values("record_id")
    s = n // 10
    assert list(out.groupby("batch_no").size()) == [s] * 9 + [n - 9 * s]
    assert out.batch_no.is_monotonic_increasing


def test_split_under_ten_rows_goes_to_last_batch(spark):
    df = spark.createDataFrame([(i,) for i in range(7)], "record_id long")
    assert {r.batch_no for r in C.split_batches(df).collect()} == {9}


def test_injected_nulls_are_exact_and_seeded(spark, small):
    master = Tables(spark, small).patient_master
    n = master.count()
    k = math.floor(0.001 * n)
    a = contamination.inject_nulls(spark, small, seed=7)
    b = C.inject_nulls(master.repartition(5), 7, n)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    joined = a.alias("o").join(master.alias("s"), "record_id")
    for c in DATA_COLUMNS:
        changed = joined.where(F.col(f"o.{c}").isNull() & F.col(f"s.{c}").isNotNull()).count()
        assert changed <= k
        assert joined.where(~F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}")) & F.col(f"o.{c}").isNotNull()).count() == 0


def test_bad_tokens_one_per_numeric_column(spark, small):
    out = contamination.inject_bad_tokens(spark, small)
    for c in SOURCE_NUMERIC_COLUMNS:
        assert out.where(F.col(c) == "test").count() == 1


def test_sample_and_duplicates(spark, small):
    n = Tables(spark, small).patient_master.count()
    sample = contamination.sample_exact(spark, small).toPandas()
    sizes = C.batch_rows(n)
    for b, m in sizes.items():
        assert (sample.batch_no == b).sum() == math.floor(0.01 * m)
    dup = contamination.append_duplicates(spark, small).toPandas()
    assert len(dup) == n + len(sample)
    assert dup.record_id.value_counts().max() <= 2


def test_audit_laws(spark, small):
    n = Tables(spark, small).patient_master.count()
    audit = {(r.column, r.kind): r.cells for r in contamination.contamination_audit(spark, small).collect()}
    assert len(audit) == 48
    for c in DATA_COLUMNS:
        assert audit[(c, "null")] <= math.floor(0.001 * n)
        assert audit[(c, "other")] == 0
        assert audit[(c, "token")] == (1 if c in SOURCE_NUMERIC_COLUMNS else 0)
        assert audit[(c, "times100")] <= math.floor(0.01 * n / 12)


def test_roundtrip_laws(spark, small):
    for r in contamination.clean_roundtrip_recovery(spark, small).collect():
        assert r.dirty_rows == r.source_rows + math.floor(0.01 * r.source_rows)
        assert r.intact <= r.clean_rows <= r.source_rows


def test_inferred_scan_round_trip(spark, small):
    back = contamination.csv_scan_inferred(spark, small)
    assert dict(back.dtypes)["FastingBS"] == "int" and dict(back.dtypes)["record_id"] == "bigint"
    master = Tables(spark, small).patient_master
    assert back.exceptAll(master.select(*back.columns)).count() == 0
    assert master.exceptAll(back).count() == 0


def test_outliers_are_exact_multiples(spark, small):
    master = Tables(spark, small).patient_master
    source = {r.record_id: r for r in master.collect()}
    k = math.floor(0.01 * len(source) / len(DATA_COLUMNS))
    out = contamination.inject_outliers(spark, small, seed=7).collect()
    assert k and len(out) == len(source)
    for c in DATA_COLUMNS:
        changed = [r for r in out if r[c] != source[r.record_id][c]]
        assert all(r[c] == source[r.record_id][c] * 100 for r in changed)
        # Picked cells that are null or zero don't change.
        assert len(changed) <= k if c in SOURCE_NUMERIC_COLUMNS else not changed


def test_written_batches_are_the_returned_rows(spark, small):
    out = run_folder(spark, "dirty")
    returned = contamination.contaminate(spark, small, out_dir=out)
    files = spark.read.option("header", True).csv(out).select("batch_no", *DATA_COLUMNS)
    assert_same_rows(files.collect(), returned.select("batch_no", *DATA_COLUMNS).collect())
    # Before the appended copies, every row is a source row with at most a few cells changed.
    assert returned.select("record_id").distinct().count() == Tables(spark, small).patient_master.count()
    typed = contamination.csv_sink_batches(spark, small)
    assert typed.count() == returned.count()
    assert_same_rows(typed.select("batch_no", "Sex", "ST_Slope").collect(), returned.select("batch_no", "Sex", "ST_Slope").collect())
