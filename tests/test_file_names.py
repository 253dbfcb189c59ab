"""Batches keep their identity whatever their file is called; made-up rows in made-up files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearth.functions.parsing import parse_int, split_fields
from hearth.plans import contamination, ledger, publish
from hearth.plans.workspace import run_folder
from hearth.schema import LEDGER_SCHEMA, PUBLISHED_SCHEMA

NAMES = ["two words", "a=b", "100%", "o'brien", "réel", "plain", "empty o'ne"]
HEADER = "Age,Sex,ChestPainType,RestingBP,Cholesterol,FastingBS,RestingECG,MaxHR,ExerciseAngina,Oldpeak,ST_Slope,HeartDisease"


@pytest.fixture
def tables(spark):
    folder = run_folder(spark, "made-tables")
    when = dt.datetime(2026, 8, 1)
    files = [(f"batches/{name}.csv", when) for name in NAMES]
    lines = []
    for age, (path, _) in enumerate(files, start=40):
        good = f"{age},M,ASY,120,200,0,Normal,150,N,1.0,Flat,1"
        lines += [(path, 1, HEADER), (path, 2, good if "empty" not in path else good.replace("ASY", "none"))]
    def write(rows, schema, name):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    write(files, "path string, arrived_at timestamp_ntz", "inbox_files")
    write(lines, "path string, line_no long, line string", "inbox_lines")
    write([(1, "ingest", "batches/old.csv", "old", "2026_09_01_000000", dt.datetime(2026, 9, 1, 0, 0, 1))], LEDGER_SCHEMA, "run_ledger")
    write([], PUBLISHED_SCHEMA, "published_rows")
    return folder


WANT = {(name, age) for age, name in enumerate(NAMES, start=40) if "empty" not in name}


def rows_of(df):
    found = [(r.batch_id, r.Age) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_daily_job_publishes_every_batch_and_runs_again(spark, tables):
    root = f"{run_folder(spark, 'below')}/processed/store"
    assert rows_of(publish.clean_and_publish(spark, tables, store_root=root)) == WANT
    assert rows_of(publish.clean_and_publish(spark, tables, store_root=root, run_label="2027_01_02_000000")) == WANT
    entries = spark.read.parquet(f"{root}/ledger").where("stage = 'publish'")
    assert {r.batch_id for r in entries.collect()} == set(NAMES)


def test_ingest_then_publish(spark, tables):
    assert {r.batch_id: r.rows_out for r in publish.ingest_once(spark, tables).collect()} == {n: int("empty" not in n) for n in NAMES}
    ingested = [(i, "ingest", f"batches/{n}.csv", n, "2026_10_01_000000", dt.datetime(2026, 10, 1)) for i, n in enumerate(NAMES, start=2)]
    spark.createDataFrame(ingested, LEDGER_SCHEMA).write.mode("append").parquet(f"{tables}/run_ledger.parquet")
    spark.catalog.refreshByPath(tables)
    root = run_folder(spark, "store")
    assert rows_of(publish.publish_pending(spark, tables, store_root=root)) == WANT
    recorded = spark.read.parquet(f"{root}/ledger").where("stage = 'publish'")
    assert {r.batch_id for r in recorded.collect()} == set(NAMES)
    assert rows_of(publish.parquet_scan_pending(spark, tables)) == WANT
    assert rows_of(publish.publish_parquet(spark, tables)) == WANT


def test_replace_and_single_runs(spark, tables):
    assert rows_of(publish.replace_batch_partition(spark, tables)) == WANT
    assert rows_of(publish.etl_batch(spark, tables)) == rows_of(publish.parquet_sink_batch(spark, tables)) == {("100%", 42)}
    runs = publish.drain_inbox_one_per_run(spark, tables).collect()
    assert {(r.batch_id, r.rows_out) for r in runs} == {(n, int("empty" not in n)) for n in NAMES}


def test_lag_does_not_depend_on_the_time_zone(spark, tables):
    lags = set()
    for zone in ("America/New_York", "Asia/Tokyo", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        lags |= {r.lag_seconds for r in ledger.late_file_report(spark, tables).collect()}
    assert lags == {31 * 86_400 + 1}


def test_empty_source_gives_nothing(spark):
    folder = run_folder(spark, "made-tables")
    columns = "record_id long, Age int, Sex string, ChestPainType string, RestingBP int, Cholesterol int, FastingBS int, RestingECG string, MaxHR int, ExerciseAngina string, Oldpeak double, ST_Slope string, HeartDisease int"
    spark.createDataFrame([], columns).write.parquet(f"{folder}/patient_master.parquet")
    for job in (contamination.inject_bad_tokens, contamination.csv_sink_batches, contamination.clean_roundtrip_recovery, contamination.contaminate):
        assert job(spark, folder).count() == 0


def test_stray_quotes_and_line_ends(spark):
    cases = {'a,b"c,d': ["a", 'b"c', "d"], '"a,b",c': ['"a,b"', "c"], '"x""y,z",,"': ['"x""y,z"', "", '"'], ',"",': ["", '""', ""]}
    df = spark.createDataFrame([(k,) for k in cases], "line string").select("line", split_fields(F.col("line")).alias("fields"))
    assert {r.line: r.fields for r in df.collect()} == cases
    texts = spark.createDataFrame([("54",), ("54\r",), ("1\u0085",)], "t string").select(parse_int(F.col("t")).alias("n"))
    assert [r.n for r in texts.collect()] == [54, None, None]
