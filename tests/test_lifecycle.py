"""Job lifecycle: reruns add nothing, replays do not double batches, empty inboxes succeed."""

import datetime as dt

from pyspark.sql import functions as F

from hearth.plans import publish
from hearth.plans.cleaning import Inbox
from hearth.plans.publish import Landing, Store
from hearth.plans.workspace import run_folder


def test_clean_and_publish_rerun_adds_nothing(spark, small):
    box = Inbox(spark, small)
    store = Store.seeded(spark, box.tables.published_rows, box.ledger)
    landing = Landing(spark, small, store)
    first = publish.clean_and_publish_run(landing, "2027_01_01_000000", dt.datetime(2027, 1, 1))
    n1 = first.count()
    assert n1 >= box.tables.published_rows.count()
    second = publish.clean_and_publish_run(landing, "2027_01_02_000000", dt.datetime(2027, 1, 2))
    assert second.count() == n1
    assert landing.pending().count() == 0


def test_ingest_once_then_nothing(spark, small):
    box = Inbox(spark, small)
    store = Store.seeded(spark, box.tables.published_rows, box.ledger)
    landing = Landing(spark, small, store)
    first = publish.ingest_pending(landing, "2027_01_01_000000", dt.datetime(2027, 1, 1))
    assert first.count() == box.pending().count()
    again = publish.ingest_pending(landing, "2027_01_02_000000", dt.datetime(2027, 1, 2))
    assert again.count() == 0


def test_publish_twice_does_not_double(spark, small):
    root = run_folder(spark, "store")
    added = publish.publish_pending(spark, small, root).count()
    after_first = Store(spark, root).published().count()
    assert added > 0 and publish.publish_pending(spark, small, root, "2027_01_02_000000").count() == 0
    assert Store(spark, root).published().count() == after_first


def test_etl_batch_without_candidates_succeeds(spark, small):
    box = Inbox(spark, small)
    store = Store.seeded(spark, box.tables.published_rows, box.ledger)
    landing = Landing(spark, small, store)
    out_root = run_folder(spark, "runs")
    taken = 0
    while publish.etl_batch_run(landing, f"2027_01_{taken + 1:02d}_000000", dt.datetime(2027, 1, 1), out_root) is not None:
        taken += 1
        assert taken < 100
    assert taken == publish.candidates(box).count()
    assert publish.etl_batch_run(landing, "2027_02_01_000000", dt.datetime(2027, 2, 1), out_root) is None


def test_drain_laws(spark, small):
    runs = publish.drain_inbox_one_per_run(spark, small).toPandas()
    box = Inbox(spark, small)
    assert list(runs.run_no) == list(range(1, len(runs) + 1))
    assert list(runs.path) == sorted(runs.path)
    assert runs.rows_out.sum() == box.cleaned(box.pending()).count()


def test_new_ledger_entries_are_fresh(spark, small):
    entries = publish.record_publish_ledger(spark, small).toPandas()
    top = Inbox(spark, small).ledger.agg(F.max("entry_id")).first()[0]
    assert entries.entry_id.is_unique and (entries.entry_id > top).all()
    assert set(entries.stage) == {"ingest", "publish"}


def test_replace_batch_partition_is_idempotent(spark, small):
    once = publish.replace_batch_partition(spark, small).count()
    store = run_folder(spark, "store")
    publish.replace_batch_partition(spark, small, store_root=store)
    box = Inbox(spark, small)
    again = Store(spark, store)
    publish.replace_batches(spark, again, box.cleaned(box.pending()), box.pending().select("batch_id"), publish.DEFAULT_RUN)
    assert again.published().count() == once


def test_sink_refuses_to_overwrite(spark, small):
    target = run_folder(spark, "sink")
    df = spark.range(3)
    publish.write_new_folder(df, target)
    try:
        publish.write_new_folder(df, target)
        raised = False
    except Exception:
        raised = True
    assert raised and spark.read.parquet(target).count() == 3


def test_only_held_batches_without_new_rows_are_emptied_one_by_one(spark, small, monkeypatch):
    box = Inbox(spark, small)
    published = box.tables.published_rows
    held = published.first().batch_id
    store = publish.Store.seeded(spark, published, box.ledger)
    said, run = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: said.append(text) or run(self, text, *a, **k))
    batches = spark.createDataFrame([(held,), ("unknown_1",), ("unknown_2",)], "batch_id string")
    publish.replace_batches(spark, store, box.cleaned(box.pending()).limit(0), batches, publish.DEFAULT_RUN)
    assert sum(text.startswith("INSERT OVERWRITE") for text in said) == 1
    assert store.published().count() == published.where(F.col("batch_id") != held).count()
