"""Runs that stop at any write, run again, follow each other on one store, or overlap."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from hearth.plans import publish
from hearth.plans.cleaning import Inbox
from hearth.plans.publish import Landing, Store
from hearth.plans.workspace import run_folder
from hearth.schema import DATA_COLUMNS
from tests.compare import assert_same_rows

DAY = dt.datetime(2027, 1, 1)


class Stopped(Exception):
    pass


def rows(df, columns=("batch_id", *DATA_COLUMNS)):
    return df.select(*columns).collect()


@pytest.fixture(scope="module")
def undisturbed(spark, small):
    return rows(publish.clean_and_publish(spark, small))


@pytest.fixture
def stop_at(monkeypatch):
    """Lets the n-th write of a store fail, before or after it took place."""

    def arm(number, after):
        seen = []

        def guarded(write):
            def call(*args, **kwargs):
                seen.append(write)
                is_last = len(seen) == number
                if is_last and not after:
                    raise Stopped
                result = write(*args, **kwargs)
                if is_last:
                    raise Stopped
                return result

            return call

        monkeypatch.setattr(publish, "overwrite_partitions", guarded(publish.overwrite_partitions))
        for name in ("append_ledger", "retire", "stage"):
            monkeypatch.setattr(Store, name, guarded(getattr(Store, name)))

    return arm


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("number", [1, 2, 3, 4, 5])
def test_daily_job_goes_on_after_stopping_at_any_write(spark, small, undisturbed, stop_at, monkeypatch, number, after):
    root = run_folder(spark, "store")
    stop_at(number, after)
    with pytest.raises(Stopped):
        publish.clean_and_publish(spark, small, root)
    monkeypatch.undo()
    assert_same_rows(rows(publish.clean_and_publish(spark, small, root, "2027_01_02_000000")), undisturbed)
    ledger = Store(spark, root).ledger()
    new = ledger.join(Inbox(spark, small).ledger, "entry_id", "left_anti")
    assert new.count() == 2 * Inbox(spark, small).pending().count() == new.select("stage", "batch_id").distinct().count()
    assert ledger.count() == ledger.select("entry_id").distinct().count()


@pytest.mark.parametrize("number", [1, 2, 3])
def test_ingest_replay_stages_nothing_twice(spark, small, stop_at, monkeypatch, number):
    root = run_folder(spark, "store")
    stop_at(number, after=True)
    with pytest.raises(Stopped):
        publish.ingest_once(spark, small, root)
    monkeypatch.undo()
    done = publish.ingest_once(spark, small, root, "2027_01_02_000000").collect()
    box = Inbox(spark, small)
    staged = Store(spark, root).staged()
    assert_same_rows(rows(staged), rows(box.cleaned(box.pending())))
    if number < 3:  # after the third write everything was recorded already
        assert {r.path for r in done} == {r.path for r in box.pending().collect()}
        assert sum(r.rows_out for r in done) == staged.count()


def test_first_fill_that_stopped_is_done_again(spark, small, undisturbed):
    root = run_folder(spark, "store")
    box = Inbox(spark, small)
    # What is left of a fill that stopped: some rows and entries, and no mark that it ended.
    box.tables.published_rows.limit(50).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("batch_id").parquet(f"{root}/published")
    box.ledger.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/ledger/entries=first")
    assert_same_rows(rows(publish.clean_and_publish(spark, small, root)), undisturbed)


def test_jobs_follow_each_other_on_one_store(spark, small, undisturbed):
    root = run_folder(spark, "store")
    waiting = rows(publish.parquet_scan_pending(spark, small, root))
    assert_same_rows(waiting, rows(publish.publish_pending(spark, small)))
    assert_same_rows(rows(publish.parquet_scan_pending(spark, small, root)), waiting)
    publish.ingest_once(spark, small, root)
    box = Inbox(spark, small)
    added = publish.publish_pending(spark, small, root)
    published = {r.batch_id for r in box.tables.published_rows.select("batch_id").distinct().collect()}
    new = [r for r in rows(box.cleaned(box.pending())) if r.batch_id not in published]
    assert_same_rows(rows(added), waiting + new)
    assert_same_rows(rows(publish.clean_and_publish(spark, small, root)), undisturbed + waiting)
    assert publish.parquet_scan_pending(spark, small, root).isEmpty()


def test_overlapping_runs_publish_every_batch_once(spark, small, undisturbed):
    box = Inbox(spark, small)
    store = Store.seeded(spark, box.tables.published_rows, box.ledger)
    run = lambda label: publish.clean_and_publish_run(Landing(spark, small, Store(spark, store.root)), label, DAY)
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(run, ["2027_01_01_000000", "2027_01_01_000001"]))
    assert_same_rows(rows(store.published()), undisturbed)
    entries = store.ledger().join(box.ledger, "entry_id", "left_anti").where("stage = 'publish'")
    assert entries.count() == entries.select("batch_id").distinct().count() == box.pending().count()
