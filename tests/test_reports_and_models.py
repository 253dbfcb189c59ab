"""Queries without a SQL statement, checked by laws, brute force or held-out accuracy."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hearth.plans import analytics, cleaning, quality, risk_model
from hearth.schema import DATA_COLUMNS, MEASURE_COLUMNS
from hearth.sources.tables import Tables


def test_every_data_line_is_kept_or_quarantined(spark, small):
    typed = cleaning.csv_scan_typed(spark, small)
    rejected = quality.quarantine_rejected_rows(spark, small)
    kept = cleaning.clean_records(spark, small)
    assert rejected.count() + kept.count() == typed.count()
    assert rejected.select("path", "line_no").distinct().count() == rejected.count()
    assert rejected.where(F.size("reasons") == 0).count() == 0


def test_redelivered_files_match_brute_force(spark, small):
    t = Tables(spark, small)
    lines = t.inbox_lines.toPandas().sort_values(["path", "line_no"])
    files = t.inbox_files.toPandas()
    content = lines.groupby("path")["line"].apply(tuple)
    listed = files[files.path.isin(content.index)].sort_values(["arrived_at", "path"])
    first_by_content, want = {}, set()
    for path in listed.path:
        key = content[path]
        if key in first_by_content:
            want.add((path, first_by_content[key]))
        else:
            first_by_content[key] = path
    got = {(r.path, r.original_path) for r in quality.redelivered_files(spark, small).collect()}
    assert got == want


def test_distinct_estimates_within_two_percent(spark, small):
    published = Tables(spark, small).published_rows.toPandas()
    published["Oldpeak"] = published["Oldpeak"].replace(-0.0, 0.0)
    exact = {c: published[c].nunique() for c in DATA_COLUMNS}
    exact["profile"] = len(published[DATA_COLUMNS].drop_duplicates())
    for r in analytics.approx_distinct_profiles(spark, small).collect():
        assert abs(r.estimate - exact[r.column]) <= 0.02 * exact[r.column]


def test_quantiles_within_rank_error(spark, small):
    published = Tables(spark, small).published_rows.toPandas()
    n = len(published)
    for r in analytics.approx_numeric_quantiles(spark, small).collect():
        ordered = np.sort(published[r.column].astype(float).to_numpy())
        positions = np.nonzero(ordered == r.value)[0] + 1
        assert positions.size > 0
        assert np.min(np.abs(positions - r.p * n)) <= 0.01 * n
    assert {r.column for r in analytics.approx_numeric_quantiles(spark, small).collect()} == set(MEASURE_COLUMNS)


def _auc(labels, scores):
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    pos = labels == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_risk_model_held_out_quality(spark, small):
    scored = risk_model.heart_disease_risk_model(spark, small).toPandas()
    assert scored.probability.between(0, 1).all()
    p = scored.probability.clip(1e-15, 1 - 1e-15)
    log_loss = -np.mean(scored.label * np.log(p) + (1 - scored.label) * np.log(1 - p))
    assert _auc(scored.label, scored.probability) >= 0.77
    assert log_loss <= 0.56


def test_batch_scoring_keeps_cleaned_rows(spark, small):
    scored = risk_model.heart_disease_batch_scoring(spark, small)
    cleaned = cleaning.clean_records(spark, small)
    assert scored.drop("probability").exceptAll(cleaned).count() == 0
    assert scored.count() == cleaned.count()
    frame = scored.toPandas()
    usable = frame.HeartDisease.str.strip().isin(["0", "1"])
    assert _auc(frame[usable].HeartDisease.str.strip().astype(int), frame[usable].probability) >= 0.75
