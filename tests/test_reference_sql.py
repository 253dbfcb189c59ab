"""Each job against an independent DuckDB statement of what it returns, on the small and odd tables."""

import pytest

from hearth.plans import analytics, cleaning, contamination, ledger, publish, quality
from hearth.plans import reference_sql as R
from tests.compare import assert_same_rows, duck

CASES = [
    (cleaning.csv_scan_typed, R.TYPED_BATCH_ROWS_SQL),
    (cleaning.drop_missing, R.COMPLETE_ROWS_SQL),
    (cleaning.filter_range, R.IN_RANGE_ROWS_SQL),
    (cleaning.filter_domain, R.IN_DOMAIN_ROWS_SQL),
    (cleaning.filter_flag, R.VALID_FLAG_ROWS_SQL),
    (cleaning.apply_rules, R.RULE_PASSING_ROWS_SQL),
    (cleaning.dedup_rows, R.DISTINCT_ROWS_PER_FILE_SQL),
    (cleaning.clean_records, R.CLEAN_ROWS_PER_BATCH_SQL),
    (cleaning.etl_all_pending, R.CLEAN_PENDING_PER_BATCH_SQL),
    (cleaning.clean_whole_inbox_as_one_batch, R.CLEAN_PENDING_AS_ONE_BATCH_SQL),
    (quality.rule_violation_counts, R.RULE_FAILURES_PER_FILE_SQL),
    (quality.flag_value_census, R.FLAG_CENSUS_SQL),
    (quality.null_rate_by_column, R.NULL_SHARE_SQL),
    (quality.bad_token_report, R.BAD_TOKENS_PER_FILE_SQL),
    (quality.malformed_line_report, R.FIELD_COUNT_SQL),
    (quality.header_check, R.HEADER_STATUS_SQL),
    (ledger.pending_inbox_files, R.PENDING_STATUS_SQL),
    (ledger.replayed_ingest_entries, R.REPEATED_INGESTS_SQL),
    (ledger.stuck_files, R.STUCK_FILES_SQL),
    (ledger.published_replay_batches, R.REPLAYED_BATCHES_SQL),
    (ledger.published_rows_per_run, R.ROWS_PER_RUN_SQL),
    (ledger.cross_batch_duplicates, R.CROSS_BATCH_PROFILES_SQL),
    (analytics.heart_disease_rate_by_group, R.RATE_BY_PAIN_AND_ANGINA_SQL),
    (analytics.age_band_profile, R.AGE_BAND_SQL),
    (analytics.heart_disease_by_sex, R.PATIENTS_BY_SEX_SQL),
    (analytics.column_profile, R.SOURCE_COLUMN_PROFILE_SQL),
    (analytics.duplicate_profiles_in_master, R.REPEATED_PROFILES_SQL),
    (publish.publish_once, R.UNPUBLISHED_STAGED_SQL),
    (publish.dedup_published_latest_run, R.LATEST_RUN_ROWS_SQL),
    (contamination.split_batches, R.SPLIT_BATCHES_SQL),
    (quality.domain_value_census, R.DOMAIN_CENSUS_SQL),
    (quality.parse_failure_report, R.PARSE_FAILURES_SQL),
    (quality.batch_quality_summary, R.BATCH_QUALITY_SQL),
    (quality.file_quarantine, R.FILE_QUARANTINE_SQL),
    (ledger.late_file_report, R.LATE_FILES_SQL),
    (ledger.ledger_gap_check, R.LEDGER_GAPS_SQL),
    (publish.scan_pending_batches, R.PENDING_WITH_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert_same_rows(got, duck(folder, sql))
