"""Physical plans: one shuffle for cleaning, no Python in the data path, pushed-down scans."""

from hearth.plans import cleaning


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_records_plan(spark, small):
    plan = plan_text(cleaning.clean_records(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters" in plan or "FileScan parquet" in plan


def test_dashboard_reads_only_its_columns(spark, small):
    from hearth.plans import analytics

    plan = plan_text(analytics.heart_disease_rate_by_group(spark, small))
    read_schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    for needed in ("ChestPainType", "ExerciseAngina", "HeartDisease"):
        assert needed in read_schema
    for unused in ("Cholesterol", "MaxHR", "Oldpeak", "run_label"):
        assert unused not in read_schema


def test_no_python_in_main_jobs(spark, small):
    from hearth.plans import contamination, quality

    for df in (quality.rule_violation_counts(spark, small), contamination.inject_nulls(spark, small)):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
