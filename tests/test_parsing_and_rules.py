"""Reading CSV lines and the validity rules, on small rows built here (all made up for the test)."""

import pytest
from pyspark.sql import functions as F

from hearth.functions import rules
from hearth.operators import clean
from hearth.sources import inbox

HEADER = "Age,Sex,ChestPainType,RestingBP,Cholesterol,FastingBS,RestingECG,MaxHR,ExerciseAngina,Oldpeak,ST_Slope,HeartDisease"
GOOD = "54,M,ASY,130,250,0,Normal,150,N,1.5,Flat,1"


def typed(spark, lines):
    rows = [("batches/a.csv", i + 1, line) for i, line in enumerate([HEADER] + lines)]
    files = spark.createDataFrame([("batches/a.csv",)], "path string")
    df = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    return inbox.typed_rows(df, files)


@pytest.mark.parametrize(
    "age,expected",
    [("40", 40), ("+40", 40), ("040", 40), ("40.0", None), (" 40", None), ("test", None), ("99999999999", None), ("", None)],
)
def test_integer_fields(spark, age, expected):
    row = typed(spark, [GOOD.replace("54", age, 1)]).first()
    assert row.Age == expected


@pytest.mark.parametrize(
    "text,expected",
    [("1", 1.0), ("1e0", 1.0), (" 1.5", 1.5), ("-0.0", 0.0), ("1.5d", None), ("Infinity", None), ("x", None)],
)
def test_double_fields(spark, text, expected):
    row = typed(spark, [GOOD.replace("1.5", text)]).first()
    assert row.Oldpeak == expected


def test_nan_and_infinity(spark):
    rows = typed(spark, [GOOD.replace("1.5", "NaN"), GOOD.replace("1.5", "Inf"), GOOD.replace("1.5", "-Inf")]).collect()
    values = [r.Oldpeak for r in rows]
    assert values[0] != values[0] and values[1] == float("inf") and values[2] == float("-inf")


def test_header_blank_lines_and_field_counts(spark):
    lines = ["", GOOD, "54,M", GOOD + ",extra,more", ",,,,,,,,,,,", '54,M,"ASY, atypical",130,250,0,Normal,150,N,1.5,Flat,1']
    rows = typed(spark, lines).orderBy("line_no").collect()
    assert len(rows) == 5
    assert rows[1].Sex == "M" and rows[1].ChestPainType is None
    assert rows[2].HeartDisease == "1"
    assert all(getattr(rows[3], c) is None for c in ["Age", "Sex", "HeartDisease"])
    assert rows[4].ChestPainType == "ASY, atypical" and rows[4].RestingBP == 130


def test_first_line_is_skipped_whatever_it_holds(spark):
    rows = [("batches/b.csv", 5, GOOD), ("batches/b.csv", 9, GOOD.replace("54", "60", 1))]
    df = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    out = inbox.typed_rows(df, spark.createDataFrame([("batches/b.csv",)], "path string")).collect()
    assert [r.Age for r in out] == [60]


@pytest.mark.parametrize(
    "flag,passes",
    [("0", True), ("1", True), ("01", True), ("+1", True), (" 1 ", True), ("1.0", True), ("1.9", True), ("-0.5", True),
     (".", True), ("2", False), ("-1", False), ("1e0", False), ("yes", False), ("test", False), ("100", False)],
)
def test_flag_rule(spark, flag, passes):
    df = spark.createDataFrame([(flag,)], "FastingBS string")
    assert df.select(rules.is_flag("FastingBS")).first()[0] is passes


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rules_do_not_depend_on_ansi(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        cases = [
            GOOD,
            GOOD.replace("54", "18", 1), GOOD.replace("54", "17", 1), GOOD.replace("54", "130", 1), GOOD.replace("54", "131", 1),
            GOOD.replace(",250,", ",100,"), GOOD.replace(",250,", ",99,"), GOOD.replace(",250,", ",1000,"),
            GOOD.replace(",M,", ",m,"), GOOD.replace(",Flat,", ",flat,"), GOOD[:-1] + "test", GOOD.replace("1.5", "6.2"),
            GOOD.replace("1.5", "6.3"), GOOD.replace("1.5", "-2.6"), GOOD.replace("1.5", "NaN"),
        ]
        kept = clean.apply_rules(typed(spark, cases)).orderBy("line_no").select("line_no").collect()
        assert [r.line_no for r in kept] == [2, 3, 5, 7, 9, 13, 15]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_clean_records_dedups_within_batch_only(spark):
    df = spark.createDataFrame(
        [("a", 54, "M", "ASY", 130, 250, "0", "Normal", 150, "N", 1.5, "Flat", "1")] * 2
        + [("b", 54, "M", "ASY", 130, 250, "0", "Normal", 150, "N", 1.5, "Flat", "1")],
        "batch_id string, Age int, Sex string, ChestPainType string, RestingBP int, Cholesterol int, FastingBS string, "
        "RestingECG string, MaxHR int, ExerciseAngina string, Oldpeak double, ST_Slope string, HeartDisease string",
    )
    out = clean.clean_records(df)
    assert sorted(r.batch_id for r in out.collect()) == ["a", "b"]
    assert clean.clean_records(out).count() == out.count()


def test_filter_castable_trims_and_checks_range(spark):
    df = spark.createDataFrame([(" 54 ",), ("54.0",), ("2147483648",), ("-7",), (None,)], "Age string")
    assert [r.Age for r in clean.filter_castable(df).collect()] == [" 54 ", "-7"]


def test_missing_counts_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "Oldpeak double")
    assert df.where(rules.has_missing(["Oldpeak"])).count() == 2
    assert df.select(F.lit(1)).count() == 3


def test_quotes_are_only_looked_for_in_lines_that_hold_one(spark):
    plain, quoted = GOOD, '"54","M","A ""SY""",130,"",0,Normal,150,N,1.5,Flat'
    lines = spark.createDataFrame([(1, plain), (2, quoted)], "line_no int, line string")
    rows = inbox.parse_text(lines, ("line_no",))
    values = {r.line_no: list(r)[1:] for r in rows.collect()}
    assert values[1] == plain.split(",")
    assert values[2] == ["54", "M", 'A "SY"', "130", None, "0", "Normal", "150", "N", "1.5", "Flat", None]
    # One search for enclosing quotes, not one for each of the twelve columns.
    assert rows._jdf.queryExecution().optimizedPlan().toString().lower().count("startswith(") == 1
