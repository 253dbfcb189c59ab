"""Reference SQL (DuckDB dialect) that states what each query returns, over the tables as views.

These are independent restatements used to check the Spark jobs: the CSV reading rules are
re-expressed with DuckDB's regular expressions (which have no look-ahead, so fields are matched
rather than split), and every report is a plain GROUP BY.
"""

from __future__ import annotations

from hearth.schema import DATA_COLUMNS, DOMAINS, EXPECTED_HEADER, RANGES, SOURCE_NUMERIC_COLUMNS

_FLAG = r"\s*(\+?0*[01](\.[0-9]*)?|-0+(\.[0-9]*)?|[+-]?\.[0-9]*)\s*"
_INT = r"[+-]?[0-9]+"
_DEC = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"


def _unquote(x: str) -> str:
    return (
        f"CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
        f"THEN replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END"
    )


def _typed(c: str) -> str:
    if c in ("Age", "RestingBP", "Cholesterol", "MaxHR"):
        return f"CASE WHEN regexp_full_match({c}, '{_INT}') THEN TRY_CAST({c} AS INTEGER) END AS {c}"
    if c == "Oldpeak":
        t = _TRIM.format(c)
        return (
            f"CASE WHEN regexp_full_match({c}, '{_DEC}') THEN TRY_CAST({t} AS DOUBLE) "
            f"WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN {t} = 'Inf' THEN CAST('Infinity' AS DOUBLE) "
            f"WHEN {t} = '-Inf' THEN CAST('-Infinity' AS DOUBLE) END AS {c}"
        )
    return c


def _batch_files(folders: str) -> str:
    return f"SELECT path FROM inbox_files WHERE regexp_full_match(path, '{folders}/[^/]*\\.csv')"


BOTH_FOLDERS = "batches(/processed)?"
INBOX_ONLY = "batches"

# Pending: in `batches` directly, named .csv, with no ingest entry for its path.
PENDING_FILES_SQL = (
    f"SELECT path FROM ({_batch_files(INBOX_ONLY)}) f "
    "WHERE path NOT IN (SELECT path FROM run_ledger WHERE stage = 'ingest' AND path IS NOT NULL)"
)


def parsed_rows_ctes(files_sql: str) -> str:
    """CTEs `data` (data lines), `texts` (fields as text) and `typed` (declared types)."""
    fields = ", ".join(f"NULLIF({_unquote(f'f[{i + 1}]')}, '') AS {c}" for i, c in enumerate(DATA_COLUMNS))
    typed = ", ".join(_typed(c) for c in DATA_COLUMNS)
    return f"""
files AS ({files_sql}),
firsts AS (SELECT l.path, min(l.line_no) AS first_no FROM inbox_lines l JOIN files USING (path) GROUP BY l.path),
data AS (
  SELECT l.path, l.line_no, l.line FROM inbox_lines l JOIN firsts f ON l.path = f.path AND l.line_no > f.first_no
  WHERE l.line <> ''),
split AS (SELECT path, line_no, line, regexp_extract_all(line || ',', '("[^"]*(?:""[^"]*)*"|[^,]*),', 1) AS f FROM data),
texts AS (SELECT path, line_no, line, {fields} FROM split),
typed AS (SELECT path, line_no, line, {typed} FROM texts)"""


def _not_null() -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in DATA_COLUMNS) + " AND NOT isnan(Oldpeak)"


def _in(c: str) -> str:
    return f"{c} IN ({', '.join(repr(v) for v in DOMAINS[c])})"


def _between(c: str) -> str:
    lo, hi = RANGES[c]
    return f"{c} BETWEEN {lo} AND {hi}"


RANGE_PREDICATE = " AND ".join(_between(c) for c in RANGES)
DOMAIN_PREDICATE = " AND ".join(_in(c) for c in DOMAINS)
FLAG_PREDICATE = f"regexp_full_match(FastingBS, '{_FLAG}') AND regexp_full_match(HeartDisease, '{_FLAG}')"
RULES_PREDICATE = f"Age IS NOT NULL AND {RANGE_PREDICATE} AND {DOMAIN_PREDICATE} AND {FLAG_PREDICATE}"
CLEAN_PREDICATE = f"{_not_null()} AND {RULES_PREDICATE}"

_COLS = ", ".join(DATA_COLUMNS)
_TYPED_BOTH = "WITH " + parsed_rows_ctes(_batch_files(BOTH_FOLDERS))

TYPED_BATCH_ROWS_SQL = f"{_TYPED_BOTH} SELECT path, line_no, {_COLS} FROM typed"
COMPLETE_ROWS_SQL = f"{_TYPED_BOTH} SELECT path, line_no, {_COLS} FROM typed WHERE {_not_null()}"
IN_RANGE_ROWS_SQL = f"{_TYPED_BOTH} SELECT path, line_no, {_COLS} FROM typed WHERE {RANGE_PREDICATE}"
IN_DOMAIN_ROWS_SQL = f"{_TYPED_BOTH} SELECT path, line_no, {_COLS} FROM typed WHERE {DOMAIN_PREDICATE}"
VALID_FLAG_ROWS_SQL = f"{_TYPED_BOTH} SELECT path, line_no, {_COLS} FROM typed WHERE {FLAG_PREDICATE}"
RULE_PASSING_ROWS_SQL = f"{_TYPED_BOTH} SELECT path, line_no, {_COLS} FROM typed WHERE {RULES_PREDICATE}"
DISTINCT_ROWS_PER_FILE_SQL = f"{_TYPED_BOTH} SELECT DISTINCT path, {_COLS} FROM typed"
_BATCH_ID = "regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\\.csv$', '')"
CLEAN_ROWS_PER_BATCH_SQL = f"{_TYPED_BOTH} SELECT DISTINCT {_BATCH_ID} AS batch_id, {_COLS} FROM typed WHERE {CLEAN_PREDICATE}"

_TYPED_PENDING = "WITH " + parsed_rows_ctes(PENDING_FILES_SQL)
CLEAN_PENDING_PER_BATCH_SQL = f"{_TYPED_PENDING} SELECT DISTINCT {_BATCH_ID} AS batch_id, {_COLS} FROM typed WHERE {CLEAN_PREDICATE}"
CLEAN_PENDING_AS_ONE_BATCH_SQL = f"{_TYPED_PENDING} SELECT DISTINCT {_COLS} FROM typed WHERE {CLEAN_PREDICATE}"

_FAILS = [("missing", f"NOT ({_not_null()})")] + [
    ("R1", "Age IS NULL"),
    ("R2", f"NOT coalesce({_between('Age')}, false)"),
    ("R3", f"NOT coalesce({_in('Sex')}, false)"),
    ("R4", f"NOT coalesce({_in('ChestPainType')}, false)"),
    ("R5", f"NOT coalesce({_between('RestingBP')}, false)"),
    ("R6", f"NOT coalesce({_between('Cholesterol')}, false)"),
    ("R7", f"NOT coalesce(regexp_full_match(FastingBS, '{_FLAG}'), false)"),
    ("R8", f"NOT coalesce({_in('RestingECG')}, false)"),
    ("R9", f"NOT coalesce({_between('MaxHR')}, false)"),
    ("R10", f"NOT coalesce({_in('ExerciseAngina')}, false)"),
    ("R11", f"NOT coalesce({_between('Oldpeak')}, false)"),
    ("R12", f"NOT coalesce({_in('ST_Slope')}, false)"),
    ("R13", f"NOT coalesce(regexp_full_match(HeartDisease, '{_FLAG}'), false)"),
]
RULE_FAILURES_PER_FILE_SQL = f"{_TYPED_BOTH} " + " UNION ALL ".join(
    f"SELECT path, '{code}' AS rule, count(*) AS rows, sum(CASE WHEN {cond} THEN 1 ELSE 0 END) AS failed FROM typed GROUP BY path"
    for code, cond in _FAILS
)

FLAG_CENSUS_SQL = f"{_TYPED_BOTH} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column, {c} AS value, count(*) AS rows, coalesce(regexp_full_match({c}, '{_FLAG}'), false) AS passes FROM typed GROUP BY {c}"
    for c in ("FastingBS", "HeartDisease")
)

NULL_SHARE_SQL = f"{_TYPED_BOTH} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) AS rows, "
    f"sum(CASE WHEN {c} IS NULL{' OR isnan(Oldpeak)' if c == 'Oldpeak' else ''} THEN 1 ELSE 0 END) AS nulls, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE sum(CASE WHEN {c} IS NULL{' OR isnan(Oldpeak)' if c == 'Oldpeak' else ''} THEN 1 ELSE 0 END) / count(*) END AS null_share FROM typed"
    for c in DATA_COLUMNS
)

BAD_TOKENS_PER_FILE_SQL = f"{_TYPED_BOTH} " + " UNION ALL ".join(
    f"SELECT path, '{c}' AS column, count(*) AS cells FROM texts WHERE {c} = 'test' GROUP BY path" for c in DATA_COLUMNS
)

FIELD_COUNT_SQL = (
    f"{_TYPED_BOTH} SELECT path, line_no, CAST(len(f) AS INTEGER) AS fields, line AS raw FROM split WHERE len(f) <> {len(DATA_COLUMNS)}"
)

_HEADER_STATUS = f"""CASE
  WHEN first = '{EXPECTED_HEADER}' THEN 'exact'
  WHEN first = chr(65279) || '{EXPECTED_HEADER}' THEN 'bom'
  WHEN lower(first) = lower('{EXPECTED_HEADER}') THEN 'case'
  WHEN len(string_split(first, ',')) = {len(DATA_COLUMNS)}
   AND list_sort(string_split(first, ',')) = list_sort({[c for c in DATA_COLUMNS]}) THEN 'order'
  ELSE 'other' END"""

HEADER_STATUS_SQL = f"""
WITH files AS ({_batch_files(BOTH_FOLDERS)}),
firsts AS (SELECT l.path, arg_min(l.line, l.line_no) AS first FROM inbox_lines l JOIN files USING (path) GROUP BY l.path)
SELECT path, {_HEADER_STATUS} AS status
FROM firsts"""

PENDING_STATUS_SQL = """
SELECT f.path, CASE
  WHEN regexp_full_match(f.path, 'batches/processed/[^/]*') THEN 'processed'
  WHEN NOT ends_with(f.path, '.csv') THEN 'ignored'
  WHEN regexp_full_match(f.path, 'batches/[^/]*')
   AND f.path IN (SELECT path FROM run_ledger WHERE stage = 'ingest' AND path IS NOT NULL) THEN 'ingested'
  ELSE 'pending' END AS status
FROM inbox_files f"""

REPEATED_INGESTS_SQL = """
SELECT batch_id, count(*) AS entries,
  arg_min(run_label, (recorded_at, run_label)) AS first_label,
  arg_max(run_label, (recorded_at, run_label)) AS last_label
FROM run_ledger WHERE stage = 'ingest' GROUP BY batch_id HAVING count(*) >= 2"""

STUCK_FILES_SQL = """
SELECT f.path, count(*) AS entries, arg_max(l.run_label, (l.recorded_at, l.run_label)) AS last_label
FROM inbox_files f JOIN run_ledger l ON l.stage = 'ingest' AND l.path = f.path
WHERE regexp_full_match(f.path, 'batches/[^/]*')
GROUP BY f.path"""

REPLAYED_BATCHES_SQL = """
SELECT batch_id, count(DISTINCT run_label) AS labels, count(*) AS rows, max(run_label) AS latest_label
FROM published_rows GROUP BY batch_id HAVING count(DISTINCT run_label) >= 2"""

ROWS_PER_RUN_SQL = "SELECT run_label, count(DISTINCT batch_id) AS batches, count(*) AS rows FROM published_rows GROUP BY run_label"

RATE_BY_PAIN_AND_ANGINA_SQL = """
SELECT ChestPainType, ExerciseAngina, count(*) AS rows,
  sum(CASE WHEN HeartDisease = '1' THEN 1 ELSE 0 END) AS positive,
  sum(CASE WHEN HeartDisease = '1' THEN 1 ELSE 0 END) / count(*) AS rate
FROM published_rows GROUP BY ChestPainType, ExerciseAngina"""

AGE_BAND_SQL = """
SELECT CAST(floor(Age / 10) * 10 AS INTEGER) AS band, count(*) AS rows,
  sum(CASE WHEN HeartDisease = '1' THEN 1 ELSE 0 END) AS positive,
  avg(Cholesterol) AS mean_cholesterol, avg(RestingBP) AS mean_resting_bp, avg(MaxHR) AS mean_max_hr
FROM published_rows GROUP BY 1"""

PATIENTS_BY_SEX_SQL = """
SELECT Sex, count(*) AS rows, sum(CASE WHEN HeartDisease = '1' THEN 1 ELSE 0 END) AS positive
FROM published_rows GROUP BY Sex"""

SOURCE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS non_null, count(*) - count({c}) AS nulls, "
    f"sum(CASE WHEN {c} = 0 THEN 1 ELSE 0 END) AS zeros, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, "
    f"avg({c}) AS mean, stddev_samp({c}) AS stddev FROM patient_master"
    for c in SOURCE_NUMERIC_COLUMNS
)

REPEATED_PROFILES_SQL = f"""
SELECT {_COLS}, count(*) AS copies, min(record_id) AS first_record_id
FROM patient_master GROUP BY ALL HAVING count(*) >= 2"""

CROSS_BATCH_PROFILES_SQL = f"""
SELECT {_COLS}, count(DISTINCT batch_id) AS batches, count(*) AS rows
FROM published_rows GROUP BY ALL HAVING count(DISTINCT batch_id) >= 2"""

UNPUBLISHED_STAGED_SQL = """
WITH entries AS (
  SELECT batch_id, regexp_extract(path, '([^/]*)$', 1) AS name FROM run_ledger WHERE stage = 'ingest'),
listed AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS name FROM inbox_files
  WHERE regexp_full_match(path, 'batches(/processed)?/[^/]*')),
staged AS (SELECT DISTINCT e.batch_id FROM entries e JOIN listed l USING (name)),
latest AS (
  SELECT batch_id, arg_max(run_label, (recorded_at, run_label)) AS run_label, max(recorded_at) AS ingested_at
  FROM run_ledger WHERE stage = 'ingest' GROUP BY batch_id)
SELECT s.batch_id, l.run_label, l.ingested_at FROM staged s JOIN latest l USING (batch_id)
WHERE s.batch_id NOT IN (SELECT batch_id FROM run_ledger WHERE stage = 'publish')
  AND s.batch_id NOT IN (SELECT batch_id FROM published_rows)"""

LATEST_RUN_ROWS_SQL = """
SELECT p.* FROM published_rows p
JOIN (SELECT batch_id, max(run_label) AS run_label FROM published_rows GROUP BY batch_id) m USING (batch_id, run_label)"""


def batch_of_position_sql(batches: int = 10) -> str:
    """record_id and batch_no: consecutive slices of floor(n / batches) rows, the last takes the rest."""
    return f"""
WITH n AS (SELECT count(*) AS n FROM patient_master),
ranked AS (SELECT record_id, row_number() OVER (ORDER BY record_id) - 1 AS i FROM patient_master)
SELECT record_id, CAST(CASE WHEN n.n // {batches} = 0 THEN {batches - 1}
  ELSE least(i // (n.n // {batches}), {batches - 1}) END AS INTEGER) AS batch_no
FROM ranked, n"""


SPLIT_BATCHES_SQL = batch_of_position_sql()


def _near(c: str) -> str:
    lowered = ", ".join(repr(v.lower()) for v in DOMAINS[c])
    return f"coalesce(lower({_TRIM.format(c)}) IN ({lowered}), false)"


DOMAIN_CENSUS_SQL = f"{_TYPED_BOTH} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column, {c} AS value, count(*) AS rows, coalesce({_in(c)}, false) AS allowed, "
    f"NOT coalesce({_in(c)}, false) AND {_near(c)} AS near FROM typed GROUP BY {c}"
    for c in DOMAINS
)

PARSE_FAILURES_SQL = f"{_TYPED_BOTH}, fails AS (" + " UNION ALL ".join(
    f"SELECT x.path, '{c}' AS column, x.{c} AS text FROM texts x JOIN typed t USING (path, line_no) "
    f"WHERE x.{c} IS NOT NULL AND t.{c} IS NULL"
    for c in ("Age", "RestingBP", "Cholesterol", "MaxHR", "Oldpeak")
) + ") SELECT path, \"column\", count(*) AS failures, min(text) AS example FROM fails GROUP BY path, \"column\""

BATCH_QUALITY_SQL = f"""{_TYPED_BOTH},
line_counts AS (SELECT l.path, count(*) AS lines FROM inbox_lines l JOIN files USING (path) GROUP BY l.path),
data_counts AS (SELECT path, count(*) AS data_rows FROM typed GROUP BY path),
distinct_rows AS (SELECT DISTINCT path, {_COLS} FROM typed),
distinct_counts AS (
  SELECT path, count(*) AS distinct_rows,
    sum(CASE WHEN {_not_null()} THEN 1 ELSE 0 END) AS complete_rows,
    sum(CASE WHEN {CLEAN_PREDICATE} THEN 1 ELSE 0 END) AS kept_rows
  FROM distinct_rows GROUP BY path)
SELECT l.path, l.lines, coalesce(d.data_rows, 0) AS data_rows, coalesce(c.distinct_rows, 0) AS distinct_rows,
  coalesce(c.complete_rows, 0) AS complete_rows, coalesce(c.kept_rows, 0) AS kept_rows
FROM line_counts l LEFT JOIN data_counts d USING (path) LEFT JOIN distinct_counts c USING (path)"""

LATE_FILES_SQL = f"""
WITH w AS (SELECT max(recorded_at) AS w FROM run_ledger WHERE stage = 'ingest'),
pending AS ({PENDING_FILES_SQL})
SELECT f.path, f.arrived_at, (epoch_us(w.w) - epoch_us(f.arrived_at)) // 1000000 AS lag_seconds
FROM inbox_files f JOIN pending USING (path), w
WHERE w.w IS NOT NULL AND f.arrived_at < w.w"""

LEDGER_GAPS_SQL = """
WITH pub AS (SELECT DISTINCT batch_id FROM published_rows),
pe AS (SELECT DISTINCT batch_id FROM run_ledger WHERE stage = 'publish'),
ie AS (SELECT DISTINCT batch_id FROM run_ledger WHERE stage = 'ingest'),
listed AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM inbox_files)
SELECT batch_id, 'published_unrecorded' AS issue FROM pub WHERE batch_id NOT IN (SELECT batch_id FROM pe)
UNION SELECT batch_id, 'recorded_unpublished' FROM pe WHERE batch_id NOT IN (SELECT batch_id FROM pub)
UNION SELECT batch_id, 'published_not_ingested' FROM pe WHERE batch_id NOT IN (SELECT batch_id FROM ie)
UNION SELECT l.batch_id, 'ingested_not_moved' FROM run_ledger l
  WHERE l.stage = 'ingest'
    AND regexp_extract(l.path, '([^/]*)$', 1) IN (SELECT name FROM listed WHERE regexp_full_match(path, 'batches/[^/]*'))
    AND regexp_extract(l.path, '([^/]*)$', 1) NOT IN (SELECT name FROM listed WHERE regexp_full_match(path, 'batches/processed/[^/]*'))"""

PENDING_WITH_ROWS_SQL = (
    f"{_TYPED_PENDING} SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, count(*) AS data_rows FROM typed GROUP BY path"
)

_INBOX_CSV = "SELECT path FROM inbox_files WHERE regexp_full_match(path, 'batches/[^/]*\\.csv')"
FILE_QUARANTINE_SQL = f"""WITH {parsed_rows_ctes(_INBOX_CSV)},
inbox AS (SELECT path FROM inbox_files WHERE regexp_full_match(path, 'batches/[^/]*')),
line_counts AS (SELECT l.path, count(*) AS n FROM inbox_lines l JOIN files USING (path) GROUP BY l.path),
row_counts AS (SELECT path, count(*) AS r FROM typed GROUP BY path),
heads AS (SELECT l.path, arg_min(l.line, l.line_no) AS first FROM inbox_lines l JOIN files USING (path) GROUP BY l.path),
reasons AS (
  SELECT i.path, CASE
    WHEN NOT ends_with(i.path, '.csv') THEN 'not_csv'
    WHEN coalesce(c.n, 0) = 0 THEN 'empty'
    WHEN coalesce(r.r, 0) = 0 THEN 'no_rows'
    WHEN h.first IS NOT NULL AND {_HEADER_STATUS.replace("first", "h.first")} IN ('order', 'other') THEN 'bad_header'
  END AS reason
  FROM inbox i LEFT JOIN line_counts c USING (path) LEFT JOIN row_counts r USING (path) LEFT JOIN heads h USING (path))
SELECT path, reason FROM reasons WHERE reason IS NOT NULL"""
