"""The cardiac screening record: its twelve fields, their declared types and validity rules.

Everything that encodes the meaning of a record lives here, as data, so that operators stay
generic: a different record layout is a different set of these constants.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve data fields, in the order they appear in every batch file and table.
DATA_COLUMNS = [
    "Age", "Sex", "ChestPainType", "RestingBP", "Cholesterol", "FastingBS",
    "RestingECG", "MaxHR", "ExerciseAngina", "Oldpeak", "ST_Slope", "HeartDisease",
]

# Declared types when a batch file is read: four integer measurements, one double, and seven
# text fields. The two 0/1 flags stay text, so the published table keeps them as read.
INT_COLUMNS = ["Age", "RestingBP", "Cholesterol", "MaxHR"]
DOUBLE_COLUMNS = ["Oldpeak"]
TEXT_COLUMNS = [c for c in DATA_COLUMNS if c not in INT_COLUMNS + DOUBLE_COLUMNS]
MEASURE_COLUMNS = INT_COLUMNS + DOUBLE_COLUMNS

CATEGORY_COLUMNS = ["Sex", "ChestPainType", "RestingECG", "ExerciseAngina", "ST_Slope"]
FLAG_COLUMNS = ["FastingBS", "HeartDisease"]

# In the clean source table the flags are integers, so it has seven numeric columns.
SOURCE_NUMERIC_COLUMNS = ["Age", "RestingBP", "Cholesterol", "FastingBS", "MaxHR", "Oldpeak", "HeartDisease"]

EXPECTED_HEADER = ",".join(DATA_COLUMNS)

_TYPE_OF = {c: T.IntegerType() for c in INT_COLUMNS} | {"Oldpeak": T.DoubleType()}

BATCH_SCHEMA = T.StructType(
    [T.StructField(c, _TYPE_OF.get(c, T.StringType()), True) for c in DATA_COLUMNS]
)

SOURCE_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType(), False)]
    + [
        T.StructField(c, T.IntegerType() if c in FLAG_COLUMNS else _TYPE_OF.get(c, T.StringType()), True)
        for c in DATA_COLUMNS
    ]
)

# Inclusive bounds of the measured values.
RANGES = {
    "Age": (18, 130),
    "RestingBP": (80, 250),
    "Cholesterol": (100, 1000),
    "MaxHR": (60, 202),
    "Oldpeak": (-2.6, 6.2),
}

# Allowed values of the category fields, compared exactly.
DOMAINS = {
    "Sex": ["M", "F"],
    "ChestPainType": ["TA", "ATA", "NAP", "ASY"],
    "RestingECG": ["Normal", "ST", "LVH"],
    "ExerciseAngina": ["Y", "N"],
    "ST_Slope": ["Up", "Flat", "Down"],
}

# A flag passes when its text is a plain decimal whose value truncated toward zero is 0 or 1,
# optionally surrounded by ASCII white space.
FLAG_PATTERN = r"^\s*(\+?0*[01](\.[0-9]*)?|-0+(\.[0-9]*)?|[+-]?\.[0-9]*)\s*\z"

# The thirteen validity rules, in order: (code, column, kind). Kind "int" means the value is an
# integer, "range" the bounds above, "domain" the allowed set above, "flag" the flag pattern.
RULES = [
    ("R1", "Age", "int"),
    ("R2", "Age", "range"),
    ("R3", "Sex", "domain"),
    ("R4", "ChestPainType", "domain"),
    ("R5", "RestingBP", "range"),
    ("R6", "Cholesterol", "range"),
    ("R7", "FastingBS", "flag"),
    ("R8", "RestingECG", "domain"),
    ("R9", "MaxHR", "range"),
    ("R10", "ExerciseAngina", "domain"),
    ("R11", "Oldpeak", "range"),
    ("R12", "ST_Slope", "domain"),
    ("R13", "HeartDisease", "flag"),
]

RULE_CODES = ["missing"] + [code for code, _, _ in RULES]

# Published rows carry the batch they were cleaned in and the label of the cleaning run.
PUBLISHED_COLUMNS = ["batch_id", "run_label"] + DATA_COLUMNS

PUBLISHED_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.StringType(), True), T.StructField("run_label", T.StringType(), True)]
    + list(BATCH_SCHEMA.fields)
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType(), True),
        T.StructField("stage", T.StringType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("run_label", T.StringType(), True),
        T.StructField("recorded_at", T.TimestampNTZType(), True),
    ]
)

# Times in the landing listing and the ledger are UTC wall-clock times without a time zone.
LISTING_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType(), True), T.StructField("arrived_at", T.TimestampNTZType(), True)]
)

# Run labels are the run's clock formatted this way; the format sorts by time.
RUN_LABEL_FORMAT = "yyyy_MM_dd_HHmmss"

# Landing folder layout: files wait directly in INBOX_FOLDER and are retired to PROCESSED_FOLDER.
INBOX_FOLDER = "batches"
PROCESSED_FOLDER = "batches/processed"
BATCH_SUFFIX = ".csv"
