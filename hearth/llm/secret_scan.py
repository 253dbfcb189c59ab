"""Secrets in every version of every file, without scanning the same text twice.

A text is a blob, named by its SHA-256. A ledger remembers which blobs were scanned with which
version of which rule, and what was found there. A run scans only the pairs of blob and rule version
that the ledger doesn't have, once per blob however many paths hold it, and then joins the findings
back to all paths. After a rule changed, only that rule is run again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans.workspace import exists, freeze


class Rule(NamedTuple):
    """What a kind of secret looks like. Raise `version` with every change, so that texts are scanned again."""

    version: int
    pattern: str
    any_case: bool = False
    # Matches whose `group` has fewer characters than this are dropped.
    shortest: int = 0
    group: int = 0


# Kinds in the order in which findings at one position are listed.
RULES = {
    "assign": Rule(
        1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", any_case=True, shortest=6, group=2
    ),
    "access": Rule(1, r"AKIA[A-Z0-9]+", shortest=20),
    "hex": Rule(1, r"[0-9a-f]{24,}"),
    "private_key": Rule(1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    "web_token": Rule(1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    "url_password": Rule(1, r"://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
}

# `scanned` and `rule` hold a kind and the version of its rule, as in `hex@1`.
LEDGER_SCHEMA = "blob string, scanned array<string>, findings array<struct<start: int, end: int, rule: string>>"
_FINDINGS = "array<struct<start: int, kind_no: int, end: int, kind: string>>"


def find_secrets(text: str, rule: Rule) -> list[tuple[int, int]]:
    """Start and end (exclusive) of each match in code points, leftmost first and without overlaps."""
    matches = re.finditer(rule.pattern, text, re.ASCII | (re.IGNORECASE if rule.any_case else 0))
    return [m.span() for m in matches if m.end(rule.group) - m.start(rule.group) >= rule.shortest]


def _names(rules: dict[str, Rule]) -> dict[str, Rule]:
    return {f"{kind}@{rule.version}": rule for kind, rule in rules.items()}


def _scan(unseen: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """Ledger rows for `unseen` (blob, content, scanned: the rule versions to run)."""

    named = _names(rules)
    finding = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("rule", pa.string())]))

    def of_text(text: str, names: list[str]) -> list[dict]:
        return [{"start": start, "end": end, "rule": name} for name in names for start, end in find_secrets(text, named[name])]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blobs, contents, scanned = batch.columns
            found = [of_text(text.as_py(), names.as_py()) for text, names in zip(contents, scanned)]
            yield pa.RecordBatch.from_arrays([blobs, scanned, pa.array(found, finding)], ["blob", "scanned", "findings"])

    return unseen.select("blob", "content", "scanned").mapInArrow(of_batches, LEDGER_SCHEMA)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """What was scanned so far; empty where no run has written a ledger yet."""
    if not exists(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def _rule_names(rules: dict[str, Rule]) -> Column:
    return F.array(*[F.lit(name) for name in _names(rules)])


def scan_versions(
    versions: DataFrame, ledger: str, path: tuple[str, ...] = ("doc_id",), content: str = "text", rules: dict[str, Rule] = RULES
) -> DataFrame:
    """The `path` columns, blob and findings, one row per row of `versions`.

    `versions` has a row for each version of each file; `path` are the columns that name it, the only
    ones read besides `content`. Null content counts as empty. Repeated rows each get a row. findings
    holds (start, kind_no, end, kind) by start and then in the order of `rules`; kind_no counts from 1.

    `ledger` is a folder that lasts from run to run. It is only added to, and each of its rows is whole
    by itself, so a run that stops half-way loses nothing and the next one scans the rest.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(content), F.lit(""))
    addressed = freeze(versions.select(F.struct(*path).alias("path"), F.sha2(text, 256).alias("blob")), spark, "blobs")

    # Texts are combined per blob before the shuffle, so a file with very many copies is sent few times.
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("content")).groupBy("blob").agg(F.first("content").alias("content"))
    if exists(spark, ledger):
        seen = read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("seen"))
        missing = F.array_except(_rule_names(rules), F.coalesce("seen", F.array().cast("array<string>")))
        todo = addressed.select("blob").distinct().join(seen, "blob", "left").select("blob", missing.alias("scanned"))
        # Written first: a few new blobs are then sought where the texts are read, before any shuffle.
        todo = freeze(todo.where(F.size("scanned") > 0), spark, "unseen-blobs")
        unseen = blobs.join(todo.select("blob"), "blob", "left_semi").join(todo, "blob")
    else:
        unseen = blobs.withColumn("scanned", _rule_names(rules))
    _scan(unseen, rules).write.mode("append").parquet(ledger)

    return addressed.join(_current_findings(spark, ledger, rules), "blob", "left").select(
        "path.*", "blob", F.coalesce("findings", F.array().cast(_FINDINGS)).alias("findings")
    )


def _current_findings(spark: SparkSession, ledger: str, rules: dict[str, Rule]) -> DataFrame:
    """Blobs with findings of the rules' present versions. Pairs scanned by two runs at once count once."""
    found = read_ledger(spark, ledger).select("blob", F.filter("findings", lambda f: f["rule"].isin(*_names(rules))).alias("found"))
    listed = F.transform(
        F.flatten(F.collect_list("found")),
        lambda f: F.struct(
            f["start"].alias("start"), F.array_position(_rule_names(rules), f["rule"]).cast("int").alias("kind_no"),
            f["end"].alias("end"), F.substring_index(f["rule"], "@", 1).alias("kind"),
        ),
    )
    per_blob = found.where(F.size("found") > 0).groupBy("blob").agg(F.array_sort(F.array_distinct(listed)).alias("findings"))
    # Written first, so that the join sees its size and can split a blob that very many paths share.
    return freeze(per_blob, spark, "findings")


def spans_text(findings: Column) -> Column:
    """Findings as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
