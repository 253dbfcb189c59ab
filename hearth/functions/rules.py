"""Validity rules as boolean column expressions.

Every predicate here is total: it returns true or false, never null, so a rule that cannot be
decided (a null value) rejects the row, and no predicate depends on the session's ANSI setting.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearth.schema import DATA_COLUMNS, DOMAINS, FLAG_PATTERN, RANGES, RULES


def in_range(name: str, bounds: dict | None = None) -> Column:
    lo, hi = (bounds or RANGES)[name]
    # NaN sorts above every number, so it fails the upper bound.
    return F.coalesce(F.col(name).between(lo, hi), F.lit(False))


def in_domain(name: str, domains: dict | None = None) -> Column:
    return F.coalesce(F.col(name).isin(*(domains or DOMAINS)[name]), F.lit(False))


def is_flag(name: str) -> Column:
    return F.coalesce(F.col(name).rlike(FLAG_PATTERN), F.lit(False))


def is_int(name: str) -> Column:
    return F.col(name).isNotNull()


def rule(code: str) -> Column:
    """Predicate of one rule, by code, that is true when the row passes it."""
    for rcode, name, kind in RULES:
        if rcode == code:
            if kind == "int":
                return is_int(name)
            if kind == "range":
                return in_range(name)
            if kind == "domain":
                return in_domain(name)
            return is_flag(name)
    raise KeyError(code)


def has_missing(columns: list[str] | None = None) -> Column:
    """True when any column is null or Oldpeak is NaN."""
    cols = columns or DATA_COLUMNS
    nulls = reduce(or_, [F.col(c).isNull() for c in cols])
    if "Oldpeak" in cols:
        nulls = nulls | F.coalesce(F.isnan("Oldpeak"), F.lit(False))
    return nulls


def all_ranges() -> Column:
    return reduce(and_, [in_range(c) for c in RANGES])


def all_domains() -> Column:
    return reduce(and_, [in_domain(c) for c in DOMAINS])


def all_flags() -> Column:
    return is_flag("FastingBS") & is_flag("HeartDisease")


def all_rules() -> Column:
    return reduce(and_, [rule(code) for code, _, _ in RULES])


def is_clean() -> Column:
    """A row survives cleaning when nothing is missing and every rule holds."""
    return ~has_missing() & all_rules()
