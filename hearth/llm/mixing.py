"""Mixing sources to target weights by Poisson replication.

Each source gets the mean number of repetitions that brings its share of the text to its weight.
A document's own count is drawn from the Poisson distribution with that mean, by inverting the
distribution at a number hashed from the document, so every run draws the same counts. Counts need
no coordination between tasks. Copies are then dealt and sorted by another hash: a global shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
# Where the rest of the distribution is below the resolution of the hashed number.
_TAIL = 2.0**-53


def poisson_steps(mean: float) -> list[float]:
    """P(count <= k) for k = 0, 1, ... up to where it is 1 for a 53-bit number."""
    steps, reached, k = [], 0.0, 0
    while mean > 0 and (k <= mean or 1 - reached > _TAIL):
        share = exp(k * log(mean) - mean - lgamma(k + 1))
        if k > mean and share < _TAIL / 1000:
            break
        reached += share
        steps.append(min(reached, 1.0))
        k += 1
    return steps


def repetition_rates(
    docs: DataFrame, weights: Mapping[str, float], other_weight: float = 0.0, epochs: float = 1.0
) -> dict[str | None, float]:
    """Mean repetitions of each listed source, and under None of all other rows together.

    Shares are of text bytes, over all rows. Weights count relative to each other, among the
    sources that have text; the mix has `epochs` times the bytes of `docs`. Only one sum for each
    listed source comes to the driver.
    """
    known = F.col("source").isin(*weights) if weights else F.lit(False)
    sizes = {
        row.listed: row.bytes
        for row in docs.groupBy(F.when(known, F.col("source")).alias("listed")).agg(F.sum(F.octet_length("text")).alias("bytes")).collect()
        if row.bytes
    }
    wanted = {name: (other_weight if name is None else weights[name]) for name in sizes}
    total, sum_of_weights = sum(sizes.values()), sum(wanted.values())
    return {name: epochs * total * wanted[name] / sum_of_weights / sizes[name] if wanted[name] else 0.0 for name in sizes}


def _count(rates: Mapping[str | None, float], ticket: Column) -> Column:
    """How many steps of its source's distribution lie at or below the row's hashed number."""
    number = F.shiftrightunsigned(ticket, 11) / F.lit(2.0**53)

    def reached(mean: float) -> Column:
        steps = F.array(*[F.lit(step) for step in poisson_steps(mean)]).cast("array<double>")
        return F.size(F.filter(steps, lambda step: step <= number))

    count = reached(rates.get(None, 0.0))
    for name, mean in rates.items():
        if name is not None:
            count = F.when(F.col("source") == name, reached(mean)).otherwise(count)
    return count


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float], other_weight: float = 0.0, epochs: float = 1.0, seed: int = SEED
) -> DataFrame:
    """The rows of `docs`, all columns, repeated to the target weights and in random order.

    `weights` maps sources to weights; all other sources, and rows without one, share
    `other_weight`. A row may be drawn no times. Null and empty texts weigh nothing but are drawn at
    their source's rate (0 if the source has no text at all). Rows with equal doc_id and text draw
    equal counts.
    """
    rates = repetition_rates(docs, weights, other_weight, epochs)
    ticket = F.xxhash64(F.lit(seed), "doc_id", "text")
    drawn = docs.select(F.struct("*").alias("row"), ticket.alias("ticket"), _count(rates, ticket).alias("times")).where("times > 0")
    copies = drawn.select("row", "ticket", F.explode(F.sequence(F.lit(1), "times")).alias("copy"))
    dealt = copies.select("row", F.xxhash64("ticket", "copy").alias("place"))
    return dealt.repartition("place").sortWithinPartitions("place").select("row.*")
