"""Mixing sources: temperature weights realised as budgeted block permutations.

The token share of a source is raised to an exponent between 0 (all sources
alike) and 1 (as they are) and the result normalised.  The exponent is bisected
until the mix reaches a target entropy or a repetition limit.  No document is
dropped: the source that the weights favour least is read once, the others are
repeated as often as their weights ask.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.staging import staged, with_own_columns

#: Documents that one sorting step of a permutation holds on average.
SLICE_ROWS = 20_000


@dataclass
class Mix:
    """Exponent, weight per source and repeats per source (1.5: every second document twice)."""

    exponent: float
    weights: dict[str | None, float]
    repeats: dict[str | None, float]


def _at(exponent: float, tokens: dict[str | None, int]) -> Mix:
    total = sum(tokens.values())
    raised = {s: (t / total) ** exponent for s, t in tokens.items()}
    norm = sum(raised.values())
    weights = {s: r / norm for s, r in raised.items()}
    budget = max(tokens[s] / weights[s] for s in tokens)
    return Mix(exponent, weights, {s: weights[s] * budget / tokens[s] for s in tokens})


def entropy(weights: dict[str | None, float]) -> float:
    """In bits."""
    return -sum(w * math.log2(w) for w in weights.values() if w)


def temperature_mix(tokens: dict[str | None, int], max_repeats: float | None = 2.0, target_entropy: float | None = None) -> Mix:
    """The flattest mix within ``max_repeats``, or the one whose entropy is ``target_entropy`` bits.

    Flattening raises both entropy and repeats, so either is met by bisection.
    A target out of reach gives the nearest mix.  Sources without tokens are ignored.
    """
    tokens = {s: t for s, t in tokens.items() if t}
    if not tokens:
        return Mix(1.0, {}, {})

    def too_flat(mix: Mix) -> bool:
        if target_entropy is not None:
            return entropy(mix.weights) > target_entropy
        return max_repeats is not None and max(mix.repeats.values()) > max_repeats

    low, high = 0.0, 1.0
    if not too_flat(_at(low, tokens)):
        return _at(low, tokens)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(_at(middle, tokens)) else (low, middle)
    return _at(high, tokens)


def mixed_order(docs: DataFrame, max_repeats: float | None = 2.0, target_entropy: float | None = None,
                block_tokens: int = 4_000_000, seed: int = 0) -> DataFrame:
    """A training order of ``docs`` (doc_id, text, source, any other columns) in the weighted mix.

    Tokens are words between white space, one at least.  A source is read in
    passes, each a random permutation of its documents, until its budget is
    spent; every block of about ``block_tokens`` takes each source's share from
    its passes in turn.  Returns one row per reading: doc_id, source, n_tokens,
    pass (from 0), block, position (a random key within the block), weight.
    Every row is read at least once.  A null source is a source of its own, a
    null text has one token, repeated rows count separately, and an empty table
    gives no rows.
    """
    sized = staged(
        docs.select("doc_id", "source", F.greatest(F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1)).cast("long").alias("n_tokens")),
        "document-sizes",
    )
    totals = {r["source"]: r for r in sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs")).collect()}
    mix = temperature_mix({s: r["tokens"] for s, r in totals.items()}, max_repeats, target_entropy)
    plan = docs.sparkSession.createDataFrame(
        [(s, w, mix.repeats[s], round(mix.repeats[s] * totals[s]["tokens"]), max(1, totals[s]["docs"] // SLICE_ROWS)) for s, w in mix.weights.items()],
        "plan_source string, weight double, repeats double, budget long, slices long",
    )
    # The order of a pass is the order of a hash; its slices are summed first,
    # so that no task has to sort a whole source.
    key = F.xxhash64("doc_id", "pass", F.lit(seed))
    read = (
        sized.join(plan, sized["source"].eqNullSafe(plan["plan_source"]))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil(F.col("repeats") - 1e-9).cast("int") - 1)))
        .withColumn("position", key)
        .withColumn("slice", F.pmod(F.shiftrightunsigned("position", 20), F.col("slices")))
    )
    place = ["source", "pass", "slice"]
    sums = read.groupBy(*place).agg(F.sum("n_tokens").alias("slice_tokens"))
    earlier = Window.partitionBy("source").orderBy("pass", "slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("s"), F.col("pass").alias("p"), F.col("slice").alias("l"), F.coalesce(F.sum("slice_tokens").over(earlier), F.lit(0)).alias("before_slice"))
    within = Window.partitionBy(*place).orderBy("position", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    spent = F.col("before_slice") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return (
        read.join(sums, read["source"].eqNullSafe(sums["s"]) & (read["pass"] == sums["p"]) & (read["slice"] == sums["l"]))
        .withColumn("spent", spent)
        .filter((F.col("pass") == 0) | (F.col("spent") < F.col("budget")))
        .select("doc_id", "source", "n_tokens", "pass", F.floor(F.col("spent") / (F.col("weight") * block_tokens)).alias("block"), "position", "weight")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mixed_order` reads it, with their own columns.

    Rows that share a doc_id are read equally often, as often as the one read most.
    """
    readings = mixed_order(docs, **options).groupBy("doc_id").agg((F.max("pass") + 1).alias("times"))
    rows = with_own_columns(docs, id=F.col("doc_id")).join(readings, F.col("id").eqNullSafe(F.col("doc_id")))
    return rows.select("own", F.explode(F.sequence(F.lit(1), "times"))).select("own.*")
