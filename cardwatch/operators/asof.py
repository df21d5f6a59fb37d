"""Point-in-time join of transactions to the terminal version in force."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def terminal_at_time(facts: DataFrame, history: DataFrame,
                     columns: tuple[str, ...] = ("terminal_type", "terminal_city", "deleted_flg")) -> DataFrame:
    """Each fact joined to the history version of its terminal valid at ``trans_date``.

    Versions are closed intervals, so a time between 23:59:59 and the next
    midnight before a change matches nothing; removal records match like any
    version.  Facts without a version are left out.  The join is an equi join
    on the terminal id with the interval as a residual: a terminal has few
    versions, so each fact meets a handful of candidates.  Spark broadcasts the
    history while it is small and falls back to a sort-merge join, whose skewed
    terminals adaptive execution splits, when it is not.
    """
    h = history.select(
        F.col("terminal_id").alias("_tid"),
        F.col("effective_from").alias("_from"),
        F.col("effective_to").alias("_to"),
        *columns,
    )
    joined = facts.join(
        h,
        (F.col("terminal") == F.col("_tid")) & (F.col("trans_date") >= F.col("_from")) & (F.col("trans_date") <= F.col("_to")),
        "inner",
    )
    return joined.drop("_tid", "_from", "_to")


def unmatched_terminal_transactions(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct (trans_id, trans_date, terminal) of facts that match no terminal version.

    These are NULL or unknown terminals, NULL times and times before a
    terminal's first version; they drop out of the different-cities rule.
    """
    h = history.select(
        F.col("terminal_id").alias("_tid"), F.col("effective_from").alias("_from"), F.col("effective_to").alias("_to")
    )
    return (
        facts.join(
            h,
            (F.col("terminal") == F.col("_tid")) & (F.col("trans_date") >= F.col("_from")) & (F.col("trans_date") <= F.col("_to")),
            "left_anti",
        )
        .select("trans_id", "trans_date", "terminal")
        .distinct()
    )
