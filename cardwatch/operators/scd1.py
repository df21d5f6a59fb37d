"""Type-1 upsert of a master table with ``create_dt`` and ``update_dt`` audit columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, extract: DataFrame, key: str, attributes: list[str], as_of: dt.date) -> DataFrame:
    """The target after applying ``extract``: changed rows overwritten, new rows inserted.

    Attributes are compared NULL-safe as exact values.  A matched row that
    differs takes the extract's attributes, keeps its ``create_dt`` and gets
    ``update_dt`` = ``as_of``; a matched row without difference is unchanged;
    an extract row without a match is inserted with ``create_dt`` = ``as_of``
    and ``update_dt`` NULL.  Nothing is deleted.

    Ids may repeat on both sides.  Every target row stays one row: of several
    extract rows with its id, the smallest in the order of the attributes
    counts.  A NULL id matches nothing.
    """
    values = F.struct(*attributes)
    latest = extract.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(values).alias("_new"))
    joined = target.select(key, *attributes, "create_dt", "update_dt").join(latest, key, "left")
    differs = F.lit(False)
    for a in attributes:
        differs = differs | ~F.col(a).eqNullSafe(F.col("_new")[a])
    changed = F.col("_new").isNotNull() & differs
    day = F.lit(as_of).cast("date")
    kept = joined.select(
        key, *(F.when(changed, F.col("_new")[a]).otherwise(F.col(a)).alias(a) for a in attributes),
        "create_dt", F.when(changed, day).otherwise(F.col("update_dt")).alias("update_dt"),
    )
    added = extract.join(target.select(key), key, "left_anti").select(
        key, *attributes, day.alias("create_dt"), F.lit(None).cast("date").alias("update_dt"))
    return kept.unionByName(added)
