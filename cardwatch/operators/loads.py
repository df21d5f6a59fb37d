"""Fact and blacklist loads: typing, quarantine and first-delivery-wins appends.

The behaviour to keep is a file-by-file insert of rows whose key is not yet
stored.  Here the whole batch of accepted files is loaded in one pass: per
key, the rows of the earliest file (by file date, then name) are the ones the
file-by-file insert would have stored.  That is one shuffle on the key instead
of one anti join per file, and gives the same rows in any file order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.functions.parsing import decimal_amount, exact_timestamp, listing_date, midnight
from cardwatch.session import scratch_path, sieved_joins, small_table


def _only_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows whose ``file_name`` is one of ``files``.

    The file list is a directory listing, each name once; while it is small,
    Spark broadcasts it by itself and the feed rows are not shuffled.
    """
    return rows.join(files.select("file_name"), "file_name", "left_semi")


def _typed_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({
        "_date": exact_timestamp(F.col("transaction_date")),
        "_amt": decimal_amount(F.col("amount")),
    }).withColumns({
        "_bad_date": F.col("transaction_date").isNotNull() & F.col("_date").isNull(),
        "_bad_amount": F.col("amount").isNotNull() & F.col("_amt").isNull(),
    })


def typed_transactions(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Warehouse-typed rows of the given transaction deliveries.

    ``transaction_id`` becomes ``trans_id`` unchanged (leading zeros kept),
    ``transaction_date`` is read exactly as ``yyyy-MM-dd HH:mm:ss`` and
    ``amount`` with either decimal separator into ``decimal(14,2)``.  Rows whose
    date or amount does not read are left out; :func:`quarantined_transactions`
    holds them.  Each row keeps its ``file_name``.
    """
    t = _typed_columns(_only_files(feed, files))
    return t.filter(~F.col("_bad_date") & ~F.col("_bad_amount")).select(
        F.col("transaction_id").alias("trans_id"),
        F.col("_date").alias("trans_date"),
        "card_num",
        "oper_type",
        F.col("_amt").alias("amt"),
        "oper_result",
        "terminal",
        "file_name",
    )


def quarantined_transactions(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of the given deliveries whose date or amount cannot be read, with the reason.

    ``bad_date`` wins when both fail.  With :func:`typed_transactions` every row
    of the deliveries is covered exactly once.
    """
    t = _typed_columns(_only_files(feed, files))
    return t.filter(F.col("_bad_date") | F.col("_bad_amount")).select(
        *schemas.TRANSACTION_FEED_COLUMNS,
        "file_name",
        F.when(F.col("_bad_date"), F.lit("bad_date")).otherwise(F.lit("bad_amount")).alias("reason"),
    )


def first_delivery_wins(rows: DataFrame, key: str, files: DataFrame, stored: DataFrame | None = None,
                        null_spread: int = 1024, repeats: bool = True) -> DataFrame:
    """Rows a file-by-file insert of not-yet-stored keys would store.

    ``files`` gives ``file_name`` and ``file_date_computed`` of every delivery in
    ``rows``, each name once (it is a folder listing).  For a non-NULL key, all rows of its earliest delivery (by file
    date, then file name in byte order) are kept, repeats included, unless the
    key is already in ``stored``.  Rows with a NULL key are all kept.  Without
    ``repeats``, exact repeats within a delivery are kept once.

    One window partitioned by the key does the work in one shuffle.  NULL keys
    could form one very large group, so they are spread over ``null_spread``
    partitions by a hash of the row; every one of them is kept anyway.
    """
    order = files.select("file_name", F.col("file_date_computed").alias("_file_day"))
    ranked = rows.join(order, "file_name", "inner")
    if stored is not None:
        known = stored.select(key).filter(F.col(key).isNotNull())
        ranked = ranked.join(known, key, "left_anti")
    spread = F.when(F.col(key).isNull(), F.xxhash64(*[F.col(c) for c in rows.columns]) % null_spread)
    ranked = ranked.withColumn("_spread", F.coalesce(spread, F.lit(0).cast("long")))
    sort_key = F.struct(F.col("_file_day"), F.col("file_name"))
    first = F.min(sort_key).over(Window.partitionBy(key, "_spread"))
    kept = ranked.withColumn("_first", first).filter(F.col(key).isNull() | (F.col("_first") == sort_key))
    if not repeats:
        # Equal rows are neighbours already, and numbering them needs no table of all rows in memory.
        alike = Window.partitionBy(key, "_spread", *[c for c in rows.columns if c != key]).orderBy("file_name")
        kept = kept.withColumn("_copy", F.row_number().over(alike)).filter(F.col("_copy") == 1).drop("_copy")
    return kept.drop("_file_day", "_spread", "_first")


def delivery_ranks(files: DataFrame) -> DataFrame:
    """``file_name`` of each delivery with its ``_rank`` in load order: by file date, then name."""
    found = sorted(files.select("file_name", "file_date_computed").collect(), key=lambda r: (r.file_date_computed or dt.date.min, r.file_name))
    return small_table(files.sparkSession, [(r.file_name, i) for i, r in enumerate(found)], "file_name string, _rank int")


def contested_ids(ids: DataFrame) -> DataFrame:
    """Ids that come with more than one ``_rank``, and the first of them, from rows of ``trans_id`` and ``_rank``.

    They are few, and kept in a table so that Spark knows it: a join with them
    leaves the transactions where they are.
    """
    spark = ids.sparkSession
    path = scratch_path(spark, "contested-ids")
    ranks = ids.filter(F.col("trans_id").isNotNull()).groupBy("trans_id").agg(F.min("_rank").alias("_first"), F.max("_rank").alias("_last"))
    ranks.filter(F.col("_first") < F.col("_last")).select("trans_id", "_first").write.parquet(path)
    return spark.read.schema("trans_id string, _first int").parquet(path)


def stored_before(ids: DataFrame, stored: DataFrame) -> DataFrame:
    """``trans_id`` of the arriving ``ids`` that ``stored`` facts have already.

    A delivery is small beside all stored facts, so the arriving ids are kept in
    a table first, and stored facts without one of them are left out before any
    row moves.
    """
    spark = ids.sparkSession
    arriving_path, known_path = scratch_path(spark, "arriving-ids"), scratch_path(spark, "known-ids")
    ids.filter(F.col("trans_id").isNotNull()).write.parquet(arriving_path)
    arriving = spark.read.schema("trans_id string, _rank int").parquet(arriving_path).filter(F.col("_rank") >= 0).select("trans_id")
    with sieved_joins(spark, arriving.count()):
        arriving.join(stored.select("trans_id"), "trans_id", "left_semi").write.parquet(known_path)
    return spark.read.schema("trans_id string").parquet(known_path)


def append_transactions(typed: DataFrame, files: DataFrame, stored: DataFrame | None = None,
                        dedupe_batch: bool = False) -> DataFrame:
    """New fact rows from typed deliveries, with the ``file_name`` each came from.

    With ``dedupe_batch`` exact repeats within one file are stored once.
    Otherwise only ids are shuffled, to find those delivered or stored before.
    """
    if dedupe_batch:
        return first_delivery_wins(typed, "trans_id", files, stored, repeats=False)
    ranked = typed.join(delivery_ranks(files), "file_name")
    ids = ranked.select("trans_id", "_rank")
    if stored is not None and not stored.isEmpty():
        ids = ids.union(stored_before(ids, stored).select("trans_id", F.lit(-1)))
    kept = ranked.join(contested_ids(ids), "trans_id", "left").filter(F.col("_first").isNull() | (F.col("_first") == F.col("_rank")))
    return kept.select(*typed.columns)


def typed_blacklist(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Blacklist rows of the given deliveries: ``passport_num`` as written, ``entry_dt`` read.

    A row whose non-NULL date does not read is not kept.
    """
    rows = _only_files(feed, files).withColumn("entry_dt", listing_date(F.col("date")))
    return rows.filter(F.col("date").isNull() | F.col("entry_dt").isNotNull()).select(
        F.col("passport").alias("passport_num"), "entry_dt", "file_name"
    )


def append_blacklist(feed: DataFrame, files: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """New blacklist rows: passports not yet stored, from the first file that lists them.

    Nothing is ever removed; a passport listed twice in its first file keeps
    both rows and NULL passports are stored from every file.
    """
    typed = typed_blacklist(feed, files)
    return first_delivery_wins(typed, "passport_num", files, stored).select("passport_num", "entry_dt", "file_name")


def late_transactions(stored_with_file: DataFrame, files: DataFrame) -> DataFrame:
    """Stored facts that came in a delivery dated after the transaction's own day.

    ``days_late`` counts calendar days from the transaction's date to the file
    date.  Such rows are kept in the fact table; they are judged by whichever
    report window covers their time.
    """
    day = files.select("file_name", F.col("file_date_computed").alias("_file_day"))
    return (
        stored_with_file.filter(F.col("trans_id").isNotNull() & F.col("trans_date").isNotNull())
        .join(day, "file_name", "inner")
        .filter(F.col("trans_date") < midnight(F.col("_file_day")))
        .select("trans_id", "trans_date", "file_name",
                F.datediff(F.col("_file_day"), F.to_date("trans_date")).cast("int").alias("days_late"))
        .distinct()
    )


def redelivered_transactions(typed: DataFrame, files: DataFrame) -> DataFrame:
    """Ids delivered in two or more files: the winning file, the file count, and disagreement.

    ``conflicting`` is true when the id's rows differ in any fact attribute,
    NULL comparing equal to NULL.  Repeats within one file do not count as a
    re-delivery.
    """
    day = files.select("file_name", F.col("file_date_computed").alias("_file_day"))
    attrs = F.struct(*[F.col(c) for c in schemas.FACT_COLUMNS if c != "trans_id"])
    return (
        typed.filter(F.col("trans_id").isNotNull())
        .join(day, "file_name", "inner")
        .groupBy("trans_id")
        .agg(
            F.min(F.struct("_file_day", "file_name")).getField("file_name").alias("first_file"),
            # An id comes in a few files; distinct counts would copy every row.
            F.size(F.collect_set("file_name")).alias("files"),
            (~F.min(attrs).eqNullSafe(F.max(attrs))).alias("conflicting"),
        )
        .filter(F.col("files") >= 2)
    )


def unmatched_card_transactions(facts: DataFrame, cards: DataFrame) -> DataFrame:
    """Distinct (trans_id, trans_date, card_num) of facts whose card is not in the card table.

    Matching is exact text; a NULL card never matches.  No rule can flag these.
    """
    known = cards.select("card_num").filter(F.col("card_num").isNotNull())
    return facts.join(known, "card_num", "left_anti").select("trans_id", "trans_date", "card_num").distinct()
