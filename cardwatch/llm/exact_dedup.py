"""Exact deduplication with counting quotient filters and byte verification.

Every partition of documents builds a counting quotient filter over 64-bit
fingerprints: the high bits (the quotient) name a run, the low bits (the
remainder) are kept sorted within it, each with its count.  Filters merge
without loss, run by run, by adding the counts of equal remainders.  Only
fingerprints counted more than once can belong to equal texts, so only those
documents are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.staging import staged, with_own_columns

#: Fingerprints that one run of the merged filter holds on average.
RUN_LENGTH = 50_000

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text) -> F.Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal keys merged, their counts added; keys come back sorted."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)


def _filter_builder(remainder_bits: int):
    """Build one filter per partition and emit its runs."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            fresh = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            keys, counts = _summed(np.concatenate([keys, fresh]), np.concatenate([counts, np.ones(len(fresh), np.int64)]))
        quotients = (keys >> np.uint64(remainder_bits)).astype(np.int64)
        remainders = (keys & np.uint64((1 << remainder_bits) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]]) if len(keys) else np.empty(0, int)
        for at in range(0, len(starts), 1000):
            cuts = np.r_[starts[at : at + 1001], len(keys)][:1001]
            yield pd.DataFrame({
                "quotient": quotients[cuts[:-1]],
                "remainders": [remainders[a:b] for a, b in zip(cuts, cuts[1:])],
                "counts": [counts[a:b] for a, b in zip(cuts, cuts[1:])],
            })

    return build


def _run_merger(remainder_bits: int):
    """Merge the runs of one quotient and keep the fingerprints counted more than once."""

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        remainders, counts = _summed(np.concatenate(list(runs["remainders"])), np.concatenate(list(runs["counts"])))
        keys = (np.uint64(runs["quotient"].iloc[0]) << np.uint64(remainder_bits)) | remainders[counts > 1].astype(np.uint64)
        return pd.DataFrame({"fingerprint": keys.view(np.int64)})

    return merge


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Values of the bigint column ``fingerprint`` found in more than one row."""
    quotient_bits = max(4, (fingerprints.count() // RUN_LENGTH).bit_length())
    remainder_bits = 64 - quotient_bits
    runs = fingerprints.select("fingerprint").mapInPandas(
        _filter_builder(remainder_bits), "quotient bigint, remainders array<bigint>, counts array<bigint>"
    )
    return runs.groupBy("quotient").applyInPandas(_run_merger(remainder_bits), "fingerprint bigint")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text, any others) by equal text, white space aside.

    Returns one row per input row: doc_id, keep_id (the doc_id that stays of its
    group), group_size, kept, text_sha256 and n_chars.  The row with the most
    code points stays, then the smallest doc_id, null ids last.  Of rows that
    agree in id and text too, exactly one is kept.  Null texts count as empty,
    and empty texts are equal to each other.  An empty table gives no rows.
    """
    text = F.col("text")
    rows = docs.select("doc_id", text.alias("text"))
    digests = staged(
        rows.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.coalesce(F.length(text), F.lit(0)).cast("long").alias("n_chars"),
            normalised(text).alias("bare"),
        ).select("doc_id", "row", "n_chars", F.xxhash64("bare").alias("fingerprint"), F.sha2("bare", 256).alias("text_sha256")),
        "text-digests",
    )
    repeated = staged(repeated_fingerprints(digests), "repeated-fingerprints")

    # Equal fingerprints are only a hint: group the texts themselves.  Copies
    # collapse before the shuffle, so a huge group sends one text per task.
    verified = (
        rows.select(normalised(text).alias("bare"))
        .withColumn("fingerprint", F.xxhash64("bare"))
        .join(repeated, "fingerprint", "left_semi")
        .groupBy("fingerprint", "bare")
        .agg(F.count("*").alias("group_size"))
        .filter("group_size > 1")
        .select(F.sha2("bare", 256).alias("text_sha256"), "group_size")
    )
    first = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row")))
    stays = (
        digests.join(repeated, "fingerprint", "left_semi")
        .groupBy("text_sha256")
        .agg(first.alias("first"))
        .join(verified, "text_sha256")
        .select("text_sha256", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"))
    )
    grouped = F.col("group_size").isNotNull()
    return digests.join(stays, "text_sha256", "left").select(
        "doc_id",
        F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        "text_sha256",
        "n_chars",
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with their own columns.

    Rows that agree in doc_id and text cannot be told apart by their decision;
    any one of them stays.
    """
    keyed = with_own_columns(
        docs, id=F.col("doc_id"), sha=F.sha2(normalised(F.col("text")), 256), chars=F.coalesce(F.length("text"), F.lit(0)).cast("long")
    )
    decided = staged(exact_duplicates(docs), "exact-decisions")
    # One row per key that keeps a row, with the number of rows it stands for.
    stays = decided.groupBy("doc_id", "text_sha256", "n_chars").agg(F.count("*").alias("rows"), F.max("kept").alias("kept")).filter("kept")
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("sha") == F.col("text_sha256")) & (F.col("chars") == F.col("n_chars"))
    left = keyed.join(stays, same).select("own", "sha", "rows")
    return left.filter("rows = 1").unionByName(left.filter("rows > 1").dropDuplicates(["sha"])).select("own.*")
