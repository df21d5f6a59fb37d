"""Monitoring views over the warehouse: volumes, top clients and card ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.names import full_name


def approx_daily_active_cards(facts: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct cards per calendar day of ``trans_date``.

    HyperLogLog++ sketches are built map-side and merged, so the cost is one
    pass and a shuffle of one small sketch per day and task, whatever the
    history's size.  With ``relative_sd`` 0.01 the estimate stays well inside
    5% of the exact count.  Repeated rows do not change the count.
    """
    return (
        facts.filter(F.col("trans_date").isNotNull() & F.col("card_num").isNotNull())
        .groupBy(F.to_date("trans_date").alias("trans_day"))
        .agg(F.approx_count_distinct("card_num", relative_sd).cast("double").alias("active_cards"))
    )


def fraud_counts_by_day_type(ledger: DataFrame, fraud_types: DataFrame) -> DataFrame:
    """Ledger hits per calendar day and fraud type, with the type's label."""
    counts = (
        ledger.filter(F.col("trans_date").isNotNull())
        .groupBy(F.to_date("trans_date").alias("trans_day"), "fraud_type_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("hits"))
    )
    labels = fraud_types.select("fraud_type_id", "fraud_type")
    return counts.join(labels, "fraud_type_id", "inner").select("trans_day", "fraud_type_id", "fraud_type", "hits")


def card_owners(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Every card resolved to its account and client (inner joins, exact text).

    A card row loaded twice gives two rows; a card whose account or client is
    missing gives none.
    """
    return (
        cards.select("card_num", "account")
        .join(accounts.select("account", "valid_to", F.col("client").alias("client_id")), "account", "inner")
        .join(clients.select("client_id", "passport_num", "passport_valid_to", "last_name", "first_name", "patronymic"),
              "client_id", "inner")
        .select("card_num", "account", "client_id", "passport_num", "passport_valid_to", "valid_to",
                full_name().alias("fio"))
    )


def top_flagged_clients(ledger: DataFrame, facts: DataFrame, cards: DataFrame, accounts: DataFrame,
                        clients: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` clients by distinct flagged transactions, ties broken by client id.

    Counting is a two-level aggregation (client and transaction first), so
    a client with a very large share of hits is pre-aggregated before the
    shuffle by client.  Only the ``top`` rows are sorted and numbered.
    """
    flagged = ledger.filter(F.col("trans_id").isNotNull()).select("trans_id").distinct()
    owners = (
        flagged.join(facts.select("trans_id", "card_num"), "trans_id", "inner")
        .join(cards.select("card_num", "account"), "card_num", "inner")
        .join(accounts.select("account", F.col("client").alias("client_id")), "account", "inner")
        .join(clients.select("client_id"), "client_id", "left_semi")
        .select("client_id", "trans_id")
        .distinct()
    )
    counts = owners.groupBy("client_id").agg(F.count(F.lit(1)).cast("bigint").alias("flagged"))
    leaders = counts.orderBy(F.col("flagged").desc(), F.col("client_id").asc()).limit(top)
    names = clients.groupBy("client_id").agg(F.min(full_name()).alias("fio"))
    ranked = leaders.join(names, "client_id", "left")
    place = F.row_number().over(Window.orderBy(F.col("flagged").desc(), F.col("client_id").asc()))
    return ranked.select(place.cast("int").alias("place"), "client_id", "fio", "flagged")


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rows set aside per delivery: ``bad_date`` and ``bad_amount`` counts, for following up with the sender."""
    return quarantine.groupBy("file_name").agg(
        F.count(F.when(F.col("reason") == "bad_date", 1)).cast("bigint").alias("bad_date"),
        F.count(F.when(F.col("reason") == "bad_amount", 1)).cast("bigint").alias("bad_amount"),
    )


def master_data_problems(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Repeated keys and broken links of the master tables: problem, id and the rows concerned.

    Repeated keys multiply report rows; a card without its account, or an account
    without its client, hides its transactions from the rules.  Every table is
    counted by key and link first, so that joins meet each value once.
    """
    def repeated(rows: DataFrame, key: str, problem: str) -> DataFrame:
        counts = rows.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.count("*").alias("row_count"))
        return counts.filter("row_count > 1").select(F.lit(problem).alias("problem"), "id", "row_count")

    def unlinked(rows: DataFrame, key: str, link: str, targets: DataFrame, target: str, problem: str) -> DataFrame:
        counts = rows.groupBy(F.col(key).alias("id"), F.col(link).alias("_link")).agg(F.count("*").alias("n"))
        broken = counts.join(targets.select(F.col(target).alias("_link")), "_link", "left_anti")
        return broken.groupBy("id").agg(F.sum("n").alias("row_count")).select(F.lit(problem).alias("problem"), "id", "row_count")

    return (
        repeated(cards, "card_num", "repeated_card")
        .unionByName(repeated(accounts, "account", "repeated_account"))
        .unionByName(repeated(clients, "client_id", "repeated_client"))
        .unionByName(unlinked(cards, "card_num", "account", accounts, "account", "card_without_account"))
        .unionByName(unlinked(accounts, "account", "client", clients, "client_id", "account_without_client"))
    )
