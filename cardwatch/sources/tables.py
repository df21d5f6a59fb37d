"""Reading the raw inputs of one warehouse run from a folder of Parquet tables.

The folder holds the staged delivery rows (every value still text, one row per
line of a delivery with its ``file_name``), the master data, the stored
terminal history, the control log, the landing-folder listing and the
requested report windows, one ``<name>.parquet`` each.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "feed_transactions", "feed_terminals", "feed_blacklist", "terminal_history",
    "bank_cards", "bank_accounts", "bank_clients", "fraud_types",
    "landing_files", "file_log", "report_windows",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table; Parquet keeps filters and column pruning at the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class RunInputs:
    """Lazily opened inputs of a run, one attribute per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def feed_transactions(self) -> DataFrame:
        return self.table("feed_transactions")

    @cached_property
    def feed_terminals(self) -> DataFrame:
        return self.table("feed_terminals")

    @cached_property
    def feed_blacklist(self) -> DataFrame:
        return self.table("feed_blacklist")

    @cached_property
    def terminal_history(self) -> DataFrame:
        return self.table("terminal_history")

    @cached_property
    def bank_cards(self) -> DataFrame:
        return self.table("bank_cards")

    @cached_property
    def bank_accounts(self) -> DataFrame:
        return self.table("bank_accounts")

    @cached_property
    def bank_clients(self) -> DataFrame:
        return self.table("bank_clients")

    @cached_property
    def fraud_types(self) -> DataFrame:
        return self.table("fraud_types")

    @cached_property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @cached_property
    def file_log(self) -> DataFrame:
        return self.table("file_log")

    @cached_property
    def report_windows(self) -> DataFrame:
        return self.table("report_windows")
