"""Staging every delivery of one feed, whatever its format, into one text table.

The reader is chosen by the file name's extension: ``txt`` and ``csv`` are
semicolon-separated text with a header, ``xlsx`` a workbook.  All files are
united by column name with their source ``file_name``; files that cannot be
read are reported in a second table and the others are staged regardless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.session import scratch_path, small_table
from cardwatch.sources.delimited import file_name_of, read_delimited
from cardwatch.sources.workbook import READ, decoded_workbooks


def stage_feed(spark: SparkSession, paths: list[str], columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Staged rows (``columns`` as text plus ``file_name``) and failures (``file_name``, ``error``).

    All files are read once, into a table below the checkpoint folder.  A file
    with a header and no rows counts as read.
    """
    text = [p for p in paths if p.rsplit(".", 1)[-1] in ("txt", "csv")]
    books = [p for p in paths if p.rsplit(".", 1)[-1] == "xlsx"]
    rows, failures = read_delimited(spark, text, columns)
    everything = rows.withColumn("error", F.lit(None).cast("string")).unionByName(decoded_workbooks(spark, books, columns))
    path = scratch_path(spark, "staged-feed")
    everything.write.parquet(path)
    staged = spark.read.schema(everything.schema).parquet(path)
    decoded = {r["file_name"]: r["error"] for r in staged.filter(F.col("error").isNotNull()).select("file_name", "error").collect()}
    # Spark does not list empty files, so those give no row at all.
    outcomes = {name: decoded.get(name, schemas.ERR_UNREADABLE) for name in map(file_name_of, books)}
    failures += [(name, error) for name, error in outcomes.items() if error != READ]
    return staged.filter(F.col("error").isNull()).drop("error"), small_table(spark, failures, "file_name string, error string")
