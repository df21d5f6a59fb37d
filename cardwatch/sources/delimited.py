"""Semicolon-separated delivery files with a header row, bound by header name.

Spark's CSV reader applies one schema by position to every file, so files
whose columns come in another order would silently swap values.  The header
line of each file is read first (a few bytes per file, on the driver, like a
directory listing); files sharing a header are then read together in one scan
with that header as their schema, and the groups are united by column name.
Every value stays text exactly as written, quotes included; an empty field reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a file without its line break; None for an empty file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return line.removeprefix("\ufeff") if line else None


def file_name_of(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def read_delimited(spark: SparkSession, paths: list[str], columns: list[str], sep: str = ";",
                   ) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Rows of all ``paths`` with the requested ``columns`` (text) and ``file_name``.

    Columns bind by header name; unknown extra columns are ignored and missing
    ones are NULL.  Returns the rows and the ``(file_name, reason)`` of files
    that could not be read (no header line).
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    failures: list[tuple[str, str]] = []
    for path in paths:
        header = read_first_line(spark, path)
        if header is None:
            failures.append((file_name_of(path), "unreadable"))
            continue
        groups.setdefault(tuple(header.split(sep)), []).append(path)

    schema_out = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "file_name"]])
    out = spark.createDataFrame([], schema_out)
    for header, group in groups.items():
        names = [h if h else f"_unnamed_{i}" for i, h in enumerate(header)]
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("sep", sep)
            .option("quote", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .csv(group)
        )
        present = set(names)
        out = out.unionByName(df.select(
            *[(F.col(f"`{c}`") if c in present else F.lit(None).cast("string")).alias(c) for c in columns],
            F.col("_metadata.file_name").alias("file_name"),
        ))
    return out, failures
