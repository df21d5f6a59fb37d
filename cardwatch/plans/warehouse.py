"""The warehouse: ten Parquet tables below one root folder.

Each table lives in versioned folders ``<root>/<table>/v=<n>``; the current
version is the highest one whose write completed (Spark's ``_SUCCESS``
marker).  That gives two kinds of writes:

* appends and partition overwrites go into the current version (facts,
  blacklist, ledger, report, master data);
* :meth:`Warehouse.publish` writes a whole new version (terminal history,
  control log, clients).  Readers switch to it only once it is complete, so
  a failed job leaves the previous version in force.

Facts and the ledger are laid out by ``trans_day`` and the report by
``event_day``, so window filters prune whole folders.  Old versions are kept;
retention is left to the operator of the storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schemas
from cardwatch.functions.parsing import ntz

_DAY_SOURCE = {"trans_day": "trans_date", "event_day": "event_dt"}


class Warehouse:
    """Tables of one warehouse root, read and written with the DataFrame API."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- layout ---------------------------------------------------------

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _versions(self, table: str) -> list[int]:
        fs, p = self._fs(f"{self.root}/{table}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v="):
                if fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                    out.append(int(name[2:]))
        return sorted(out)

    def current_path(self, table: str) -> str | None:
        versions = self._versions(table)
        return f"{self.root}/{table}/v={versions[-1]}" if versions else None

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    @staticmethod
    def schema(table: str) -> T.StructType:
        """Stored schema: the table's columns, its lineage columns and its day partition column."""
        base, part = schemas.WAREHOUSE_TABLES[table]
        fields = [*base.fields, *[T.StructField(c, T.StringType()) for c in schemas.LINEAGE_COLUMNS.get(table, [])]]
        if part is not None:
            fields.append(T.StructField(part, T.DateType()))
        return T.StructType(fields)

    @staticmethod
    def _columns(table: str, lineage: bool) -> list[str]:
        base, _ = schemas.WAREHOUSE_TABLES[table]
        return [f.name for f in base.fields] + (schemas.LINEAGE_COLUMNS.get(table, []) if lineage else [])

    # -- tables -----------------------------------------------------

    def create_tables(self, replace: bool = False) -> list[str]:
        """Create every missing table empty; ``replace`` starts each one afresh as a new version."""
        made = []
        for table in schemas.WAREHOUSE_TABLES:
            if replace or not self.exists(table):
                self.create_empty(table)
                made.append(table)
        return made

    def create_empty(self, table: str) -> str:
        """A new, empty version of ``table``.

        Tables are always read with their declared schema, so an empty version
        is a completed folder without data files.
        """
        path = self._next_version_path(table)
        fs, p = self._fs(path)
        fs.mkdirs(p)
        fs.create(self._Path(p, "_SUCCESS")).close()
        return path

    # -- reads ----------------------------------------------------------

    def read(self, table: str, lineage: bool = False) -> DataFrame:
        """The current version of a table, declared columns in order (plus lineage if asked)."""
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"table {table} does not exist below {self.root}")
        df = self.spark.read.schema(self.schema(table)).parquet(path)
        return df.select(*self._columns(table, lineage))

    def read_days(self, table: str, first: dt.date, last: dt.date, lineage: bool = False) -> DataFrame:
        """Rows of a day-partitioned table whose day lies in ``[first, last]`` (pruned folders)."""
        path = self.current_path(table)
        _, part = schemas.WAREHOUSE_TABLES[table]
        df = self.spark.read.schema(self.schema(table)).parquet(path)
        return df.filter(F.col(part).between(F.lit(first), F.lit(last))).select(*self._columns(table, lineage))

    def rows_of_days(self, table: str, days: list[dt.date | None], lineage: bool = False) -> DataFrame:
        """Rows of a day-partitioned table on exactly these days; None names rows without a day."""
        _, part = schemas.WAREHOUSE_TABLES[table]
        df = self.spark.read.schema(self.schema(table)).parquet(self.current_path(table))
        wanted = F.col(part).isin([d for d in days if d is not None])
        if None in days:
            wanted = F.col(part).isNull() | wanted
        return df.filter(wanted).select(*self._columns(table, lineage))

    def is_empty(self, table: str) -> bool:
        return self.read(table).isEmpty()

    # -- writes ---------------------------------------------------------

    def _with_day(self, table: str, df: DataFrame) -> DataFrame:
        base, part = schemas.WAREHOUSE_TABLES[table]
        lineage = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                   for c in schemas.LINEAGE_COLUMNS.get(table, [])]
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in base.fields], *lineage)
        if part is not None:
            out = out.withColumn(part, F.to_date(F.col(_DAY_SOURCE[part])))
        return out

    def _writer(self, table: str, df: DataFrame, mode: str):
        _, part = schemas.WAREHOUSE_TABLES[table]
        w = self._with_day(table, df).write.mode(mode)
        return w.partitionBy(part) if part else w

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to the current version (creating the table if needed)."""
        if not self.exists(table):
            self.create_empty(table)
        self._writer(table, df, "append").parquet(self.current_path(table))

    def write_per_delivery(self, table: str, df: DataFrame, path: str) -> None:
        """Write rows as ``table`` stores them, below one ``delivery=`` folder per ``file_name``.

        Each task writes what it has of a delivery and day, so no rows are moved.
        """
        _, part = schemas.WAREHOUSE_TABLES[table]
        keys = ["delivery", *([part] if part else [])]
        rows = self._with_day(table, df).withColumn("delivery", F.col("file_name"))
        rows.write.mode("overwrite").partitionBy(*keys).parquet(path)

    def write_by_day(self, table: str, df: DataFrame, path: str) -> None:
        """Write rows as the day-partitioned ``table`` stores them, to a folder of their own."""
        self._writer(table, df, "overwrite").option("partitionOverwriteMode", "static").parquet(path)

    @staticmethod
    def day_path(table: str, path: str, day: dt.date | None) -> str:
        """The folder of one day below ``path``, a folder laid out as ``table``; None names rows without a day."""
        _, part = schemas.WAREHOUSE_TABLES[table]
        return f"{path}/{part}={'__HIVE_DEFAULT_PARTITION__' if day is None else day.isoformat()}"

    def move_data_files(self, source: str, target: str, label: str) -> None:
        """Move the data files below ``source`` to the same places below ``target``; none is fine.

        Their names begin with ``label`` then, as Spark gives files in different folders the same name.
        """
        fs, root = self._fs(source)
        if not fs.exists(root):
            return
        prefix = fs.makeQualified(root).toString()
        files = fs.listFiles(root, True)
        found = []
        while files.hasNext():
            found.append(files.next().getPath())
        for path in found:
            if path.getName().endswith(".parquet"):
                folder = self._Path(target + path.getParent().toString().removeprefix(prefix))
                fs.mkdirs(folder)
                if not fs.rename(path, self._Path(folder, f"{label}-{path.getName()}")):
                    raise OSError(f"{path} could not be moved to {folder}")

    def append_with_defaults(self, table: str, df: DataFrame) -> None:
        """Append rows that omit some columns; omitted columns take their declared defaults."""
        self.append(table, with_defaults(table, df))

    def _next_version_path(self, table: str) -> str:
        fs, p = self._fs(f"{self.root}/{table}")
        taken = [int(st.getPath().getName()[2:]) for st in fs.listStatus(p)
                 if st.getPath().getName().startswith("v=")] if fs.exists(p) else []
        return f"{self.root}/{table}/v={max([0, *taken]) + 1}"

    def publish(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as a new version of ``table``; it becomes current once complete."""
        path = self._next_version_path(table)
        self._writer(table, df, "errorifexists").parquet(path)
        return path

    def replace_days(self, table: str, rows: DataFrame, days: list[dt.date | None]) -> None:
        """Overwrite the given day partitions of a day-partitioned table with ``rows``.

        ``days`` may hold None for rows without a day.  ``rows`` must not read
        from the partitions being replaced (stage them first), and rows of any
        other day are refused: writing them would drop what that day holds.
        Days that receive rows are overwritten in one dynamic partition
        overwrite; days that receive none are emptied by overwriting the
        partition itself.
        """
        _, part = schemas.WAREHOUSE_TABLES[table]
        path = self.current_path(table)
        staged = self._with_day(table, rows)
        filled = {r[0] for r in staged.select(part).distinct().collect()}
        if filled - set(days):
            raise ValueError(f"rows of {sorted(map(str, filled - set(days)))} are outside the days to replace in {table}")
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(part).parquet(path))
        base, _ = schemas.WAREHOUSE_TABLES[table]
        for day in set(days) - filled:
            emptied = self.day_path(table, path, day)
            fs, folder = self._fs(emptied)
            if fs.exists(folder):
                self.spark.createDataFrame([], base).write.mode("overwrite").parquet(emptied)

    # -- seeding ----------------------------------------------------

    def seed_if_empty(self, sources: dict[str, DataFrame]) -> dict[str, bool]:
        """Append each source to its table only when the table has no rows."""
        seeded = {}
        for table, df in sources.items():
            if not self.exists(table):
                self.create_empty(table)
            seeded[table] = self.is_empty(table)
            if seeded[table]:
                self.append(table, df)
        return seeded


def with_defaults(table: str, df: DataFrame) -> DataFrame:
    """Fill the columns ``df`` omits from the table's declared defaults (NULL without one)."""
    base, _ = schemas.WAREHOUSE_TABLES[table]
    defaults = schemas.COLUMN_DEFAULTS.get(table, {})
    cols = []
    for f in base.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif isinstance(defaults.get(f.name), dt.datetime):
            cols.append(ntz(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)
