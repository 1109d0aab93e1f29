"""Tables that change by adding files: each change is a new version, and no old file is rewritten.

A store is a folder of tables that change together.  One change writes every table's changed rows,
which may be none, to ``<root>/<table>/version=<n>/``, and is committed by one row in the store's log.  Readers take the committed versions only and resolve them to current rows, so a change
becomes visible in all tables at once.  A change that failed half-way is never seen: the next one
takes the same number and replaces its files.

Reading costs more with every version.  :meth:`VersionedStore.compact` writes the current rows as one
whole version, from which later readers start.  Files of the versions before it stay, for readers that
still use them; remove them by the storage's own retention rules.

A store has one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.store import COMPRESSION

VERSION = "version"
PRESENT = "__present"
_AGE = "__age"
_LOG_SCHEMA = "version bigint, whole boolean"


def newest_version(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Resolves to all rows of the newest version that names their ``key``; none if it says they are gone."""

    def resolve(rows: DataFrame) -> DataFrame:
        by_age = Window.partitionBy(*key).orderBy(F.desc(VERSION))
        return rows.withColumn(_AGE, F.rank().over(by_age)).where((F.col(_AGE) == 1) & F.col(PRESENT)).drop(_AGE)

    return resolve


@dataclass(frozen=True)
class VersionedTable:
    """A table's name, columns, file layout, and the rule that turns its versions into current rows."""

    name: str
    schema: T.StructType
    resolve: Callable[[DataFrame], DataFrame]
    sort_by: tuple[str, ...]
    partition_by: tuple[str, ...] = ()


class VersionedStore:
    """The tables under ``root``, as committed when this object was made or last committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.first, self.last = self._committed()

    @property
    def _log(self) -> str:
        return f"{self.root}/_versions"

    def _committed(self) -> tuple[int, int]:
        """First and last version that readers need; (1, 0) for a new store."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log)
        except AnalysisException:
            return 1, 0
        found = log.agg(F.max(F.when(F.col("whole"), F.col(VERSION))).alias("first"), F.max(VERSION).alias("last")).first()
        return found["first"] or 1, found["last"] or 0

    def write(self, table: VersionedTable, rows: DataFrame, gone: DataFrame | None = None) -> None:
        """Write a table's changed rows, already resolved among themselves, to the open version.

        ``gone`` holds keys whose earlier rows no longer count.  Keys that have new rows may be
        among them.
        """
        changed = rows.select(*table.schema.fieldNames()).withColumn(PRESENT, F.lit(True))
        if gone is not None:
            changed = changed.unionByName(gone.withColumn(PRESENT, F.lit(False)), allowMissingColumns=True)
        layout = [*table.partition_by, *table.sort_by]
        if table.partition_by:  # a few files per folder; adaptive execution splits large folders over several tasks
            changed = changed.hint("rebalance", *map(F.col, table.partition_by))
        writer = changed.sortWithinPartitions(*layout).write.mode("overwrite").options(partitionOverwriteMode="static", compression=COMPRESSION)
        if table.partition_by:
            writer = writer.partitionBy(*table.partition_by)
        writer.parquet(f"{self.root}/{table.name}/{VERSION}={self.last + 1}")

    def _read(self, table: VersionedTable, first: int, last: int) -> DataFrame:
        schema = T.StructType(
            [*table.schema.fields, T.StructField(PRESENT, T.BooleanType()), T.StructField(VERSION, T.LongType())]
        )
        if last < first:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table.name}").where(F.col(VERSION).between(first, last))

    def opened(self, table: VersionedTable) -> DataFrame:
        """The rows written to the open version so far."""
        schema = T.StructType([*table.schema.fields, T.StructField(PRESENT, T.BooleanType())])
        # Read by its own folder, Spark knows how small a version is, and joins with it without shuffling the other side.
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{table.name}/{VERSION}={self.last + 1}")
        return rows.where(PRESENT).select(*table.schema.fieldNames())

    def history(self, table: VersionedTable, with_open: bool = False) -> DataFrame:
        """A table's rows in all versions that readers need, so also some that are no longer current."""
        return self._read(table, self.first, self.last + with_open).where(PRESENT).select(*table.schema.fieldNames())

    def current(
        self, table: VersionedTable, with_open: bool = False, where: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """A table's current rows, on request with the open version.

        ``where``, and ``among``, which lists the values wanted, are applied before versions are
        resolved, so they may use key columns only.  Then no other rows are shuffled.
        """
        rows = self._read(table, self.first, self.last + with_open)
        if where is not None:
            rows = rows.where(where)
        if among is not None:
            rows = rows.join(among, among.columns, "left_semi")
        one_version = self.first == self.last + with_open  # its rows were resolved before they were written
        return (rows.where(PRESENT) if one_version else table.resolve(rows)).select(*table.schema.fieldNames())

    def commit(self, whole: bool = False) -> None:
        """Make the open version visible; ``whole`` says that it holds every current row of every table."""
        version = self.last + 1
        self.spark.createDataFrame([(version, whole)], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log)
        self.first, self.last = version if whole else self.first, version

    def compact(self, tables: Iterable[VersionedTable]) -> None:
        """Write all current rows of the store's tables as one version, which readers then start from."""
        if self.last == 0:
            return
        for table in tables:
            self.write(table, self.current(table))
        self.commit(whole=True)
