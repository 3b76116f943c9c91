"""The warehouse: staged feed tables and reconciliation results on shared storage.

Every table is Parquet partitioned by business date (results also by flow),
so readers prune to the dates they need.  Writes replace whole partitions:

* dynamic partition overwrite replaces exactly the partitions present in the
  written rows, committed by Spark's output protocol, so a task retried after
  a lost executor never leaves duplicate rows;
* a requested partition that now has no rows is replaced by an empty one with
  a static overwrite of that partition, so reloading an emptied day clears it.

A rerun after a stop rewrites the same partitions with the same rows, so the
result equals one uninterrupted run.  Results become visible all at once, when
a run has written both the detail and the control totals (see `current`).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from cuadra.schemas import DATE, DETAIL_SCHEMA, FLOW, STAGED_COLUMNS, SUMMARY_SCHEMA, staged_schema
from cuadra.sinks.current import SLOT, CurrentSlots
from cuadra.sources.staged import LazyTables, path_exists


def _partition_value(v) -> str:
    return v.isoformat() if isinstance(v, date) else str(v)


def _partition_dir(path: str, cols: list[str], values: tuple) -> str:
    parts = "/".join(f"{c}={_partition_value(v)}" for c, v in zip(cols, values))
    return f"{path.rstrip('/')}/{parts}"


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str],
                       requested: Iterable[tuple] = (), present: list[tuple] | None = None) -> list[tuple]:
    """Write `df` into `path`, replacing its partitions and clearing requested empty ones.

    `requested` lists partition value tuples that must end up holding exactly
    the rows of `df` (none, if `df` has none).  Returns the partitions written.
    The distinct partition values are collected; they are bounded by the
    requested dates and flows, never by the rows.  Callers that already know
    which partitions hold rows pass them as `present`.
    """
    spark = df.sparkSession
    if present is None:
        present = [tuple(r) for r in df.select(*partition_cols).distinct().collect()]
    if present:
        # Gathers each partition's rows in a few tasks, so that it has a few files; large ones are split.
        gathered = df.hint("rebalance", *(F.col(c) for c in partition_cols))
        (gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_cols).parquet(path))
    data_schema = T.StructType([f for f in df.schema.fields if f.name not in partition_cols])
    present_keys = {tuple(_partition_value(v) for v in p) for p in present}
    for values in requested:
        if tuple(_partition_value(v) for v in values) in present_keys:
            continue
        target = _partition_dir(path, partition_cols, values)
        if path_exists(spark, target):
            spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(target)
    return present


class Warehouse:
    """Locations and readers of the staged and result tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def staged_path(self, table: str) -> str:
        return f"{self.root}/staged/{table}"

    @property
    def detail_path(self) -> str:
        return f"{self.root}/results/reconciliation_detail"

    @property
    def summary_path(self) -> str:
        return f"{self.root}/results/reconciliation_summary"

    @property
    def current_path(self) -> str:
        return f"{self.root}/results/current"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine/malformed_amounts"

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(path)
        return df.select(*[f.name for f in schema.fields])

    def read_staged(self, table: str) -> DataFrame:
        return self._read(self.staged_path(table), staged_schema(table))

    def staged_tables(self) -> LazyTables:
        return LazyTables(STAGED_COLUMNS, self.read_staged)

    def _read_results(self, path: str, schema: T.StructType) -> DataFrame:
        current = CurrentSlots(self.spark, self.current_path)
        stored = self._read(path, T.StructType([*schema.fields, T.StructField(SLOT, T.StringType())]))
        return stored.where(current.is_current()).drop(SLOT)

    def read_detail(self) -> DataFrame:
        """The current detail; read it again after a run, as the next run but one reuses its place."""
        return self._read_results(self.detail_path, DETAIL_SCHEMA)

    def read_summary(self) -> DataFrame:
        """The current control totals, of the same runs as the detail."""
        return self._read_results(self.summary_path, SUMMARY_SCHEMA)

    def import_staged(self, tables: Mapping[str, DataFrame]) -> None:
        """Copy existing staged tables into the warehouse, partitioned by business date."""
        for table, df in tables.items():
            df.write.mode("overwrite").partitionBy(DATE).parquet(self.staged_path(table))

    def replace_staged(self, table: str, rows: DataFrame, dates: Iterable, present: list | None = None) -> list[tuple]:
        """Replace the given business dates of a staged table with `rows` (`present`: dates that have rows)."""
        cols = [*STAGED_COLUMNS[table], DATE]
        known = None if present is None else [(d,) for d in present]
        return replace_partitions(rows.select(*cols), self.staged_path(table), [DATE], [(d,) for d in dates], known)

    def replace_results(self, detail: DataFrame, summary: DataFrame, flows: Iterable[str], dates: Iterable,
                        outcomes: Iterable[str] | None = None, sources: Mapping[tuple, str] | None = None) -> None:
        """Replace the detail and the control totals of each (flow, date) together.

        Readers see the new results of all of them at once, after both tables are complete; a run that
        stops before that changes nothing for them. The control totals, a few rows for each flow and
        date, are computed once. With `outcomes`, the statuses of detail rows, they also tell which
        partitions the detail has. `sources` is kept beside each (flow, date).
        """
        current = CurrentSlots(self.spark, self.current_path)
        totals = [tuple(r) for r in summary.select(*SUMMARY_SCHEMA.fieldNames()).collect()]
        written = {(r[0], r[1]) for r in totals}
        pairs = {(f, date.fromisoformat(str(d))) for f in flows for d in dates} | written
        present = None if outcomes is None else {(r[0], r[1]) for r in totals if r[2] in outcomes and r[3]}
        columns = [SLOT, FLOW, DATE]
        replace_partitions(detail.select(*DETAIL_SCHEMA.fieldNames(), current.next_slot_of_row().alias(SLOT)), self.detail_path, columns,
                           [(current.next_slot(p), *p) for p in written],
                           None if present is None else [(current.next_slot(p), *p) for p in present])
        if written:
            rows = self.spark.createDataFrame([(*r, current.next_slot(r[:2])) for r in totals], T.StructType([*SUMMARY_SCHEMA.fields, T.StructField(SLOT, T.StringType())]))
            replace_partitions(rows, self.summary_path, columns, present=[(current.next_slot(p), *p) for p in written])
        current.publish(written, pairs - written, sources)
