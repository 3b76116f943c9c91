"""Continuous ingestion of landed lines with Structured Streaming.

Landed lines (`file_name`, `line_no`, `line`) arrive as Parquet files in a
landing folder, in any order and batching.  Each micro-batch, in
`foreachBatch`:

1. drops lines already applied: the batch is de-duplicated on
   (file_name, line_no) and anti-joined with the landed-lines store, pruned to
   the batch's files, so a batch replayed after a restart adds nothing;
2. appends the new lines to the store (partitioned by file);
3. re-stages every business date that the batch touched from all lines landed
   so far for that date, so a date delivered in pieces ends as if delivered
   at once;
4. optionally refreshes the daily landed totals of the touched feeds and dates;
5. optionally reconciles again the flows and dates whose staged rows changed.
   These include outgoing transfers of other dates when the internal sender
   has used one of their trace ids.

Progress is saved in the stream's checkpoint folder, so a restarted stream
resumes after the last committed batch.  A processor file whose header line
has not arrived yet waits until it does, and the rows staged for its date stay
meanwhile.  An unknown header or a line with too many fields fails the stream,
as it fails a load, before any staged row is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from cuadra.functions import try_amount
from cuadra.plans.ingest import load_landed_files
from cuadra.plans.refresh import refresh_stale_results
from cuadra.schemas import AMOUNT_TOTAL, DATE, STAGED_COLUMNS
from cuadra.sinks.store import Warehouse, replace_partitions
from cuadra.sources import landed as L
from cuadra.sources.staged import path_exists

LINES_SCHEMA = "file_name string, line_no bigint, line string"


@dataclass
class LandingOptions:
    reconcile: bool = False
    totals: bool = True
    max_files_per_trigger: int | None = None
    #: As in a load, or "skip": staged like any row, and left out of the results instead of failing the stream.
    malformed: str = "keep"


class LandingStream:
    """The landing job: a stream from `landing_dir` into a warehouse."""

    def __init__(self, spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                 options: LandingOptions | None = None):
        self.spark = spark
        self.landing_dir = landing_dir
        self.warehouse = warehouse
        self.checkpoint_dir = checkpoint_dir
        self.options = options or LandingOptions()

    @property
    def lines_path(self) -> str:
        return f"{self.warehouse.root}/landed/lines"

    @property
    def totals_path(self) -> str:
        return f"{self.warehouse.root}/landed/totals"

    def _stored_lines(self) -> DataFrame:
        if not path_exists(self.spark, self.lines_path):
            return self.spark.createDataFrame([], LINES_SCHEMA)
        return self.spark.read.schema(LINES_SCHEMA).parquet(self.lines_path)

    def _lines_of_files(self, files: list[str]) -> DataFrame:
        return self._stored_lines().where(F.col("file_name").isin(*files))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
        files = [r["file_name"] for r in batch.select("file_name").distinct().collect()]
        if not files:
            return
        new = batch.join(self._lines_of_files(files).select("file_name", "line_no"), ["file_name", "line_no"],
                         "left_anti")
        new.write.mode("append").partitionBy("file_name").parquet(self.lines_path)

        touched = L.stamp_business_date(batch).where(F.col("feed").isNotNull()).select("feed", DATE).distinct()
        touched_rows = touched.collect()
        dates = sorted({r[DATE] for r in touched_rows})
        date_files = [r["file_name"] for r in L.stamp_business_date(self._stored_lines())
                      .where(F.col(DATE).isin(*dates)).select("file_name").distinct().collect()]
        lines = L.without_waiting_files(self._lines_of_files(date_files))

        skip = self.options.malformed == "skip"
        load_landed_files(self.warehouse, lines, malformed="keep" if skip else self.options.malformed)
        if self.options.totals:
            self._refresh_totals(lines, [(r["feed"], r[DATE]) for r in touched_rows])
        if self.options.reconcile:
            refresh_stale_results(self.warehouse, skip_malformed=skip)

    def _refresh_totals(self, lines: DataFrame, touched: list[tuple]) -> None:
        totals = landed_totals(lines)
        replace_partitions(totals, self.totals_path, ["feed", DATE], touched)

    def start(self, available_now: bool = True):
        reader = self.spark.readStream.schema(LINES_SCHEMA)
        if self.options.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.options.max_files_per_trigger)
        writer = (reader.parquet(self.landing_dir).writeStream
                  .foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint_dir))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_available(self) -> None:
        """Process everything landed so far, then stop."""
        query = self.start(available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def read_totals(self) -> DataFrame:
        schema = "rows bigint, amount_sum decimal(38,0), feed string, reconciliation_date date"
        if not path_exists(self.spark, self.totals_path):
            return self.spark.createDataFrame([], schema).select("feed", DATE, "rows", "amount_sum")
        return self.spark.read.schema(schema).parquet(self.totals_path).select("feed", DATE, "rows", "amount_sum")


def landed_totals(lines: DataFrame) -> DataFrame:
    """Parsed data rows and the sum of well-formed amounts per feed and business date."""
    parts = [
        L.with_file_info(L.parse_switch_log_lines(lines)).select("feed", DATE, F.col("amount").alias("_a")),
        L.with_file_info(L.parse_ledger_lines(lines)).select("feed", DATE, F.col("amount").alias("_a")),
        L.with_file_info(L.parse_processor_csv(lines)).select("feed", DATE, F.col("txn_amt").alias("_a")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("feed").isNotNull())
    return rows.groupBy("feed", DATE).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum(try_amount("_a").cast(AMOUNT_TOTAL)).cast(AMOUNT_TOTAL).alias("amount_sum"))


def staged_as_text(warehouse: Warehouse) -> DataFrame:
    """All staged rows in one shape: target, columns as text c1.. c14, business date as text."""
    frames = []
    for table, columns in STAGED_COLUMNS.items():
        df = warehouse.read_staged(table)
        cells = [F.col(c).alias(f"c{i + 1}") for i, c in enumerate(columns)]
        cells += [F.lit(None).cast("string").alias(f"c{i + 1}") for i in range(len(columns), 14)]
        frames.append(df.select(F.lit(table).alias("target"), *cells,
                                F.date_format(DATE, "yyyy-MM-dd").alias(DATE)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
