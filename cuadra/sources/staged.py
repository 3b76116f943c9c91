"""Readers of staged feed tables.

A table folder holds one Parquet dataset per staged table, either as
`<name>.parquet` or as a `<name>/` folder partitioned by business date.  Reads
bind columns by name with a fixed all-string schema, so Parquet pushes the
date and scope filters down and prunes the unused columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from cuadra.schemas import DATE, STAGED_COLUMNS, staged_schema

STAGED_TABLES = tuple(STAGED_COLUMNS)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """`<folder>/<name>.parquet` when it exists, else `<folder>/<name>`."""
    base = folder.rstrip("/")
    single = f"{base}/{name}.parquet"
    return single if path_exists(spark, single) else f"{base}/{name}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read any table of a folder as stored."""
    return spark.read.parquet(table_path(spark, folder, name))


def read_staged(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one staged table with its fixed schema."""
    schema = staged_schema(name)
    df = spark.read.schema(schema).parquet(table_path(spark, folder, name))
    return df.select(*[F.col(f.name) for f in schema.fields])


class LazyTables(Mapping):
    """Tables by name, each built on first use, so a query plans only the tables it reads."""

    def __init__(self, names: Iterable[str], build: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._build = build
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def map(self, fn: Callable[[DataFrame], DataFrame]) -> "LazyTables":
        """The same tables with `fn` applied to each on use."""
        return LazyTables(self._names, lambda name: fn(self[name]))


def read_staged_tables(spark: SparkSession, folder: str, names: Iterable[str] = STAGED_TABLES) -> LazyTables:
    return LazyTables(names, lambda name: read_staged(spark, folder, name))


def scan_by_date(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose business date lies in [start, end]; empty when start > end."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(DATE) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(DATE) <= F.lit(end).cast("date"))
    return df.where(cond)
