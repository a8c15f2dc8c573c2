"""Reading input tables and the tables this library stores."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from aerolake.schemas import column_names


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def _shared_listing(spark: SparkSession) -> Iterator[None]:
    """Lets ``spark.sql.shuffle.partitions`` tasks list the folders of a table; by default Spark starts one for each folder."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_table(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Scan a stored table with its declared schema, columns in declared order.

    Partition columns are part of ``schema``; Spark reads their values from the
    directory names and prunes partitions from filters on them.
    """
    with _shared_listing(spark):
        df = spark.read.schema(schema).format(fmt).load(path)
    return df.select(*column_names(schema))


def table_exists(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> bool:
    """True when a table has been created at ``path``; its partitions are not listed for that."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def read_table_or_empty(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The stored table, or an empty frame with its schema when it does not exist yet."""
    if table_exists(spark, path, schema, fmt):
        return read_table(spark, path, schema, fmt)
    return spark.createDataFrame([], schema)
