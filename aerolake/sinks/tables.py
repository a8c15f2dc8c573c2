"""Idempotent writes of partitioned Parquet tables.

All writes use Spark's file commit protocol: task output goes to a staging
folder and becomes visible only when the job commits, so a lost executor's
task is simply rerun and no half-written file is ever read as final.
Overwrites are *dynamic*: only partitions present in the written rows are
replaced, every other partition keeps its files.

Guarantees are weaker than a transactional table format: a commit that
replaces several partitions is not atomic across them, and only one writer
may change a table at a time. Merges also rewrite older rows, so they store the
merged rows beside the table first; the next write of any kind completes one that stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.schemas import column_names
from aerolake.sources.tables import read_table, table_exists


def _check_columns(df: DataFrame, partition_by: Sequence[str]) -> None:
    missing = [c for c in partition_by if c not in df.columns]
    if missing:
        raise ValueError(f"partition columns {missing} are not present in the data")
    if set(partition_by) == set(df.columns):
        raise ValueError("partition columns cannot be every column of the data")


def _writer(df: DataFrame, partition_by: Sequence[str]):
    # Most of the time goes into opening a file per partition, however few rows it gets. A fixed number
    # of tasks shares the files out; without it, adaptive execution puts small batches into one task.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *partition_by).write.partitionBy(*partition_by)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet", **options: str
) -> None:
    """Replace the partitions that occur in ``df``; leave all others untouched.

    Creates the table when missing. An empty ``df`` changes nothing. ``options`` go to the writer.
    """
    _check_columns(df, partition_by)
    finish_stopped_merge(df.sparkSession, path, partition_by, fmt)
    _replace(df, path, partition_by, fmt, **options)


def _replace(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str, **options: str) -> None:
    (
        _writer(df, partition_by)
        .mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **options)
        .format(fmt)
        .save(path)
    )


def create_or_append(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, fmt: str = "parquet") -> None:
    """Create the table from ``df`` when missing, else append ``df`` without rewriting stored files."""
    partition_by = list(partition_by or [])
    if partition_by:
        _check_columns(df, partition_by)
        finish_stopped_merge(df.sparkSession, path, partition_by, fmt)
        _writer(df, partition_by).mode("append").format(fmt).save(path)
    else:
        df.write.mode("append").format(fmt).save(path)


def _file(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that file system takes it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has written itself."""
    files, folder = _file(spark, path)
    files.delete(folder, True)


READY, APPLIED = "_READY", "_APPLIED"  # markers in the folder of a merge's rows


@contextmanager
def _stored_copy(spark: SparkSession, df: DataFrame, path: str, fmt: str, mark_ready: bool = False) -> Iterator[DataFrame]:
    """``df`` as stored in a new folder below the table, removed again unless the caller fails."""
    copy = f"{path}/_merges/{uuid.uuid4().hex}"
    df.write.format(fmt).save(copy)
    files, ready = _file(spark, f"{copy}/{READY}")
    if mark_ready:
        files.createNewFile(ready)
    yield spark.read.schema(df.schema).format(fmt).load(copy)
    files.delete(ready, False)  # first, as a half-removed copy must not be used
    files.delete(ready.getParent(), True)


def _replace_partitions_safely(spark: SparkSession, rows: DataFrame, path: str, partition_by: Sequence[str], fmt: str) -> None:
    """Overwrite partitions with ``rows``, which may come from the same partitions, so that a stop loses no row."""
    with _stored_copy(spark, rows, path, fmt, mark_ready=True) as copy:
        _replace(copy, path, partition_by, fmt)


def finish_stopped_merge(spark: SparkSession, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Repeat the last step of a merge that stopped while it replaced partitions of the table at ``path``.

    Every write does this first: a merge finished later would put its older rows over newer ones.
    """
    files, folder = _file(spark, f"{path}/_merges")
    for status in files.listStatus(folder) if files.exists(folder) else []:
        copy = status.getPath().toString()
        applied = _file(spark, f"{copy}/{APPLIED}")[1]
        if files.exists(_file(spark, f"{copy}/{READY}")[1]) and not files.exists(applied):
            _replace(spark.read.format(fmt).load(copy), path, partition_by, fmt)
            files.createNewFile(applied)


def _matching(df: DataFrame, other: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``columns`` occur in ``other``; NULL matches NULL."""
    right = other.select(*[F.col(c).alias(f"_right_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in columns])
    return df.join(right, same, "left_semi")


def merged_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is absent from ``batch``, plus every batch row.

    A key that occurs several times on either side is replaced as a whole by
    the batch's rows for it; nothing else is deleted.
    """
    kept = stored.join(batch.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(batch.select(*stored.columns))


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    schema: str,
    keys: Sequence[str],
    partition_by: Sequence[str],
    fmt: str = "parquet",
) -> None:
    """Merge ``batch`` into the table at ``path`` on ``keys``.

    Matched stored rows are replaced by the batch rows with their key,
    unmatched batch rows are inserted, other rows stay. Only partitions the
    batch touches are read back and rewritten, which is sound because every
    partition column is part of the key. Merging the same batch twice leaves
    the table as after the first merge. An empty batch changes nothing.
    """
    batch = batch.select(*column_names(schema))
    if not table_exists(spark, path, schema, fmt):
        _check_keys(keys, partition_by)
        overwrite_partitions(batch, path, partition_by, fmt)
        return
    with _stored_copy(spark, batch, path, fmt) as rows:  # the batch is read several times, but computed once
        upsert_stored(spark, rows, path, schema, keys, partition_by, fmt)


def _check_keys(keys: Sequence[str], partition_by: Sequence[str]) -> None:
    if not set(partition_by) <= set(keys):
        raise ValueError("every partition column must be part of the merge key")


def upsert_stored(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    schema: str,
    keys: Sequence[str],
    partition_by: Sequence[str],
    fmt: str = "parquet",
) -> None:
    """:func:`upsert` for a ``batch`` that is read from storage already."""
    _check_keys(keys, partition_by)
    if not table_exists(spark, path, schema, fmt):
        overwrite_partitions(batch, path, partition_by, fmt)
        return
    finish_stopped_merge(spark, path, partition_by, fmt)
    touched = _matching(read_table(spark, path, schema, fmt), batch.select(*partition_by).distinct(), partition_by)
    _replace_partitions_safely(spark, merged_rows(touched, batch, keys), path, partition_by, fmt)


def replace_keys(
    spark: SparkSession,
    batch: DataFrame,
    keys: DataFrame,
    path: str,
    schema: str,
    partition_by: Sequence[str],
    fmt: str = "parquet",
) -> None:
    """Put ``batch`` in the place of all stored rows that have one of ``keys``.

    ``keys`` holds distinct keys with all partition columns among them. A key without rows in the batch
    loses its stored rows; the batch has no other keys. Both frames are read several times,
    so they should be stored already. A partition that loses all its rows keeps one that :func:`present_rows` leaves out.
    """
    _check_keys(keys.columns, partition_by)
    batch = batch.select(*column_names(schema))
    if not table_exists(spark, path, schema, fmt):
        overwrite_partitions(batch, path, partition_by, fmt)
        return
    finish_stopped_merge(spark, path, partition_by, fmt)
    stored, touched = read_table(spark, path, schema, fmt), keys.select(*partition_by).distinct()
    kept = present_rows(_matching(stored, touched, partition_by), partition_by).join(keys, keys.columns, "left_anti")
    result = kept.select(*stored.columns).unionByName(batch)
    held = _matching(stored.select(*partition_by).distinct(), touched, partition_by)
    _replace_partitions_safely(spark, _with_emptied(result, held, partition_by), path, partition_by, fmt)


def _with_emptied(result: DataFrame, touched: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``result`` and, for each of the ``touched`` partitions without rows in it, one with the partition columns alone."""
    filled = result.select(*[F.col(c).alias(f"_filled_{c}") for c in partition_by]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_filled_{c}")) for c in partition_by])
    return result.unionByName(touched.join(filled, same, "left_anti"), allowMissingColumns=True)


def present_rows(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of a stored table without those that only mark an emptied partition."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in df.columns if c not in partition_by]))


def delete_insert(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    schema: str,
    filter_col: str,
    partition_by: Sequence[str],
    fmt: str = "parquet",
) -> None:
    """Delete every stored row whose ``filter_col`` value occurs in ``batch``, then add the batch.

    Both steps are one overwrite of the partitions that lose or gain rows. Spark moves the new
    files of a partition into place after it removed the old ones, so a reader at that moment can
    miss a partition, but never sees old and new rows together. A partition that loses all its rows
    keeps one row with its partition columns alone; :func:`present_rows` leaves such rows out.
    NULL equals nothing: stored rows with NULL in ``filter_col`` stay. An empty batch changes nothing.
    """
    batch = batch.select(*column_names(schema))
    if not table_exists(spark, path, schema, fmt):
        overwrite_partitions(batch, path, partition_by, fmt)
        return
    finish_stopped_merge(spark, path, partition_by, fmt)
    with _stored_copy(spark, batch, path, fmt) as rows:
        stored = present_rows(read_table(spark, path, schema, fmt), partition_by)
        values = rows.select(filter_col).distinct()
        losing = stored.join(values, filter_col, "left_semi").select(*partition_by)
        touched = losing.unionByName(rows.select(*partition_by)).distinct()
        kept = _matching(stored, touched, partition_by).join(values, filter_col, "left_anti").select(*stored.columns)
        _replace_partitions_safely(spark, _with_emptied(kept.unionByName(rows), touched, partition_by), path, partition_by, fmt)
