"""CSV and Parquet readers and writers.

Two functions cover every scan and sink: ``read_csv`` and ``write_table``.
Writes always state their save mode, so a rerun replaces its output instead of
failing on an existing folder.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Field texts are kept exactly: quoted fields may hold commas and doubled
# quotes, and leading or trailing spaces are data (a padded date is not a
# date).  An unquoted empty field is NULL and a quoted empty field ("") is
# empty text; the null marker is a control character no field holds, so
# empty text is not mistaken for NULL.
CSV_NULL_MARKER = "\u0000"

CSV_READ_OPTIONS = {
    "nullValue": CSV_NULL_MARKER,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Ids are random hexadecimal text.  Spark's default codec stores it as it is, this
# one in little more than half the space.
PARQUET_WRITE_OPTIONS = {"compression": "zstd"}


def read_csv(spark: SparkSession, path: str, infer: bool = False,
             columns: Sequence[str] | None = None,
             schema: StructType | None = None) -> DataFrame:
    """Read a folder (or file) of headered CSV.

    ``infer=False`` (the default) reads every column as text, which is what
    validation needs and saves the inference pass over the data.  With
    ``schema`` the text columns are cast by name after the read, because a
    CSV schema binds by position.  ``columns`` selects by header name.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if infer:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                         for f in schema.fields])
    elif columns is not None:
        df = df.select(*columns)
    return df


@contextmanager
def _small_partitions(spark: SparkSession) -> Iterator[None]:
    """Let adaptive execution keep partitions of any size meanwhile.

    By default it merges them up to a megabyte at least.  A partitioned write
    costs time per folder rather than per byte, so that would leave thousands
    of small folders to one task while the other cores wait.
    """
    name = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(name)
    spark.conf.set(name, "1b")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_table(df: DataFrame, path: str, format: str = "parquet",
                mode: str = "overwrite", partition_by: Sequence[str] = (),
                header: bool = True, cluster_by_partitions: bool = True,
                keep_other_partitions: bool = False) -> None:
    """Write ``df`` as CSV or Parquet.

    With ``keep_other_partitions``, an overwrite replaces only the partitions
    that ``df`` has rows for.

    With ``partition_by``, rows are first clustered on the partition columns
    so a folder is written by few tasks instead of by every task.  The
    REBALANCE hint lets adaptive execution split a folder whose rows would
    overload one task (a hot category and day) and merge small ones.
    """
    partition_by = list(partition_by)
    if partition_by and cluster_by_partitions:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if keep_other_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if format == "csv":
        writer = writer.options(**{**CSV_WRITE_OPTIONS, "header": "true" if header else "false"})
    elif format == "parquet":
        writer = writer.options(**PARQUET_WRITE_OPTIONS)
    else:
        raise ValueError(f"unsupported format: {format!r}")
    with _small_partitions(df.sparkSession) if partition_by else nullcontext():
        writer.format(format).save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
