"""Parquet writing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from patrolstat.sources.workspace import materialise

# Partition folders that a task writes to at once; rows of further ones are sorted first.
OPEN_PARTITIONS = 64


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Within it, tasks write to few partition folders at once instead of sorting all their rows by partition first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    files: int | None = None,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
    row_group_bytes: int | None = None,
) -> None:
    """Write ``df`` as Parquet.

    ``files=n`` asks for ``n`` data files. The scan and transformation
    upstream keep their parallelism and only the final write runs in ``n``
    tasks. Leave it unset for large outputs. All rows of a single file pass
    through one task. They are first written to a scratch folder by many, since
    that task then reads compressed columns, far fewer bytes than shuffled rows.

    ``partition_by`` writes one sub-folder per value (``year=2015/``), which
    later lets readers prune whole partitions. ``sort_within`` sorts each task's
    rows before writing, which tightens the Parquet min/max statistics on those
    columns: a reader that filters by them skips the other row groups.
    ``row_group_bytes`` makes these smaller or larger than the 128 MB they have
    by default.
    """
    if files == 1:
        df = materialise(df, "single-file").coalesce(1)
    elif files is not None:
        df = df.repartition(files)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode(mode)
    if row_group_bytes is not None:
        writer = writer.option("parquet.block.size", row_group_bytes)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_partitions(df.sparkSession) if partition_by and not sort_within else nullcontext():
        writer.parquet(path)
