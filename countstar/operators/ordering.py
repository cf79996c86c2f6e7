"""Consecutive 0-based positions over a sorted DataFrame, computed without a single task.

A global ``row_number()`` window moves every row to one partition. Instead the rows are range
partitioned on the sort key and sorted within each partition; each row's index inside its
partition comes from ``monotonically_increasing_id`` (the partition index sits in the high
bits), and a tiny table of partition sizes turns those indices into global offsets. The size
table has one row per partition, so broadcasting it is bounded by the partition count.

Range bounds come from sampling, and shuffle reads arrive in no fixed order, so two
evaluations of the same plan can split rows differently. The tagged rows are therefore
written once as a table under ``spark.checkpoint.dir`` before sizes and offsets are read
from them, which also makes the result survive a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countstar.session import checkpoint_root, materialize

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_position(df: DataFrame, order: list[Column | str], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's 0-based rank in ``order`` (a long), consecutive over the whole frame."""
    checkpoint_root(df.sparkSession)
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _PART_SHIFT)
    tagged = materialize(ranged.withColumn("_part", F.spark_partition_id()).withColumn("_local", local), "position")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )
