"""Report files: tab-separated text and chart-ready Parquet.

The export report is tab-separated text with a header line; labels are written as they are,
without quoting, and a null count is an empty field. Lines are rendered by ``tsv_line`` and
written with ``write.text``, because Spark's CSV writer trims and quotes fields.

By default the sorted lines are written as ordered part files (range-partitioned, so part
``i`` holds lines before part ``i+1``; concatenating the parts in name order gives the file).
``single_file=True`` writes one part for small reports that must be one file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countstar.operators.ordering import with_position


def write_ordered_lines(rows: DataFrame, header: Sequence[str], order: Sequence[str], path: str,
                        single_file: bool = False, line_col: str = "line") -> None:
    """Replace the text file(s) at ``path`` with the tab-joined header, then ``rows`` in ``order``.

    One global sort does the work: the header carries a sort flag that puts it first, so no
    line numbers are computed and the rows are range-partitioned once.
    """
    spark: SparkSession = rows.sparkSession
    keys = [f"_key{i}" for i in range(len(order))]
    body = rows.select(F.lit(1).alias("_section"), *[F.col(c).alias(k) for c, k in zip(order, keys)],
                       F.col(line_col).alias("line"))
    head = spark.createDataFrame([(0, "\t".join(header))], "_section int, line string")
    lines = body.unionByName(head, allowMissingColumns=True)
    ordered = lines.orderBy("_section", *keys).select("line")
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str, separator: str | None = None) -> DataFrame:
    """Lines of a written text report with their 0-based position in file order.

    Lines end at any line break, or only at ``separator`` when one is given.
    """
    files = spark.read.text(path, lineSep=separator).select(
        "value", F.col("_metadata.file_name").alias("part"), F.col("_metadata.file_block_start").alias("block"),
    )
    numbered = files.withColumn("_row", F.monotonically_increasing_id())
    ranked = with_position(numbered, ["part", "block", "_row"])
    return ranked.select(F.col("position").cast("int"), F.col("value").alias("line"))


def write_chart_table(chart: DataFrame, path: str) -> None:
    """Replace the chart-ready table at ``path`` (Parquet)."""
    chart.write.mode("overwrite").parquet(path)


def write_per_area(wide: DataFrame, path: str) -> None:
    """Replace the per-area chart files at ``path``: one CSV file with a header per ``region_id``
    folder, its rows in day order.

    Rows are hash-partitioned by area so each area's rows land in exactly one task, which writes
    the area's one file; a task holds several areas, never part of one. Labels keep their
    spaces, and a label with a comma or quote is quoted.
    """
    (wide.repartition("region_id").sortWithinPartitions("region_id", "obs_date")
     .write.mode("overwrite").partitionBy("region_id")
     .option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_per_area(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of the per-area files written by :func:`write_per_area`, with their region_id."""
    rows = (spark.read.schema(schema).option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return rows.select(*schema.fieldNames())
