"""Global numbering of a whole table without funnelling it through one task.

A window with no partition clause sorts every row in a single task. Here the
table is range-partitioned on the order instead, each partition is numbered
locally, and each partition's offset is the row count of the partitions before
it. The offset table has one row per partition, so broadcasting it is bounded
by the partition count, not by the data.

Range bounds come from sampling, and the sample depends on the order in which
shuffled rows arrive, so two evaluations of the same range partitioning can
cut the data differently. The locally numbered rows are therefore checkpointed
once to the shared checkpoint folder, and both the partition sizes and the
final numbers are read from that stored copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.sources.tables import require_checkpoint_dir


def with_row_number(
    df: DataFrame,
    order: list[Column | str],
    name: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based row number over a global order.

    The order should be total (end with a unique key); ties otherwise get an
    arbitrary but consistent order.
    """
    spark = df.sparkSession
    require_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    # Within a partition, monotonically_increasing_id counts rows in their
    # sorted order; the partition id sits in its upper bits.
    local = (
        ranged.withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33),
        )
        .checkpoint(eager=True)
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded window and a bounded broadcast.
    offsets = sizes.select(
        "_part",
        F.sum("_size")
        .over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_offset"),
    )
    numbered = local.join(F.broadcast(offsets), "_part").withColumn(
        name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1
    )
    return numbered.drop("_part", "_pos", "_offset")
