"""Dense, order-preserving numbering of rows without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task. Here the
rows are range-partitioned on the sort key (Spark samples the bounds, so partitions
are even however the keys are skewed), sorted within each partition, and numbered
locally. The staged rows are checkpointed to the shared checkpoint folder, so the
partition a row landed in is fixed: a second evaluation of the range shuffle could
sample other bounds. The running totals of the per-partition counts, one small row
per partition, are then broadcast back to turn local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazette.session import shared_root

_PID, _LOCAL, _BASE = "__pid", "__local", "__base"


def _ordering(order_by: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def number_rows(df: DataFrame, order_by: list, name: str = "n", start=1, within: list[str] | None = None) -> DataFrame:
    """Add ``name``, numbering rows start, start+1, ... in ``order_by`` order.

    ``order_by`` should be a total order (end it with a unique column) so the numbers
    do not depend on how rows are partitioned. ``start`` may be a literal or a Column.
    With ``within``, numbering restarts at ``start`` in each group of those columns,
    which must lead the ordering.
    """
    keys = [*(within or []), *_ordering(order_by)]
    # A fixed partition count keeps adaptive execution from coalescing the two reads
    # of the range shuffle differently, which would shift partition ids between them.
    spark = df.sparkSession
    shared_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    if within:
        # Rows of one group may span partitions: count per (partition, group) and take
        # the running total in partition order within each group.
        counts = staged.groupBy(_PID, *within).agg(F.count(F.lit(1)).alias("__c"), F.min(_LOCAL).alias("__lo"))
        w = Window.partitionBy(*within).orderBy(_PID)
        offsets = counts.select(
            _PID,
            *within,
            (F.coalesce(F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("__lo")).alias(_BASE),
        )
        joined = staged.join(offsets, [_PID, *within])
    else:
        counts = staged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__c"))
        w = Window.orderBy(_PID)
        offsets = counts.select(
            _PID,
            F.coalesce(F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(_BASE),
        )
        # One row per partition: a proven bound, so broadcasting it is safe.
        joined = staged.join(F.broadcast(offsets), _PID)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return joined.withColumn(name, (F.col(_BASE) + F.col(_LOCAL) + start_col).cast("bigint")).drop(_PID, _LOCAL, _BASE)
