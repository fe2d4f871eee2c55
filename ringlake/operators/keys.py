"""Dense surrogate keys for very large tables.

Ids are the rows' positions in a global order, so they are dense
(``start + 1 .. start + N``), rise with the order inside every block, and do
not depend on how the data is partitioned.  The order is established with a
range-partitioned sort, which splits a hot key range (one device holding a
large share of the rows) across many tasks instead of one.  The sorted rows are
checkpointed so the per-partition counts and the final ids come from one
materialization, even after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringlake.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _in_order(df: DataFrame, order: Sequence[str], partitions: int | None) -> DataFrame:
    """The sorted rows, checkpointed, with their partition ``_part`` and their position ``_pos``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pos", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    return ordered.withColumn("_part", F.shiftright("_pos", _ROW_BITS))


def _offsets(ordered: DataFrame, weight: Column) -> DataFrame:
    """Per partition, the weight of all rows before it; one row per partition, so it is broadcast safely."""
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(ordered.groupBy("_part").agg(F.sum(weight).alias("_weight")).select(
        "_part", F.coalesce(F.sum("_weight").over(before), F.lit(0)).alias("_base")))


def with_ids(df: DataFrame, order: Sequence[str], start: int = 0, id_col: str = "id",
             partitions: int | None = None) -> DataFrame:
    """Add ``id_col``: ``start`` plus the 1-based position of each row in ``order``.

    ``order`` must be a unique key of ``df``.
    """
    ordered = _in_order(df, order, partitions)
    row_in_part = F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ids = (F.lit(start).cast("bigint") + F.col("_base") + row_in_part + 1).alias(id_col)
    return ordered.join(_offsets(ordered, F.lit(1)), "_part").select(ids, *df.columns)


def with_running_sum(df: DataFrame, order: Sequence[str], weight: str, sum_col: str) -> DataFrame:
    """Add ``sum_col``: the summed ``weight`` of all rows before each row in ``order``, a unique key of ``df``."""
    ordered = _in_order(df, order, None)
    before = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    summed = ordered.withColumn(sum_col, F.coalesce(F.sum(weight).over(before), F.lit(0)))
    return summed.join(_offsets(ordered, F.col(weight)), "_part").select(*df.columns, (F.col(sum_col) + F.col("_base")).alias(sum_col))
