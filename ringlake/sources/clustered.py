"""Laying a large table out for key joins and time-range reads.

Rows are partitioned by day, so a time-range read prunes whole days, and bucketed by
subject within a day.  Tables with the same number of buckets join on the subject
without a shuffle.  Writing again replaces the days of the written rows and leaves all
others as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_clustered(df: DataFrame, table: str, path: str, day: str | None = "local_day", key: str = "subject_id",
                    order: str = "ts", buckets: int = 8) -> None:
    """Write ``df`` as ``table`` of the session's catalog, with its files in ``path``.

    Rows are dealt to tasks in the order of day, bucket and ``order``: a bucket of a day
    gets few files, and a subject with very many rows is split over tasks.  ``day`` may
    be None for a table without days, which is written whole.
    """
    spark = df.sparkSession
    days = [day] if day else []
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    rows = df.repartitionByRange(*days, bucket, order).sortWithinPartitions(*days, key, order)
    if days and spark.catalog.tableExists(table):
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(mode)
        spark.conf.set(mode, "dynamic")
        try:
            rows.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
        finally:
            spark.conf.set(mode, before)
        return
    writer = rows.write.mode("overwrite").format("parquet").option("path", path).bucketBy(buckets, key).sortBy(order)
    (writer.partitionBy(*days) if days else writer).saveAsTable(table)
