"""Flat daily CSV exports: a header, CRLF line ends, ISO dates, empty fields for nulls.

Exports are read with an explicit schema and ``enforceSchema=False``, so a file
whose header names the columns in another order fails the read instead of
silently loading values into the wrong columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Daily sleep export columns, in file order.
SLEEP_EXPORT_COLUMNS = [
    ("score", T.IntegerType()), ("day", T.DateType()), ("contributors_timing", T.IntegerType()),
    ("contributors_deep_sleep", T.IntegerType()), ("contributors_restfulness", T.IntegerType()),
    ("contributors_efficiency", T.IntegerType()), ("contributors_latency", T.IntegerType()),
    ("contributors_rem_sleep", T.IntegerType()), ("contributors_total_sleep", T.IntegerType()),
    ("subject_id", T.LongType()),
]

SLEEP_EXPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SLEEP_EXPORT_COLUMNS])


def write_export(df: DataFrame, root: str, columns: Sequence[str], partition_by: Sequence[str] = ()
                 ) -> None:
    """Write CSV files with a header and CRLF line ends; nulls are empty fields."""
    out = df.select(*partition_by, *columns)
    if partition_by:
        out = out.repartition(*partition_by)
    writer = (out.write.mode("overwrite").option("header", True).option("lineSep", "\r\n")
              .option("nullValue", "").option("emptyValue", "").option("dateFormat", "yyyy-MM-dd"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(root)


def read_export(spark: SparkSession, path: str, schema: T.StructType = SLEEP_EXPORT_SCHEMA
                ) -> DataFrame:
    """Read CSV exports with the declared schema; a header in another order raises."""
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("mode", "FAILFAST").option("lineSep", "\r\n").option("dateFormat", "yyyy-MM-dd")
            .csv(path))
