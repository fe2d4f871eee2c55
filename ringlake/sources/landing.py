"""The landed raw tables of the ring service.

``subjects``, ``pulls`` (one row per API request), ``packets`` (one row per
record of a JSON response), ``sleep_periods`` (delivered sleep sessions) and
``heartrate`` (delivered samples) are Parquet tables in one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ["subjects", "pulls", "packets", "sleep_periods", "heartrate"]


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
