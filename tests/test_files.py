"""Files that jobs write and read back, with small rows built here."""

import datetime as dt
import os

import pytest

from ringlake.sources import exports

DAY = dt.date(2024, 3, 1)


def test_exports_keep_nulls_and_reject_another_header(spark, tmp_path):
    values = [(81, DAY, 1, None, 3, 4, 5, 6, 7, 9), (None, DAY, None, None, None, None, None, None, None, 10)]
    rows = spark.createDataFrame(values, exports.SLEEP_EXPORT_SCHEMA)
    columns = rows.columns
    exports.write_export(rows, str(tmp_path / "a"), columns)
    assert {tuple(r) for r in exports.read_export(spark, str(tmp_path / "a")).collect()} == set(values)
    exports.write_export(rows, str(tmp_path / "b"), [columns[2], *columns[:2], *columns[3:]])
    with pytest.raises(Exception, match="header|schema"):
        exports.read_export(spark, str(tmp_path / "b")).collect()
