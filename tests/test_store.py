"""Written tables: deletes, stable sample ids, links, checks and the store's catalog."""

import datetime as dt

import pytest

from ringlake.operators import models
from ringlake.plans import checks
from ringlake.plans.context import Landing
from ringlake.sources.tables import read_latest


def rows(spark, store, name):
    table = read_latest(spark, store, name)
    return table.columns, {tuple(r) for r in table.collect()}


def test_checks_report_what_is_wrong(spark):
    parent = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    children = spark.createDataFrame([("a",), ("b",), ("b",), ("x",)], "sleep_id string")
    found = {tuple(r) for r in checks.child_counts("sleep", parent, children, "sleep_id").collect()}
    assert found == {("sleep", "b", 2, False), ("sleep", "c", 0, False), ("sleep", "x", 0, True)}
    table = spark.createDataFrame([("A", 1, 2, None), ("b", 2, None, 3), ("c", 3, 4, 5)], "id string, subject_id long, x int, y int")
    assert {tuple(r) for r in checks.null_violations(table, "t", ("y",)).select("table_name", "id").collect()} == {("t", "b")}
    day = dt.date(2024, 1, 5)
    records = spark.createDataFrame([("c", "a", 1, day), ("c", "a", 2, day), ("c", "b", 1, day), ("c", "b", 1, day), ("c", None, 1, day)],
                                    "collection string, id string, subject_id long, day date")
    assert {tuple(r) for r in checks.key_violations(records).collect()} == {("c", "a", 2), ("c", None, 1)}


def test_a_constant_predictor_leaves_other_inflation_factors(spark):
    data = [(float(i), float(i * i % 7), 0.1, 2.0 * i) for i in range(31)]  # sums of 0.1 are off a little
    table = spark.createDataFrame(data, "a double, b double, c double, d double")
    found = {name: (r2, vif) for name, r2, vif in models.vif_table(table, ["a", "b", "c"])}
    assert found["c"] == (None, None) and 0 <= found["a"][0] < 1 and found["a"][1] == pytest.approx(found["b"][1]) and found["a"][1] >= 1
    exact = {name: vif for name, _, vif in models.vif_table(table, ["a", "b", "d"])}
    assert exact["a"] is None and exact["d"] is None and exact["b"] >= 1
