"""Statistics and preparation on small rows built here, against numpy and direct counts."""

import datetime as dt
import random

import numpy as np
import pytest

from ringlake.operators import models, prepare, stats


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    found = []
    for i in range(150):
        a, b = rng.gauss(40, 5), rng.randint(0, 4)
        values = [a, float(b), None if i % 11 else 2.5, 0.1, 3 * a - b + rng.gauss(0, 2)]
        found.append([None if rng.random() < .1 else v for v in values[:4]] + values[4:])
    return found


def test_correlations_and_percentiles(spark, rows):
    names = ["b", "a", "few", "same", "y"]
    table = spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"{n} double" for n in names)).repartition(4)
    data = {n: np.array([np.nan if r[i] is None else r[i] for r in rows]) for i, n in enumerate(names)}
    found = {(r["x"], r["y"]): (r["n"], r["r"]) for r in stats.correlations(table, names).collect()}
    assert len(found) == 10
    for (x, y), (n, r) in found.items():
        both = ~np.isnan(data[x]) & ~np.isnan(data[y])
        assert x < y and n == both.sum()
        constant = min(np.ptp(data[x][both]), np.ptp(data[y][both])) == 0
        assert r is None if constant else r == pytest.approx(np.corrcoef(data[x][both], data[y][both])[0, 1])
    assert {tuple(r)[2:] for r in stats.correlations(table.where("y IS NULL"), names).collect()} == {(0, None)}

    long = stats.long_form(table.selectExpr("1 as k", "*", "double(null) as none"), [*names, "none"], ["k"])
    ps = [0, 0.25, 0.5, 0.9, 1]
    got = {(r["column_name"], r["p"]): r["percentile"] for r in stats.exact_percentiles(long, "column_name", "value", ps).collect()}
    assert got == {(n, p): pytest.approx(np.nanpercentile(data[n], 100 * p)) for n in names for p in ps}


def test_monthly_sums_give_the_fit_of_all_earlier_rows(spark, rows):
    months = ["2024-01-01"] * 6 + ["2024-02-01"] * 74 + ["2024-04-01"] * 70
    table = spark.createDataFrame([(m, *r) for m, r in zip(months, rows)], "m string, a double, b double, few double, same double, y double")
    sums = {}
    for r in stats.pair_sums(table.repartition(3), ["a", "b", "few", "same", "y"], by="m").collect():
        sums.setdefault(r["by"], {})[r["x"], r["y"]] = r
    for month, before in (("2024-02-01", 6), ("2024-04-01", 80)):
        data = np.array(rows[:before], float)
        medians = {(month, i): float(np.nanmedian(data[:, i])) for i in range(4) if not np.isnan(data[:, i]).all()}
        (_, n, mean, fill, coefficients), = [m for m in models.backtest_models(sums, medians, 4) if m[0] == month]
        assert (n, mean) == (before, pytest.approx(data[:, 4].mean()))
        x = np.where(np.isnan(data[:, :2]), [fill[:2]], data[:, :2])
        design = np.column_stack([x, np.ones(before)])
        best = np.linalg.lstsq(design, data[:, 4], rcond=None)[0]
        assert coefficients == pytest.approx([best[0], best[1], 0, 0, best[2]])
    # later months change nothing; two columns that are equal have no single best fit
    assert models.backtest_models({m: s for m, s in sums.items() if m < "2024-04"}, medians, 4) == models.backtest_models(sums, medians, 4)[:1]
    twice = {}
    for r in stats.pair_sums(table.selectExpr("m", "y a", "y b", "y"), ["a", "b", "y"], by="m").collect():
        twice.setdefault(r["by"], {})[r["x"], r["y"]] = r
    assert models.backtest_models(twice, {}, 2)[-1][4] is None


def test_rare_classes_are_repeated_evenly(spark):
    data = [(i, dt.date(2024, 1, 1), 0 if i < 10 else 1 if i < 13 else 2) for i in range(20)]
    table = spark.createDataFrame(data, "subject_id long, day date, bin int")
    first = sorted(map(tuple, prepare.oversample(table, "bin").collect()))
    assert first == sorted(map(tuple, prepare.oversample(table.repartition(7), "bin").collect()))
    times = {row: first.count(row) for row in data}
    assert sum(times.values()) == 30 and {t for (*_, b), t in times.items() if b == 1} == {3, 4}
    assert {t for (*_, b), t in times.items() if b == 2} == {1, 2} and all(times[r] == 1 for r in data[:10])


def scores(spark, values):
    return spark.createDataFrame([(i, dt.date(2024, 1, 1), v) for i, v in enumerate(values)], "subject_id long, day date, score int")


def bins(table):
    return {r["score"]: r["bin"] for r in table.collect()}


def test_bins_hold_their_lower_edge(spark):
    table = scores(spark, [-1, 0, 69, 70, 84, 85, 100, 101])
    assert bins(prepare.bin_custom(table)) == {0: 0, 69: 0, 70: 1, 84: 1, 85: 2, 100: 2}
    assert bins(prepare.bin_equal_width(scores(spark, [20, 39, 40, 60, 99, 100]))) == {20: 0, 39: 0, 40: 1, 60: 2, 99: 3, 100: 3}
    assert bins(prepare.bin_equal_width(scores(spark, [5, 5]))) == {5: 0}
    assert bins(prepare.bin_quantile(scores(spark, [1, 2, 3, 4, 5]))) == {1: 0, 2: 1, 3: 2, 4: 3, 5: 3}  # edges 2, 3, 4
    assert bins(prepare.bin_quantile(scores(spark, [7, 7, 7, 9]))) == {7: 1, 9: 2}  # edges 7, 7, 7.5


def test_missing_values_are_filled_and_scaled(spark):
    day = dt.date(2024, 1, 1)
    table = spark.createDataFrame([(1, day, 1.0, 4, None), (2, day, None, 4, None), (3, day, 2.0, 4, None), (4, day, 6.0, 4, None)],
                                  "subject_id long, day date, a double, b int, c double")
    filled = prepare.impute(table, ["a", "b", "c"])
    values = {(r["subject_id"], r["feature"]): (r["value"], r["imputed"]) for r in filled.collect()}
    assert values[2, "a"] == (2.0, True) and values[1, "a"] == (1.0, False) and values[3, "b"] == (4.0, False) and values[4, "c"] == (None, False)
    scaled = {(r["subject_id"], r["feature"]): r["scaled"] for r in prepare.scale_long(filled).collect()}
    data = np.array([1, 2, 2, 6.0])
    assert [scaled[i, "a"] for i in range(1, 5)] == pytest.approx(list((data - data.mean()) / data.std(ddof=1)))
    assert {scaled[i, "b"] for i in range(1, 5)} == {0.0} and {scaled[i, "c"] for i in range(1, 5)} == {None}


def test_rare_classes_go(spark):
    table = spark.createDataFrame([(1, 0), (1, 0), (1, 1), (2, 0)], "subject_id long, bin int")
    assert {tuple(r) for r in prepare.drop_rare(table, ["subject_id", "bin"]).collect()} == {(1, 0, 2)}


def test_scores_per_class(spark):
    pairs = [(0, 0), (0, 1), (0, 1), (1, 1), (2, 1)]
    found = {r["cls"]: r for r in models.f1_table(spark.createDataFrame(pairs, "label int, prediction int")).collect()}
    assert tuple(found["0"])[1:5] == (1, 0, 2, 3) and found["0"]["f1"] == pytest.approx(0.5)
    assert tuple(found["1"])[1:5] == (1, 3, 0, 1) and found["1"]["f1"] == pytest.approx(0.4) and tuple(found["2"])[1:] == (0, 0, 1, 1, 0.0, 0.0, 0.0)
    assert found["macro"]["f1"] == pytest.approx(0.3) and found["weighted"]["f1"] == pytest.approx((3 * 0.5 + 0.4) / 5) and found["macro"]["support"] == 5


def test_trend_lines_and_profile(spark):
    table = spark.createDataFrame([(1, 3.0, 1.0, 5.0), (2, 5.0, 2.0, 5.0), (3, 9.0, 4.0, 5.0), (4, None, 9.0, None)], "id int, y double, x double, same double")
    lines = {r["x"]: tuple(r)[1:] for r in stats.trend_lines(table, "y", ["x", "same"]).collect()}
    assert lines["x"] == (3, pytest.approx(2), pytest.approx(1), pytest.approx(1)) and lines["same"] == (3, None, None, None)
    profile = {r["column_name"]: tuple(r)[1:] for r in stats.profile(table, ["y", "x"], ["id"]).collect()}
    assert profile["y"] == (4, 1, pytest.approx(17 / 3), pytest.approx(np.std([3, 5, 9], ddof=1)), 3.0, 9.0, 5.0) and profile["x"][-1] == 3.0
