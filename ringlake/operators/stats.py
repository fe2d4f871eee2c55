"""Exploratory statistics over wide day-level tables.

Exact percentiles come from counts per distinct value, which add up before they
are shuffled; only the distinct values are sorted, over many tasks.  Sums over
pairs of columns come from one small matrix per partition, and these add up
too.  Only fixed-size results (one value per column or column pair) reach the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlake.operators.keys import with_running_sum


def long_form(df: DataFrame, cols: Sequence[str], ids: Sequence[str],
              name: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` (cast to double) to (ids..., name, value) rows."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(ids), list(cols), name, value)


def value_counts(long: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """How often each group holds each non-null value, as ``n``."""
    return long.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count("*").alias("n"))


def percentiles_of_counts(counts: DataFrame, groups: Sequence[str], value: str, ps: Sequence[float]) -> DataFrame:
    """Per group and p: the p-th percentile of values that occur ``n`` times each, interpolating
    linearly between the two closest ranks (position p * (n - 1)).

    Returns (groups..., p, percentile); groups without values give no row.
    """
    placed = with_running_sum(counts.select(*groups, value, "n"), [*groups, value], "n", "_before")
    bounds = placed.groupBy(*groups).agg(F.min("_before").alias("_first"), F.sum("n").alias("_n"))
    pos = F.col("p") * (F.col("_n") - 1)
    ranks = (bounds.select(*groups, "_first", "_n", F.explode(F.array(*[F.lit(float(p)) for p in ps])).alias("p"))
             .select(*groups, "p", (pos - F.floor(pos)).alias("_frac"), (F.col("_first") + F.floor(pos)).alias("_lo"),
                     (F.col("_first") + F.ceil(pos)).alias("_hi")))

    def holds(rank: str) -> Column:
        return (F.col("_before") <= F.col(rank)) & (F.col(rank) < F.col("_before") + F.col("n"))

    found = placed.join(ranks, list(groups)).filter(holds("_lo") | holds("_hi")).groupBy(*groups, "p", "_frac").agg(
        F.min(value).alias("_vlo"), F.max(value).alias("_vhi"))
    return found.select(*groups, "p", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("percentile"))


def exact_percentiles(long: DataFrame, group: str, value: str, ps: Sequence[float]) -> DataFrame:
    """Per group and p: the p-th percentile of the non-null values (see ``percentiles_of_counts``)."""
    return percentiles_of_counts(value_counts(long, [group], value), [group], value, ps)


def profile(df: DataFrame, cols: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """Per column: rows, nulls, mean, sample standard deviation, min, max, median."""
    long = long_form(df, cols, ids)
    moments = long.groupBy("column_name").agg(
        F.count("*").alias("n_rows"), (F.count("*") - F.count("value")).alias("n_null"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    med = exact_percentiles(long, "column_name", "value", [0.5]).select(
        "column_name", F.col("percentile").alias("median"))
    return moments.join(med, "column_name", "left").select(
        "column_name", "n_rows", "n_null", "mean",
        F.when(F.col("n_rows") - F.col("n_null") >= 2, F.col("stddev")).alias("stddev"),
        "min", "max", "median")


_PAIR_SUMS = ["n", "sx", "sy", "sxx", "syy", "sxy"]
_PAIR = "x int, y int, n double, sx double, sy double, sxx double, syy double, sxy double, lox double, hix double, loy double, hiy double"


def _pair_matrices(values: np.ndarray) -> np.ndarray:
    """Over the rows where both columns of a pair have a value: their number, then the first one's sum,
    squares, products with the second, least and greatest value."""
    known = ~np.isnan(values)
    x, p = np.where(known, values, 0.0), known.astype(float)
    both = [known & known[:, [j]] for j in range(values.shape[1])]
    least = np.stack([np.where(b, values, np.inf).min(axis=0) for b in both], axis=1)
    greatest = np.stack([np.where(b, values, -np.inf).max(axis=0) for b in both], axis=1)
    return np.stack([p.T @ p, x.T @ p, (x * x).T @ p, x.T @ x, least, greatest])


def pair_sums(df: DataFrame, cols: Sequence[str], by: str | None = None) -> DataFrame:
    """Sums over every pair of columns ``x``, ``y`` (positions in ``cols``, x at or before y), for each value of
    ``by`` if given.  They hold what means, correlations and least squares need, and they add up, so
    new rows never ask for a pass over old ones.

    Each task adds its rows to one matrix per value of ``by``, which takes few values.
    """
    k = len(cols)
    rows, columns = np.triu_indices(k)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[object, np.ndarray] = {}
        for batch in batches:
            for key, part in batch.groupby("by", dropna=False):
                new = _pair_matrices(part[[f"c{i}" for i in range(k)]].to_numpy(float))
                if key in found:
                    old = found[key]
                    new = np.concatenate([old[:4] + new[:4], np.minimum(old[4:5], new[4:5]), np.maximum(old[5:], new[5:])])
                found[key] = new
        for key, (n, s, ss, sxy, least, greatest) in found.items():
            at, back = (rows, columns), (columns, rows)
            yield pd.DataFrame({"by": key, "x": rows, "y": columns, "n": n[at], "sx": s[at], "sy": s[back], "sxx": ss[at], "syy": ss[back],
                                "sxy": sxy[at], "lox": least[at], "hix": greatest[at], "loy": least[back], "hiy": greatest[back]})

    keyed = df.select((F.col(by).cast("string") if by else F.lit("")).alias("by"), *[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    found = keyed.mapInPandas(sums, f"by string, {_PAIR}").groupBy("by", "x", "y").agg(
        *[F.sum(c).alias(c) for c in _PAIR_SUMS], *[F.min(c).alias(c) for c in ("lox", "loy")], *[F.max(c).alias(c) for c in ("hix", "hiy")])
    return found if by else found.drop("by")


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every unordered pair (x < y by name) over rows where both are set.

    ``r`` is null when fewer than two rows or a constant column leave no
    variance, and is clamped to [-1, 1] against rounding.
    """
    names = sorted(cols)
    means = df.agg(*[F.avg(c).alias(c) for c in names]).first()  # taken off, to keep the sums well conditioned
    centred = df.select(*[(F.col(c).cast("double") - F.lit(float(means[c] or 0.0))).alias(c) for c in names])
    pairs = F.array(*[F.lit(c) for c in names])

    def spread(product: str, a: str, b: str) -> Column:
        return F.col(product) - F.col(a) * F.col(b) / F.col("n")

    r = spread("sxy", "sx", "sy") / F.sqrt(spread("sxx", "sx", "sx") * spread("syy", "sy", "sy"))
    varied = (F.col("lox") < F.col("hix")) & (F.col("loy") < F.col("hiy"))
    every = df.sparkSession.createDataFrame([(i, j) for j in range(len(names)) for i in range(j)], "x int, y int")
    return every.join(pair_sums(centred, names), ["x", "y"], "left").select(
        pairs[F.col("x")].alias("x"), pairs[F.col("y")].alias("y"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"))


def trend_lines(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Least-squares line of ``y`` on each ``x``: n, slope, intercept, r2."""
    aggs = []
    for i, x in enumerate(xs):
        yc, xc = F.col(y).cast("double"), F.col(x).cast("double")
        aggs += [F.regr_count(yc, xc).alias(f"n{i}"), F.regr_sxx(yc, xc).alias(f"sxx{i}"),
                 F.regr_syy(yc, xc).alias(f"syy{i}"), F.regr_sxy(yc, xc).alias(f"sxy{i}"),
                 F.regr_avgx(yc, xc).alias(f"ax{i}"), F.regr_avgy(yc, xc).alias(f"ay{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, x in enumerate(xs):
        ok = (F.col(f"n{i}") >= 2) & (F.col(f"sxx{i}") > 0)
        slope = F.col(f"sxy{i}") / F.col(f"sxx{i}")
        r2 = F.when(F.col(f"syy{i}") > 0,
                    F.col(f"sxy{i}") * F.col(f"sxy{i}") / (F.col(f"sxx{i}") * F.col(f"syy{i}"))) \
            .otherwise(F.lit(1.0))
        rows.append(F.struct(F.lit(x).alias("x"), F.col(f"n{i}").cast("bigint").alias("n"),
                             F.when(ok, slope).alias("slope"),
                             F.when(ok, F.col(f"ay{i}") - slope * F.col(f"ax{i}")).alias("intercept"),
                             F.when(ok, r2).alias("r2")))
    return wide.select(F.inline(F.array(*rows)))


def centered_gram(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, column means and the centered cross-product matrix of ``cols``.

    Two distributed passes (means, then centered products) keep the sums well
    conditioned; the result is len(cols) x len(cols), whatever the row count.
    """
    num = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    first = num.agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = int(first["n"])
    means = np.array([first[c] if first[c] is not None else 0.0 for c in cols])
    k = len(cols)
    centered = [(F.col(c) - F.lit(float(means[i]))) for i, c in enumerate(cols)]
    sums = [F.sum(centered[i] * centered[j]).alias(f"s{i}_{j}") for i in range(k) for j in range(i, k)]
    row = num.agg(*sums).first()
    gram = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"s{i}_{j}"]
            gram[i, j] = gram[j, i] = 0.0 if v is None else float(v)
    return n, means, gram
