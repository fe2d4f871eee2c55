"""Preparing the day-level feature table for models: impute, scale, bin, split.

Statistics (medians, means, deviations, bin edges) are distributed aggregates
with one row per feature; they are joined back, never looped over on the
driver.  The stratified split ranks rows inside each class by a seeded hash of
the row key, so it is deterministic, independent of partitioning, and a row's
side never depends on rows of other classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.operators.keys import with_ids
from ringlake.operators.stats import exact_percentiles, long_form

KEY = ["subject_id", "day"]


def impute(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = KEY,
           medians_from: DataFrame | None = None) -> DataFrame:
    """Long rows (keys..., feature, value, imputed): nulls filled with the feature's
    median over ``medians_from`` (default: ``df``).  Rows are never dropped; a
    feature without any value stays null."""
    long = long_form(df, cols, keys, "feature", "value")
    source = long if medians_from is None else long_form(medians_from, cols, keys, "feature", "value")
    med = exact_percentiles(source, "feature", "value", [0.5]).select(
        "feature", F.col("percentile").alias("_median"))
    return (long.join(med, "feature", "left")
            .select(*keys, "feature", F.coalesce("value", "_median").alias("value"),
                    (F.col("value").isNull() & F.col("_median").isNotNull()).alias("imputed")))


def scale_long(long: DataFrame, keys: Sequence[str] = KEY, stats_from: DataFrame | None = None
               ) -> DataFrame:
    """Standardize long (keys, feature, value) rows: (value - mean) / sample stddev.

    A constant feature scales to 0.0; a null value stays null.
    """
    source = long if stats_from is None else stats_from
    stats = source.groupBy("feature").agg(F.avg("value").alias("_mean"),
                                          F.stddev_samp("value").alias("_sd"))
    scaled = F.when(F.col("value").isNull(), F.lit(None).cast("double")) \
        .when(F.coalesce(F.col("_sd"), F.lit(0.0)) == 0, F.lit(0.0)) \
        .otherwise((F.col("value") - F.col("_mean")) / F.col("_sd"))
    return long.join(stats, "feature", "left").select(*keys, "feature", scaled.alias("scaled"))


def wide(long: DataFrame, cols: Sequence[str], value: str, keys: Sequence[str] = KEY) -> DataFrame:
    """Long (keys, feature, value) rows back to one column per feature."""
    return (long.groupBy(*keys).pivot("feature", list(cols))
            .agg(F.first(value)).select(*keys, *cols))


def bin_custom(df: DataFrame, col: str = "score", edges: Sequence[float] = (0, 70, 85, 100)
               ) -> DataFrame:
    """Bin at fixed edges: left-closed bins, the last closed on both sides; values
    outside the edges are left out."""
    e = list(edges)
    expr = None
    for i in range(len(e) - 1):
        upper_ok = (F.col(col) <= e[i + 1]) if i == len(e) - 2 else (F.col(col) < e[i + 1])
        cond = (F.col(col) >= e[i]) & upper_ok
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return df.withColumn("bin", expr).filter(F.col("bin").isNotNull())


def bin_equal_width(df: DataFrame, col: str = "score", n: int = 4) -> DataFrame:
    """Bin into n equal-width ranges between the observed min and max.

    The two bounds are one fixed-size aggregate, used as literals.
    """
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return df.withColumn("bin", F.lit(None).cast("int"))
    if hi == lo:
        return df.withColumn("bin", F.lit(0))
    raw = F.floor(F.lit(n) * (F.col(col) - F.lit(lo)) / F.lit(float(hi - lo)))
    b = F.when(F.col(col) == F.lit(hi), F.lit(n - 1)).otherwise(F.least(F.lit(n - 1), raw))
    return df.withColumn("bin", b.cast("int"))


def bin_quantile(df: DataFrame, col: str = "score", n: int = 4,
                 keys: Sequence[str] = KEY) -> DataFrame:
    """Bin by the k/n percentiles (k = 1..n-1, linear interpolation): the bin is the
    number of distinct edges at or below the value, so equal values share a bin."""
    long = df.select(*keys, F.lit("q").alias("_g"), F.col(col).cast("double").alias("_v"))
    found = exact_percentiles(long, "_g", "_v", [k / n for k in range(1, n)]).collect()
    edges = sorted({float(r["percentile"]) for r in found})
    value = F.col(col).cast("double")
    b = sum((F.when(value >= F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    return df.withColumn("bin", b.cast("int"))


def drop_rare(df: DataFrame, label: Sequence[str], min_count: int = 2) -> DataFrame:
    """Keep rows whose class has at least ``min_count`` rows, with ``class_size``."""
    sizes = df.groupBy(*label).agg(F.count("*").alias("class_size"))
    return df.join(sizes, list(label)).filter(F.col("class_size") >= min_count)


def stratified_split(df: DataFrame, label: Sequence[str], test_ratio: float = 0.2,
                     seed: int = 87654321, keys: Sequence[str] = KEY) -> DataFrame:
    """Add ``is_test``: each class of n rows sends exactly round(n * ratio) rows,
    clamped to [1, n - 1], to the test set, chosen by a seeded hash of the key.

    A class may hold a large share of all rows, so rows are not ranked by a window
    over the class (one task per class).  They get their position in the global
    order (class, hash, key) from a range-partitioned sort instead; a row's rank
    in its class is its position minus the class's first position.
    """
    label = list(label)
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]).alias("_h")
    ranked = with_ids(df.withColumn("_h", h), [*label, "_h", *keys], id_col="_pos")
    classes = ranked.groupBy(*[F.col(c).alias(f"_c_{c}") for c in label]).agg(
        F.min("_pos").alias("_first"), F.count("*").alias("_n"))
    same = [ranked[c].eqNullSafe(classes[f"_c_{c}"]) for c in label]
    cond = same[0]
    for extra in same[1:]:
        cond = cond & extra
    want = F.least(F.greatest(F.round(F.col("_n") * test_ratio), F.lit(1)), F.col("_n") - 1)
    return (ranked.join(classes, cond)
            .withColumn("is_test", (F.col("_pos") - F.col("_first") + 1) <= want)
            .select(*df.columns, "is_test"))


def oversample(df: DataFrame, label: str, seed: int = 87654321, keys: Sequence[str] = KEY) -> DataFrame:
    """Repeat rows until every class has as many as the largest: each row equally often, and once
    more the first rows of the class in the order of a seeded hash of the key."""
    ranked = with_ids(df.withColumn("_h", F.xxhash64(F.lit(seed), *keys)), [label, "_h", *keys], id_col="_pos")
    classes = ranked.groupBy(label).agg(F.min("_pos").alias("_first"), F.count("*").alias("_n")).checkpoint()
    largest = classes.agg(F.max("_n")).first()[0] or 0
    extra = (F.col("_pos") - F.col("_first") < largest % F.col("_n")).cast("int")
    times = F.floor(F.lit(largest) / F.col("_n")).cast("int") + extra
    return ranked.join(classes, label).withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select(*df.columns)
