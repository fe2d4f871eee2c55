"""Model fitting and evaluation for the sleep-score study.

Least-squares diagnostics (coefficient tests, leverage, VIF, forward selection
by AIC) come from one distributed cross-product aggregate whose size is fixed
by the number of predictors; the small linear algebra on it runs on the driver
and leverages are then computed as a column expression over all rows.  Fits
used for prediction are MLlib estimators; evaluation tables are grouped
aggregates of the prediction rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.operators.stats import centered_gram
from ringlake.session import checkpoint_dir


def student_t(spark: SparkSession, dof: float):
    """Student t distribution of the JVM's commons-math (shipped with Spark)."""
    return spark.sparkContext._jvm.org.apache.commons.math3.distribution.TDistribution(float(dof))


def ols(df: DataFrame, label: str, cols: Sequence[str]) -> dict:
    """Ordinary least squares with intercept from the centered cross-products.

    Returns n, coefficients (cols order, then intercept), the inverse of the
    design's cross-product matrix with intercept, and the residual sum of
    squares; ``singular`` is set when the design has no unique solution.
    """
    names = list(cols) + [label]
    n, means, gram = centered_gram(df, names)
    k = len(cols)
    sxx, sxy, syy = gram[:k, :k], gram[:k, k], gram[k, k]
    out = {"n": n, "means": means, "singular": False}
    if n <= k or np.linalg.matrix_rank(sxx) < k:
        out["singular"] = True
        return out
    beta = np.linalg.solve(sxx, sxy)
    intercept = means[k] - float(means[:k] @ beta)
    rss = float(syy - sxy @ beta)
    inv_c = np.linalg.inv(sxx)
    # Inverse of the uncentered design [x, 1] from the centered block.
    mx = means[:k]
    inv = np.zeros((k + 1, k + 1))
    inv[:k, :k] = inv_c
    inv[:k, k] = -inv_c @ mx
    inv[k, :k] = -mx @ inv_c
    inv[k, k] = 1.0 / n + mx @ inv_c @ mx
    out.update(coef=np.append(beta, intercept), inv=inv, rss=max(rss, 0.0))
    return out


def coefficient_table(spark: SparkSession, fit: dict, cols: Sequence[str], alpha: float = 0.05
                      ) -> DataFrame:
    """One row per term (predictors in order, then the intercept) with t tests."""
    k = len(cols)
    terms = list(cols) + ["intercept"]
    rows = []
    if fit["singular"] or fit["n"] - (k + 1) <= 0:
        rows = [(t, i + 1, None, None, None, None, None) for i, t in enumerate(terms)]
    else:
        dof = fit["n"] - (k + 1)
        s2 = fit["rss"] / dof
        dist = student_t(spark, dof)
        for i, t in enumerate(terms):
            coef = float(fit["coef"][i])
            se = math.sqrt(max(s2 * fit["inv"][i, i], 0.0))
            tv = coef / se if se > 0 else None
            pv = 2.0 * (1.0 - dist.cumulativeProbability(abs(tv))) if tv is not None else None
            rows.append((t, i + 1, coef, se, tv, pv, pv is not None and pv < alpha))
    schema = ("term string, position int, coefficient double, std_error double, t_value double, "
              "p_value double, significant boolean")
    return spark.createDataFrame(rows, schema)


def prediction_intervals(frame: DataFrame, fit: dict, k: int, level: float = 0.95) -> DataFrame:
    """Fitted value, leverage and prediction interval of every row of ``frame``
    (subject_id, day, label, features array)."""
    spark = frame.sparkSession
    dof = fit["n"] - (k + 1)
    # with as many terms as rows the fit is exact and tells nothing about new rows: no interval
    reach = (student_t(spark, dof).inverseCumulativeProbability(0.5 + level / 2.0) * math.sqrt(fit["rss"] / dof)
             if dof > 0 else None)
    coef, inv = fit["coef"], fit["inv"]
    x = [F.col("features")[i] for i in range(k)] + [F.lit(1.0)]
    fitted = sum((x[i] * float(coef[i]) for i in range(k + 1)), F.lit(0.0))
    lev = sum((x[i] * x[j] * float(inv[i, j] * (1 if i == j else 2))
               for i in range(k + 1) for j in range(i, k + 1)), F.lit(0.0))
    half = F.lit(reach).cast("double") * F.sqrt(F.lit(1.0) + F.col("leverage"))
    return (frame.select("subject_id", "day", "label", fitted.alias("fitted"), lev.alias("leverage"))
            .withColumn("lower", F.col("fitted") - half)
            .withColumn("upper", F.col("fitted") + half))


def _rss_subset(gram: np.ndarray, subset: list[int], y: int) -> float | None:
    if not subset:
        return float(gram[y, y])
    sxx = gram[np.ix_(subset, subset)]
    sxy = gram[subset, y]
    if np.linalg.matrix_rank(sxx) < len(subset):
        return None
    return float(gram[y, y] - sxy @ np.linalg.solve(sxx, sxy))


def forward_selection(df: DataFrame, label: str, cols: Sequence[str]) -> list[tuple[int, str, float]]:
    """Forward selection by AIC = n ln(RSS/n) + 2k, ties to the earlier predictor."""
    n, _, gram = centered_gram(df, list(cols) + [label])
    y = len(cols)

    def aic(subset):
        rss = _rss_subset(gram, subset, y)
        if rss is None or rss <= 0:
            return None
        return n * math.log(rss / n) + 2 * (len(subset) + 1)

    chosen: list[int] = []
    best = aic(chosen)
    steps = []
    while best is not None and len(chosen) < len(cols):
        trial = None
        for j in range(len(cols)):
            if j in chosen:
                continue
            a = aic(chosen + [j])
            if a is not None and (trial is None or a < trial[1]):
                trial = (j, a)
        if trial is None or trial[1] >= best:
            break
        chosen.append(trial[0])
        best = trial[1]
        steps.append((len(chosen), cols[trial[0]], best))
    return steps


def backtest_models(sums: dict[str, dict[tuple[int, int], Row]], medians: dict[tuple[str, int], float], k: int) -> list[tuple]:
    """Least squares of the last of ``k + 1`` columns on the others, for every month from all months before it.

    ``sums`` has each month's ``stats.pair_sums``, ``medians`` those of the rows before a month by
    column, which stand in for missing values.  Returns (month, rows, mean of the target, fill, coefficients),
    the last null if more than one fit is best.  Columns without any spread get the coefficient 0.
    """
    names = ["n", "sx", "sxy"]
    total = {name: np.zeros((k + 1, k + 1)) for name in names}
    least, greatest = np.full(k + 1, np.inf), np.full(k + 1, -np.inf)
    models = []
    for month in sorted(sums):
        rows = total["n"][k, k]
        if rows:
            fill = np.array([medians.get((month, i), 0.0) for i in range(k)] + [0.0])
            # what a column's values add up to over the rows that lack the other one, and over all when filled
            n, s = total["n"], total["sx"]
            alone = np.diag(s)[:, None] - s
            neither = rows - np.diag(n)[:, None] - np.diag(n)[None, :] + n
            products = total["sxy"] + alone * fill[None, :] + alone.T * fill[:, None] + neither * np.outer(fill, fill)
            means = (np.diag(s) + fill * (rows - np.diag(n))) / rows
            spread = products - rows * np.outer(means, means)
            used = np.flatnonzero(least[:k] < greatest[:k])
            scale = np.sqrt(np.maximum(np.diag(spread), 0.0))
            shape = spread[np.ix_(used, used)] / np.outer(scale[used], scale[used])
            coefficients = None
            if rows > len(used) and np.linalg.matrix_rank(shape, tol=1e-9) == len(used):
                found = np.zeros(k)
                found[used] = np.linalg.solve(shape, spread[used, k] / scale[used]) / scale[used]
                coefficients = [*found.tolist(), float(means[k] - means[:k] @ found)]
            models.append((month, int(rows), float(means[k]), fill[:k].tolist(), coefficients))
        for (x, y), row in sums[month].items():
            for name in names:
                total[name][x, y] += row[name]
            if x != y:
                total["n"][y, x] += row["n"]
                total["sx"][y, x] += row["sy"]
                total["sxy"][y, x] += row["sxy"]
            else:
                least[x], greatest[x] = min(least[x], row["lox"]), max(greatest[x], row["hix"])
    return models


def vif_table(df: DataFrame, cols: Sequence[str]) -> list[tuple[str, float | None, float | None]]:
    """R² of each predictor on all others (with intercept) and VIF = 1 / (1 - R²); null for constant ones."""
    _, _, gram = centered_gram(df, list(cols))
    # rounding may leave a constant column some variance
    varies = df.agg(*[(F.min(c) < F.max(c)).alias(c) for c in cols]).first()
    constant = [i for i, c in enumerate(cols) if not varies[c]]
    gram[constant, :] = gram[:, constant] = 0.0
    out = []
    for j, name in enumerate(cols):
        others = [i for i in range(len(cols)) if i != j]
        sjj = gram[j, j]
        if sjj <= 0:
            out.append((name, None, None))
            continue
        # constant or collinear predictors add nothing to the others, so the smallest solution will do;
        # scaled to correlations, so that the rank does not depend on units
        scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
        corr = gram / np.outer(scale, scale)
        beta = np.linalg.lstsq(corr[np.ix_(others, others)], corr[others, j], rcond=1e-10)[0]
        r2 = min(float(corr[others, j] @ beta), 1.0)
        vif = None if r2 >= 1.0 - 1e-9 else 1.0 / (1.0 - max(r2, 0.0))
        out.append((name, float(r2), None if vif is None else float(vif)))
    return out


def f1_table(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class (label or prediction): tp, fp, fn, support, precision, recall, F1,
    then macro and weighted averages."""
    lab = pred.groupBy(F.col(label).alias("c")).agg(F.count("*").alias("support"))
    prd = pred.groupBy(F.col(prediction).alias("c")).agg(F.count("*").alias("n_pred"))
    tp = pred.filter(F.col(label) == F.col(prediction)).groupBy(F.col(label).alias("c")) \
        .agg(F.count("*").alias("tp"))
    zero = F.lit(0).cast("bigint")
    per = (lab.join(prd, "c", "full").join(tp, "c", "left")
           .select(F.col("c").cast("string").alias("cls"),
                   F.coalesce("tp", zero).alias("tp"),
                   (F.coalesce("n_pred", zero) - F.coalesce("tp", zero)).alias("fp"),
                   (F.coalesce("support", zero) - F.coalesce("tp", zero)).alias("fn"),
                   F.coalesce("support", zero).alias("support")))

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    per = (per.withColumn("precision", ratio(F.col("tp"), F.col("tp") + F.col("fp")))
           .withColumn("recall", ratio(F.col("tp"), F.col("tp") + F.col("fn"))))
    per = per.withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall")))
    total = F.sum("support")
    none = F.lit(None).cast("bigint")
    macro = per.agg(F.lit("macro").alias("cls"), none.alias("tp"), none.alias("fp"), none.alias("fn"),
                    total.alias("support"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"))

    def weighted(c):
        return F.when(total > 0, F.sum(F.col(c) * F.col("support")) / total).otherwise(F.lit(0.0))

    weighted_row = per.agg(F.lit("weighted").alias("cls"), none.alias("tp"), none.alias("fp"),
                           none.alias("fn"), total.alias("support"),
                           weighted("precision").alias("precision"),
                           weighted("recall").alias("recall"), weighted("f1").alias("f1"))
    return per.unionByName(macro).unionByName(weighted_row)


def running_sums(df: DataFrame, order: Column, cols: list[str], partitions: int | None = None
                 ) -> DataFrame:
    """Add ``run_<c>``: the sum of ``c`` over all rows at or before each row in ``order``
    (a unique order).  Rows are range-partitioned on ``order`` and checkpointed; each
    partition's running sums are shifted by the totals of the partitions before it,
    whose table has one row per partition, so no task ever sees all rows."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    ranged = (df.repartitionByRange(n, order).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(within).alias(f"_run_{c}") for c in cols])
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0))
                                       .alias(f"_off_{c}") for c in cols])
    return (local.join(F.broadcast(offsets), "_part")
            .select(*df.columns, *[(F.col(f"_run_{c}") + F.col(f"_off_{c}")).alias(f"run_{c}")
                                   for c in cols]))


def roc_table(pred: DataFrame, score: str, positive: Column | None = None) -> DataFrame:
    """ROC points at every distinct score (and +infinity) with the trapezoid AUC.

    Predictions are first reduced to one row per distinct score; the running
    counts over falling thresholds are distributed (``running_sums``).  As the
    threshold falls fpr and tpr never decrease, so the curve ordered by (fpr, tpr)
    is the curve ordered by falling threshold, and each point's trapezoid back to
    the previous point follows from its own counts: no row needs its neighbour.
    """
    pos = positive if positive is not None else F.col("label") == 2
    per = pred.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count(F.when(pos, 1)).alias("p"), F.count(F.when(~pos, 1)).alias("q"))
    inf = per.sparkSession.createDataFrame([(float("inf"), 0, 0)], "threshold double, p bigint, q bigint")
    pts = per.unionByName(inf)
    totals = per.agg(F.sum("p").alias("P"), F.sum("q").alias("N")).first()
    big_p, big_n = int(totals["P"] or 0), int(totals["N"] or 0)
    cum = running_sums(pts, F.col("threshold").desc(), ["p", "q"])
    curve = cum.select(
        "threshold",
        (F.col("run_q") / F.lit(big_n) if big_n else F.lit(0.0)).alias("fpr"),
        (F.col("run_p") / F.lit(big_p) if big_p else F.lit(0.0)).alias("tpr"),
        (F.col("q") * (2 * F.col("run_p") - F.col("p")) / F.lit(2.0 * big_n * big_p)
         if big_n and big_p else F.lit(0.0)).alias("_area"))
    curve = curve.checkpoint(eager=True)
    auc = curve.agg(F.coalesce(F.sum("_area"), F.lit(0.0))).first()[0]
    return curve.select("threshold", "fpr", "tpr", F.lit(float(auc)).alias("auc"))


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction"
                       ) -> dict[str, float]:
    row = pred.agg(F.sqrt(F.avg((F.col(label) - F.col(prediction)) ** 2)).alias("rmse"),
                   F.avg(F.abs(F.col(label) - F.col(prediction))).alias("mae"),
                   F.sum((F.col(label) - F.col(prediction)) ** 2).alias("ssr"),
                   F.var_pop(label).alias("vp"), F.count("*").alias("n")).first()
    sst = (row["vp"] or 0.0) * row["n"]
    r2 = 1.0 - row["ssr"] / sst if sst else None
    return {"rmse": row["rmse"], "mae": row["mae"], "r2": r2}


def classification_metrics(pred: DataFrame) -> dict[str, float]:
    acc = pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    macro = f1_table(pred).filter(F.col("cls") == "macro").first()["f1"]
    return {"accuracy": acc, "macro_f1": macro}

