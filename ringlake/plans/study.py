"""The sleep-score study: exploration, preparation, models and evaluation.

A ``Study`` builds, once per job, the feature table (checkpointed), the
imputed model input, the score bins and the seeded stratified split.  Models
are fitted on train rows only, with medians and scaling statistics also taken
from train rows; MLlib does the fitting, and every table is a DataFrame.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.operators import models as md
from ringlake.operators import prepare as pp
from ringlake.operators import stats as st
from ringlake.plans.context import Landing
from ringlake.plans.features import feature_frame
from ringlake.session import warehouse_dir
from ringlake.sources.tables import write_and_read, write_version

# Predictors of the study's models, in order; contributors, total sleep and
# time in bed are left out because they restate the score or other predictors.
PREDICTORS = [
    "deep_sleep_duration", "light_sleep_duration", "rem_sleep_duration", "awake_time",
    "average_breath", "average_hrv", "latency", "bedtime_start_delta", "had_nap",
    "temperature_deviation", "active_calories", "low_activity_time", "medium_activity_time",
    "high_activity_time", "sedentary_time", "spo2_average",
]

# Numeric columns of the feature table (the target first).
NUMERIC = [
    "score", "deep_sleep_duration", "light_sleep_duration", "rem_sleep_duration",
    "total_sleep_duration", "awake_time", "time_in_bed", "average_breath", "average_hrv",
    "latency", "bedtime_start_delta", "had_nap", "temperature_deviation", "active_calories",
    "low_activity_time", "medium_activity_time", "high_activity_time", "sedentary_time",
    "spo2_average",
]

STAGES = ["deep_sleep_duration", "light_sleep_duration", "rem_sleep_duration",
          "total_sleep_duration", "awake_time"]

CUSTOM_EDGES = (0, 70, 85, 100)
SEED = 87654321
TEST_RATIO = 0.2
KEY = ["subject_id", "day"]
CLASS = ["subject_id", "bin"]


def _numeric(df: DataFrame) -> DataFrame:
    return df.withColumn("had_nap", F.col("had_nap").cast("double"))


class Study:
    def __init__(self, spark: SparkSession, folder: str, seed: int = SEED,
                 test_ratio: float = TEST_RATIO):
        self.spark = spark
        self.land = Landing(spark, folder, materialize=True)
        self.seed = seed
        self.test_ratio = test_ratio

    def binned(self, bins: DataFrame) -> Study:
        """The same study with other score bins."""
        other = Study(self.spark, self.land.folder, self.seed, self.test_ratio)
        other.land, other.features, other.custom_bins = self.land, self.features, bins
        return other

    @cached_property
    def features(self) -> DataFrame:
        return self.land.keep(feature_frame(self.land))

    @cached_property
    def scored(self) -> DataFrame:
        return _numeric(self.features).filter(F.col("score").isNotNull())

    @cached_property
    def imputed_long(self) -> DataFrame:
        return self.land.keep(pp.impute(_numeric(self.features), PREDICTORS))

    @cached_property
    def regression_frame(self) -> DataFrame:
        values = pp.wide(self.imputed_long, PREDICTORS, "value")
        return (self.scored.select(*KEY, F.col("score").cast("double").alias("label"))
                .join(values, KEY)
                .select(*KEY, "label", F.array(*[F.col(c) for c in PREDICTORS]).alias("features")))

    def regression_columns(self) -> DataFrame:
        frame = self.regression_frame
        return frame.select(*KEY, "label",
                            *[F.col("features")[i].alias(c) for i, c in enumerate(PREDICTORS)])

    @cached_property
    def custom_bins(self) -> DataFrame:
        return pp.bin_custom(self.scored.select(*KEY, "score"), "score", CUSTOM_EDGES)

    @cached_property
    def kept_classes(self) -> DataFrame:
        return pp.drop_rare(self.custom_bins, CLASS, 2).select(*KEY, "score", "bin", "class_size")

    @cached_property
    def split(self) -> DataFrame:
        return self.land.keep(pp.stratified_split(self.kept_classes, CLASS, self.test_ratio,
                                                  self.seed).select(*KEY, "bin", "is_test"))

    @cached_property
    def model_rows(self) -> DataFrame:
        """Split rows with predictors imputed and standardized by train statistics."""
        rows = self.scored.join(self.split, KEY)
        train = rows.filter(~F.col("is_test"))
        long = pp.impute(rows, PREDICTORS, medians_from=train)
        train_long = long.join(self.split.filter(~F.col("is_test")).select(*KEY), KEY)
        scaled = pp.scale_long(long, stats_from=train_long)
        vec = pp.wide(scaled, PREDICTORS, "scaled")
        out = (rows.select(*KEY, F.col("score").cast("double").alias("label"), "bin", "is_test")
               .join(vec, KEY)
               .withColumn("v", array_to_vector(F.array(*[F.coalesce(F.col(c), F.lit(0.0))
                                                          for c in PREDICTORS]))))
        return self.land.keep(out.drop(*PREDICTORS))

    def train(self) -> DataFrame:
        return self.model_rows.filter(~F.col("is_test"))

    def test(self) -> DataFrame:
        return self.model_rows.filter(F.col("is_test"))

    def fit_linear(self):
        return LinearRegression(featuresCol="v", labelCol="label", regParam=0.0,
                                solver="normal", standardization=False).fit(self.train())

    def fit_logistic(self, train: DataFrame | None = None):
        train = (train or self.train()).withColumn("cls", F.col("bin").cast("double"))
        return LogisticRegression(featuresCol="v", labelCol="cls", family="multinomial",
                                  maxIter=200, regParam=1e-4).fit(train)

    def regression_predictions(self, model=None) -> DataFrame:
        model = model or self.fit_linear()
        return model.transform(self.test()).select(*KEY, "label", "prediction")

    def classification_predictions(self, model=None) -> DataFrame:
        model = model or self.fit_logistic()
        probs = vector_to_array("probability")
        out = model.transform(self.test()).select(*KEY, F.col("bin").alias("label"),
                                                  F.col("prediction").cast("int").alias("prediction"),
                                                  probs.alias("_p"))
        return out.select(*KEY, "label", "prediction",
                          F.array_max("_p").alias("probability"),
                          F.when(F.size("_p") > 2, F.col("_p")[2]).otherwise(F.lit(0.0))
                          .alias("p_bin2"))

    def comparison(self) -> DataFrame:
        train, test = self.train(), self.test()
        n_train, n_test = train.count(), test.count()
        rows = []
        mean = train.agg(F.avg("label")).first()[0]
        base = test.select("label", F.lit(float(mean)).alias("prediction"))
        for name, pred in (("mean_baseline", base),
                           ("linear", self.fit_linear().transform(test)),
                           ("random_forest", RandomForestRegressor(
                               featuresCol="v", labelCol="label", numTrees=50, seed=self.seed)
                            .fit(train).transform(test))):
            for metric, value in md.regression_metrics(pred).items():
                rows.append(("regression", name, metric, value))
        counts = train.groupBy("bin").count().orderBy(F.desc("count"), "bin").first()
        majority = int(counts["bin"])
        ctest = test.select(F.col("bin").alias("label"), "v")
        cls_preds = {
            "majority_baseline": ctest.withColumn("prediction", F.lit(majority)),
            "logistic": self.classification_predictions(),
            "random_forest": RandomForestClassifier(
                featuresCol="v", labelCol="cls", numTrees=50, seed=self.seed)
            .fit(train.withColumn("cls", F.col("bin").cast("double")))
            .transform(test).select(F.col("bin").alias("label"),
                                    F.col("prediction").cast("int").alias("prediction")),
        }
        for name, pred in cls_preds.items():
            for metric, value in md.classification_metrics(pred).items():
                rows.append(("classification", name, metric, value))
        data = [(t, m, k, None if v is None else float(v), n_train, n_test) for t, m, k, v in rows]
        return self.spark.createDataFrame(
            data, "task string, model string, metric string, value double, n_train bigint, "
                  "n_test bigint")


# ---- exploration -------------------------------------------------------------------------------

def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, nulls, mean, sample deviation, min, max and exact median of every
    numeric column of the feature table."""
    s = Study(spark, folder)
    return st.profile(_numeric(s.features), NUMERIC, KEY)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of numeric feature-table columns."""
    return st.correlations(_numeric(Study(spark, folder).features), NUMERIC)


def score_trend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of the sleep score on each sleep-stage duration."""
    return st.trend_lines(Study(spark, folder).features, "score", STAGES)


def bin_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Sleep score binned at the fixed cut points 0, 70, 85 and 100."""
    return Study(spark, folder).custom_bins.select(*KEY, "score", "bin")


def bin_equal_width(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Sleep score binned into n equal-width ranges between its min and max."""
    scored = Study(spark, folder).scored.select(*KEY, "score")
    return pp.bin_equal_width(scored, "score", n).select(*KEY, "score", "bin")


def bin_quantile(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Sleep score binned at its k/n percentiles; equal scores share a bin."""
    scored = Study(spark, folder).scored.select(*KEY, "score")
    return pp.bin_quantile(scored, "score", n).select(*KEY, "score", "bin")


def bin_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Days per bin and share of the total for each binning method."""
    s = Study(spark, folder)
    scored = s.scored.select(*KEY, "score")
    parts = [("equal_width", pp.bin_equal_width(scored, "score", 4)),
             ("quantile", pp.bin_quantile(scored, "score", 4)),
             ("custom", s.custom_bins)]
    out = None
    for method, df in parts:
        counts = df.groupBy("bin").agg(F.count("*").alias("n_days")).select(
            F.lit(method).alias("method"), "bin", "n_days")
        out = counts if out is None else out.unionByName(counts)
    total = out.groupBy("method").agg(F.sum("n_days").alias("_t"))
    return out.join(total, "method").select("method", "bin", "n_days",
                                            (F.col("n_days") / F.col("_t")).alias("share"))


# ---- preparation ---------------------------------------------------------------------------------

def impute_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Predictor values per day, nulls filled with the feature's median over all days."""
    s = Study(spark, folder)
    return s.imputed_long.select(*KEY, "feature", "value", "imputed")


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed predictors standardized to zero mean and unit sample deviation."""
    return pp.scale_long(Study(spark, folder).imputed_long)


def regression_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Model input: score label and the imputed predictor array per sleep day."""
    return Study(spark, folder).regression_frame


def drop_rare_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose (subject, custom bin) class has at least two members."""
    return Study(spark, folder).kept_classes


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded train/test assignment keeping each class's proportion; written."""
    split = Study(spark, folder).split
    return write_and_read(split, warehouse_dir(spark), "study_split")


def multicollinearity_vif(spark: SparkSession, folder: str) -> DataFrame:
    """Variance inflation factor of each predictor over all days."""
    rows = md.vif_table(Study(spark, folder).regression_columns(), PREDICTORS)
    return spark.createDataFrame(rows, "feature string, r2 double, vif double")


def coefficient_tests(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    """t test of every least-squares coefficient of the score on the predictors."""
    fit = md.ols(Study(spark, folder).regression_columns(), "label", PREDICTORS)
    return md.coefficient_table(spark, fit, PREDICTORS, alpha)


def prediction_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """95% prediction interval of every day's score from the least-squares fit."""
    s = Study(spark, folder)
    fit = md.ols(s.regression_columns(), "label", PREDICTORS)
    if fit["singular"]:
        return s.regression_frame.select(*KEY, "label", *[F.lit(None).cast("double").alias(c)
                                                          for c in ("fitted", "leverage", "lower",
                                                                    "upper")])
    return md.prediction_intervals(s.regression_frame, fit, len(PREDICTORS))


def stepwise_feature_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Forward selection of predictors by AIC over all days."""
    steps = md.forward_selection(Study(spark, folder).regression_columns(), "label", PREDICTORS)
    return spark.createDataFrame(steps, "step int, feature string, aic double")


def correlated_feature_removal(spark: SparkSession, folder: str, threshold: float = 0.9
                               ) -> DataFrame:
    """Predictors to drop because |r| with an earlier kept predictor exceeds the threshold."""
    corr = st.correlations(_numeric(Study(spark, folder).features), PREDICTORS).collect()
    r = {(row["x"], row["y"]): row["r"] for row in corr}
    kept: list[str] = []
    rows = []
    for f in PREDICTORS:
        partner = None
        for k in kept:
            v = r.get((min(f, k), max(f, k)))
            if v is not None and abs(v) > threshold:
                partner = k
                break
        if partner is None:
            kept.append(f)
        rows.append((f, partner is None, partner))
    return spark.createDataFrame(rows, "feature string, keep boolean, partner string")


def nap_next_day_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Napping against the sleep score of the same day (lag 0) and the next (lag 1)."""
    from ringlake.operators.sessions import nap_features
    land = Landing(spark, folder)
    naps = nap_features(land.sleep_sessions).select("subject_id", "day", "had_nap")
    sleep = land.daily_sleep.filter(F.col("score").isNotNull()).select("subject_id", "day", "score")
    out = None
    for lag in (0, 1):
        shifted = sleep.select("subject_id", F.date_sub("day", lag).alias("day"), "score")
        pairs = naps.join(shifted, ["subject_id", "day"]).withColumn(
            "x", F.col("had_nap").cast("double"))
        agg = pairs.agg(
            F.lit(lag).alias("lag"), F.count("*").alias("n"),
            F.count(F.when(F.col("had_nap"), 1)).alias("n_nap"),
            F.avg(F.when(F.col("had_nap"), F.col("score"))).alias("mean_score_nap"),
            F.avg(F.when(~F.col("had_nap"), F.col("score"))).alias("mean_score_no_nap"),
            F.regr_sxx("score", "x").alias("_sxx"), F.regr_syy("score", "x").alias("_syy"),
            F.regr_sxy("score", "x").alias("_sxy"))
        r = F.when((F.col("_sxx") > 0) & (F.col("_syy") > 0),
                   F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
        part = agg.select("lag", "n", "n_nap", "mean_score_nap", "mean_score_no_nap", r.alias("r"))
        out = part if out is None else out.unionByName(part)
    return out


# ---- models --------------------------------------------------------------------------------------

def _models_dir(spark: SparkSession) -> str:
    return f"{warehouse_dir(spark).rstrip('/')}/models"


def score_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Linear regression of the score fitted on train days; test-day predictions."""
    s = Study(spark, folder)
    model = s.fit_linear()
    model.write().overwrite().save(f"{_models_dir(spark)}/linear")
    return write_and_read(s.regression_predictions(model), warehouse_dir(spark),
                          "predictions_regression")


def score_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial logistic classifier of the score bin fitted on train days;
    test-day predictions with class probabilities."""
    s = Study(spark, folder)
    model = s.fit_logistic()
    model.write().overwrite().save(f"{_models_dir(spark)}/logistic")
    return write_and_read(s.classification_predictions(model), warehouse_dir(spark),
                          "predictions_classification")


def f1_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 per class with macro and weighted averages."""
    return md.f1_table(Study(spark, folder).classification_predictions())


def roc_curve(spark: SparkSession, folder: str, positive: int = 2) -> DataFrame:
    """ROC points and AUC of the classifier for one class against the rest."""
    pred = Study(spark, folder).classification_predictions()
    return md.roc_table(pred, "p_bin2", F.col("label") == positive).select(
        "threshold", "fpr", "tpr", "auc")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Baselines, linear/logistic models and random forests on one split, same metrics."""
    out = Study(spark, folder).comparison()
    return write_and_read(out, warehouse_dir(spark), "model_comparison")


def sleep_score_study(spark: SparkSession, folder: str) -> DataFrame:
    """The study end to end: feature table, split, models, predictions and metrics,
    each written; returns the model comparison."""
    s = Study(spark, folder)
    root = warehouse_dir(spark)
    write_version(s.features, root, "daily_features")
    write_version(s.split, root, "study_split")
    linear, logistic = s.fit_linear(), s.fit_logistic()
    linear.write().overwrite().save(f"{_models_dir(spark)}/linear")
    logistic.write().overwrite().save(f"{_models_dir(spark)}/logistic")
    write_version(s.regression_predictions(linear), root, "predictions_regression")
    cls = s.classification_predictions(logistic)
    write_version(cls, root, "predictions_classification")
    write_version(md.f1_table(cls), root, "f1_report")
    return write_and_read(s.comparison(), root, "model_comparison")


def score_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the score regression on each month when it is fitted on all months before it.

    Every month adds its sums and its counts per value to those of the earlier months, so no row is
    read again for a later fit.  The months' predictions are written."""
    s = Study(spark, folder)
    columns = [*PREDICTORS, "score"]
    rows = s.scored.withColumn("test_month", F.trunc("day", "month")).select(*KEY, "test_month", *columns).checkpoint()
    sums: dict[str, dict] = {}
    for r in st.pair_sums(rows, columns, by="test_month").collect():
        sums.setdefault(r["by"], {})[r["x"], r["y"]] = r
    months = F.array(*[F.lit(m) for m in sorted(sums)])
    counts = st.value_counts(st.long_form(rows, PREDICTORS, ["test_month"], "feature"), ["test_month", "feature"], "value")
    known = counts.select(F.explode(F.filter(months, lambda m: m > F.col("test_month").cast("string"))).alias("month"), "feature", "value", "n")
    known = known.groupBy("month", "feature", "value").agg(F.sum("n").alias("n"))
    medians = {(r["month"], PREDICTORS.index(r["feature"])): r["percentile"]
               for r in st.percentiles_of_counts(known, ["month", "feature"], "value", [0.5]).collect()}
    models = spark.createDataFrame(md.backtest_models(sums, medians, len(PREDICTORS)),
                                   "test_month string, n_train long, mean double, fill array<double>, coefficients array<double>")
    terms = [F.coalesce(F.col(c).cast("double"), F.col("fill")[i]) * F.col("coefficients")[i] for i, c in enumerate(PREDICTORS)]
    predicted = rows.join(F.broadcast(models.withColumn("test_month", F.col("test_month").cast("date"))), "test_month").select(
        *KEY, "test_month", "n_train", F.col("score").cast("double").alias("label"), "mean",
        sum(terms, F.col("coefficients")[len(PREDICTORS)]).alias("prediction"))
    error = F.col("prediction") - F.col("label")
    return write_and_read(predicted, warehouse_dir(spark), "predictions_backtest").groupBy("test_month", "n_train").agg(
        F.count("*").alias("n_test"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias"),
        F.sqrt(F.avg((F.col("mean") - F.col("label")) ** 2)).alias("baseline_rmse")).select(
        "test_month", "n_train", "n_test", "rmse", "bias", "baseline_rmse")


def binning_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """How well the score's bin is predicted under each binning method; the predictions are written."""
    s = Study(spark, folder)
    scored = s.scored.select(*KEY, "score")
    bins = {"equal_width": pp.bin_equal_width(scored), "quantile": pp.bin_quantile(scored), "custom": s.custom_bins}
    rows, predictions = [], []
    for method, binned in bins.items():
        study = s.binned(binned)
        sizes = {r["bin"]: r["count"] for r in study.train().groupBy("bin").count().collect()}
        majority = min(sizes, key=lambda b: (-sizes[b], b))
        found = study.classification_predictions().select(F.lit(method).alias("method"), *KEY, "label", "prediction").checkpoint()
        share = found.agg(F.count("*"), F.avg((F.col("label") == majority).cast("double"))).first()
        metrics = md.classification_metrics(found)
        rows.append((method, len(sizes), sum(sizes.values()), *share, metrics["accuracy"], metrics["macro_f1"]))
        predictions.append(found)
    write_version(reduce(DataFrame.unionByName, predictions), warehouse_dir(spark), "predictions_by_binning")
    return spark.createDataFrame(rows, "method string, n_classes int, n_train long, n_test long, majority_accuracy double, "
                                       "accuracy double, macro_f1 double")


def oversampling_effect(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's scores per bin, trained on the rows as they are and with rare bins' rows repeated;
    the predictions of both are written."""
    s = Study(spark, folder)
    train = s.train()
    reports, predictions = [], []
    for training, rows in (("none", train), ("oversampled", pp.oversample(train, "bin", s.seed).checkpoint())):
        found = s.classification_predictions(s.fit_logistic(rows)).select(F.lit(training).alias("training"), *KEY, "label", "prediction").checkpoint()
        sizes = rows.groupBy(F.col("bin").cast("string").alias("cls")).agg(F.count("*").alias("n_train"))
        report = md.f1_table(found).select("cls", "support", "precision", "recall", "f1").where("cls NOT IN ('macro', 'weighted')")
        zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_train", "support")] + [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("precision", "recall", "f1")]
        reports.append(sizes.join(report, "cls", "full").select(F.lit(training).alias("training"), "cls", *zero))
        predictions.append(found)
    write_version(reduce(DataFrame.unionByName, predictions), warehouse_dir(spark), "predictions_by_training")
    return reduce(DataFrame.unionByName, reports)
