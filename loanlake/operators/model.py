"""Default model: will a loan be 30 or more days past due at its sixth month on book?

Training pairs each label (one per loan, from the merged silver table) with
the borrower's features as of the label's month: the latest feature-store row
of that customer dated on or before it (a point-in-time join, so no feature
from the future leaks in).  The model is a Spark ML pipeline: median
imputation, scaling and logistic regression, trained and scored on the cluster.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake import schemas
from loanlake.operators.scorecard import with_counts_below
from loanlake.session import cut_lineage

FEATURES_IMPUTED = [f"{c}__imp" for c in schemas.FEATURES]


def training_set(labels: DataFrame, dated_features: DataFrame) -> DataFrame:
    """Labels with the borrower's latest features dated on or before the label's month.

    One row per label row that has such a feature row: ``loan_id``,
    ``snapshot_date``, ``Customer_ID``, ``label``, ``feature_snapshot_date`` and
    the 25 features.  Ties at the feature date go to the row that sorts first
    over the features, NULL first.  The feature row is picked once per borrower
    and label month, however many loans the borrower has, and then joined to the
    labels, where adaptive execution splits a borrower with very many.
    """
    feats = dated_features.where(F.col("snapshot_date").isNotNull()).select(
        "Customer_ID", F.col("snapshot_date").alias("feature_snapshot_date"), *schemas.FEATURES
    )
    key = ["Customer_ID", "snapshot_date"]
    pairs = labels.select(*key).distinct().join(feats, "Customer_ID") \
        .where(F.col("feature_snapshot_date") <= F.col("snapshot_date"))
    w = Window.partitionBy(*key).orderBy(
        F.col("feature_snapshot_date").desc(), *[F.col(c).asc_nulls_first() for c in schemas.FEATURES])
    picked = pairs.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1)
    return labels.select("loan_id", *key, "label").join(picked, key).select(
        "loan_id", "snapshot_date", "Customer_ID", "label", "feature_snapshot_date", *schemas.FEATURES
    )


def median_imputer() -> Imputer:
    """Fills missing features with the median of the rows learnt from."""
    return Imputer(inputCols=schemas.FEATURES, outputCols=FEATURES_IMPUTED, strategy="median")


def default_pipeline(reg_param: float = 0.01, max_iter: int = 30) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES_IMPUTED, outputCol="_raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[median_imputer(), assembler, scaler, lr])


def _clean_values(df: DataFrame) -> DataFrame:
    """Features and label as doubles; NaN and infinities (extreme ratios) become missing."""
    def clean(c: str):
        v = F.col(c).cast("double")
        return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")), F.lit(None).cast("double")) \
            .otherwise(v).alias(c)
    return df.select(*[clean(c) if c in schemas.FEATURES else
                       (F.col(c).cast("double").alias(c) if c == "label" else F.col(c)) for c in df.columns])


def train(training: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> tuple[PipelineModel, DataFrame]:
    """Fit the pipeline on most borrowers and report its quality on the others.

    All loans of a borrower are on the same side of the split.

    Returns the model and a frame of ``(name, value)`` rows: row counts, base
    rate, areas under the ROC and precision-recall curves on the held-out part,
    the intercept and one coefficient per feature (on standardised inputs).
    """
    # Materialised once: every pipeline stage and the evaluation read it again.
    data = cut_lineage(_clean_values(training))
    held_out = F.pmod(F.xxhash64("Customer_ID", F.lit(seed)), F.lit(1000)) < int(1000 * test_fraction)
    train_df, test_df = data.where(~held_out), data.where(held_out)
    model = default_pipeline().fit(train_df)
    scored = model.transform(test_df)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    aupr = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderPR").evaluate(scored)
    counts = data.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).collect()[0]  # one row
    lr = model.stages[-1]
    rows = [("training_rows", float(counts["n"] or 0)), ("base_rate", float(counts["rate"] or 0.0)),
            ("test_auc_roc", float(auc)), ("test_auc_pr", float(aupr)),
            ("intercept", float(lr.intercept))]
    rows += [(f"coef_{c}", float(v)) for c, v in zip(schemas.FEATURES, lr.coefficients.toArray())]
    report = training.sparkSession.createDataFrame(rows, "name string, value double")
    return model, report


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of the bad outcome for every row of ``features``."""
    prepared = _clean_values(features.select("Customer_ID", "snapshot_date", *schemas.FEATURES))
    scored = model.transform(prepared)
    return scored.select("Customer_ID", "snapshot_date",
                         vector_to_array("probability")[1].alias("default_probability"))


# Number of probability bins used to compute the area under the ROC curve.
AUC_BINS = 1000


def out_of_time_scores(training: DataFrame, cutoff) -> DataFrame:
    """Fit on labels dated before ``cutoff`` and score the labels dated on or after it.

    Returns ``loan_id``, ``snapshot_date``, ``label`` and ``probability``.
    """
    data = cut_lineage(_clean_values(training))
    model = default_pipeline().fit(data.where(F.col("snapshot_date") < F.lit(cutoff)))
    scored = model.transform(data.where(F.col("snapshot_date") >= F.lit(cutoff)))
    return scored.select("loan_id", "snapshot_date", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("probability"))


def backtest_report(scores: DataFrame, bins: int = AUC_BINS) -> DataFrame:
    """Per month: labels, bad labels, observed and mean predicted bad rate, and ROC AUC.

    The AUC is computed from a histogram of scores in ``bins`` equal bins per
    month (ties within a bin count one half), so each month reduces to at most
    ``bins`` rows before any window runs.
    """
    b = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    hist = scores.groupBy("snapshot_date", b.alias("bin")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    below = Window.partitionBy("snapshot_date").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    pairs = hist.withColumn("_wins", F.col("pos") * F.coalesce(F.sum("neg").over(below), F.lit(0))
                            + F.lit(0.5) * F.col("pos") * F.col("neg"))
    auc = pairs.groupBy("snapshot_date").agg(
        F.sum("_wins").alias("_wins"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    rates = scores.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("labels"), F.sum("label").cast("long").alias("bad"),
        F.avg("label").alias("observed_bad_rate"), F.avg("probability").alias("mean_predicted"))
    return rates.join(auc, "snapshot_date").select(
        "snapshot_date", "labels", "bad", "observed_bad_rate", "mean_predicted",
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p") * F.col("_n"))).alias("auc_roc"),
    )


# ---------------------------------------------------------------- choosing a model

FOLDS = 5
# Candidates that learn at the same time; each keeps a copy of its input meanwhile.
LEARNING_AT_ONCE = 2


def forest_pipeline(depth: int, trees: int = 20) -> Pipeline:
    """Random forest on median-imputed features; it is not misled by extreme values."""
    assembler = VectorAssembler(inputCols=FEATURES_IMPUTED, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", maxDepth=depth, numTrees=trees, seed=7)
    return Pipeline(stages=[median_imputer(), assembler, forest])


def candidates() -> dict[str, Pipeline]:
    """Kinds of model, each in two settings."""
    return {"logistic_0.001": default_pipeline(0.001), "logistic_0.1": default_pipeline(0.1),
            "forest_4": forest_pipeline(4), "forest_8": forest_pipeline(8)}


def roc_auc(scores: DataFrame, probability: str = "probability", by: str | None = None) -> DataFrame:
    """(feature, auc): exact area under the ROC curve of (label, probability), per value of ``by``.

    NULL where all labels are the same.
    """
    named = scores.select((F.col(by) if by else F.lit("all")).alias("feature"), F.col(probability).alias("value"), "label")
    counts = with_counts_below(named.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("bad")))
    rank = F.col("below") + (F.col("n") + 1) / 2
    sums = counts.groupBy("feature").agg(F.sum(F.col("bad") * rank).alias("ranks"), F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    return sums.select("feature", F.try_divide(F.col("ranks") - F.col("bad") * (F.col("bad") + 1) / 2,
                                               F.col("bad") * (F.col("n") - F.col("bad"))).alias("auc"))


def _fold_scores(data: DataFrame, own: int, models: dict[str, Pipeline], keys: list) -> DataFrame:
    """Every candidate's probabilities for one fold, learnt from the others.

    Missing values are filled once for all candidates, and the filled rows are kept
    while these learn, since each reads them many times.
    """
    medians = median_imputer().fit(data.where(F.col("fold") != own))
    filled = medians.transform(data).persist()
    learn, held = filled.where(F.col("fold") != own), filled.where(F.col("fold") == own)

    def scores(name: str) -> DataFrame:
        rest = [stage for stage in models[name].getStages() if not isinstance(stage, Imputer)]
        return Pipeline(stages=rest).fit(learn).transform(held).select(
            *keys, F.lit(name).alias("candidate"), vector_to_array("probability")[1].alias("probability"))

    with ThreadPool(LEARNING_AT_ONCE) as pool:
        parts = pool.map(inheritable_thread_target(data.sparkSession)(scores), models)
    found = cut_lineage(reduce(DataFrame.unionByName, parts))
    filled.unpersist()
    return found


def compare_models(training: DataFrame, models: dict[str, Pipeline] | None = None) -> tuple[str, PipelineModel | None, DataFrame, DataFrame]:
    """(name, model, scores, report): the candidate that ranks unseen borrowers best.

    Every borrower is in one of ``FOLDS`` folds, and each fold is scored by models of
    the others.  ``scores`` are the winner's out-of-fold probabilities, ``report`` has
    every candidate's area under the ROC curve, and ``model`` is the winner trained on
    all labels.  Every candidate starts from ``median_imputer``.  Where the others have
    labels of one kind only, their share of bad ones is the probability.
    """
    models = models or candidates()
    fold = (F.pmod(F.xxhash64("Customer_ID", F.lit("fold")), F.lit(FOLDS)) + 1).cast("int")
    data = cut_lineage(_clean_values(training).withColumn("fold", fold))
    keys = ["loan_id", "Customer_ID", "snapshot_date", F.col("label").cast("int").alias("label"), "fold"]
    counts = {row.fold: (row.n, row.bad) for row in data.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("bad")).collect()}
    folds = []
    for own in counts:
        n, bad = (sum(c[i] for f, c in counts.items() if f != own) for i in (0, 1))
        if 0 < bad < n:
            folds.append(_fold_scores(data, own, models, keys))
        else:
            names = F.explode(F.array(*map(F.lit, models))).alias("candidate")
            folds.append(data.where(F.col("fold") == own).select(*keys, names, F.lit(bad / n if n else 0.5).alias("probability")))
    if not folds:
        empty = data.select(*keys, F.lit("").alias("candidate"), F.lit(0.0).alias("probability"))
        return next(iter(models)), None, empty.drop("candidate"), roc_auc(empty, by="candidate").withColumnRenamed("feature", "candidate")
    every = reduce(DataFrame.unionByName, folds)
    # One row per candidate.
    report = cut_lineage(roc_auc(every, by="candidate").withColumnRenamed("feature", "candidate"))
    best = report.orderBy(F.col("auc").desc_nulls_last(), "candidate").first().candidate
    n, bad = (sum(c[i] for c in counts.values()) for i in (0, 1))
    return best, models[best].fit(data) if 0 < bad < n else None, every.where(F.col("candidate") == best).drop("candidate"), report


# ---------------------------------------------------------------- explaining scores

def contributions(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Each feature's part in the log-odds of default of every row.

    Parts are taken against the average training row, so they add up to how far a row's
    log-odds lie above the average.  Adds ``parts``, an array of (part, feature, value).
    """
    imputer, _, scaler, regression = model.stages
    medians = imputer.surrogateDF.first()
    numbers = zip(schemas.FEATURES, scaler.mean.toArray(), scaler.std.toArray(), regression.coefficients.toArray())
    known = _clean_values(features.select("Customer_ID", "snapshot_date", *schemas.FEATURES))
    parts = [F.struct(((F.coalesce(c, F.lit(float(medians[c]))) - float(mean)) * float(weight / spread if spread else 0.0)).alias("part"),
                      F.lit(c).alias("feature"), F.col(c).alias("value")) for c, mean, spread, weight in numbers]
    return known.withColumn("parts", F.array(*parts))


def reason_codes(model: PipelineModel, features: DataFrame, most: int = 4) -> DataFrame:
    """The ``most`` features that raise each row's default probability most, the strongest first.

    ``part`` is what the feature adds to the log-odds; ``above_average`` is what all
    features add together.  Rows that no feature raises have no reasons.
    """
    every = contributions(model, features)
    odds = F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["part"])
    raising = F.slice(F.sort_array(F.filter("parts", lambda p: p["part"] > 0), asc=False), 1, most)
    probability = 1 / (1 + F.exp(-(odds + float(model.stages[-1].intercept))))
    return every.select("Customer_ID", "snapshot_date", probability.alias("default_probability"), odds.alias("above_average"),
                        F.posexplode(raising).alias("reason", "p")).select(
        "Customer_ID", "snapshot_date", "default_probability", "above_average", (F.col("reason") + 1).alias("reason"), "p.feature", "p.value", "p.part")


# ---------------------------------------------------------------- calibration

def calibrated_scores(training: DataFrame, learn_until, calibrate_until, pipeline: Pipeline | None = None) -> DataFrame:
    """Scores of a model of the labels before ``learn_until``, and the probabilities they stand for.

    Probabilities are the never-falling function of the score that fits the labels up to
    ``calibrate_until`` best; later labels change nothing.  Scores between two known ones
    get a probability between theirs.  NULL without labels to calibrate on.
    """
    data = cut_lineage(_clean_values(training))
    early, rest = data.where(F.col("snapshot_date") < F.lit(learn_until)), data.where(F.col("snapshot_date") >= F.lit(learn_until))
    keys = ["loan_id", "Customer_ID", "snapshot_date", F.col("label").cast("int").alias("label"),
            F.when(F.col("snapshot_date") < F.lit(calibrate_until), "calibration").otherwise("later").alias("period")]
    if early.select("label").distinct().count() == 2:
        scored = (pipeline or forest_pipeline(6, trees=50)).fit(early).transform(rest).select(*keys, vector_to_array("probability")[1].alias("score"))
    else:
        scored = rest.select(*keys, F.lit(0.5).alias("score"))
    scored = cut_lineage(scored)
    # Equal scores are one point with a weight.
    points = scored.where("period = 'calibration'").groupBy("score").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    if points.isEmpty():
        return scored.withColumn("probability", F.lit(None).cast("double"))
    fitted = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight", predictionCol="probability").fit(points)
    return fitted.transform(scored)


def probability_bands(scores: DataFrame, bands: int = 10) -> DataFrame:
    """Mean probability and observed default rate of later labels, per band of probability."""
    band = F.least(F.floor(F.col("probability") * bands), F.lit(bands - 1)).cast("int")
    return scores.where("period = 'later' and probability is not null").groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("labels"), F.avg("probability").alias("mean_probability"), F.avg("label").alias("default_rate"))
