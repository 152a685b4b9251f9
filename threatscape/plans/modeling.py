"""Model matrix, stratified split, MLlib pipelines, evaluation and scoring.

The feature pipeline is built from built-in MLlib stages only; a saved model
reloads and scores identically:

* ``StringIndexer`` (alphabetical vocabulary of the training rows, unseen
  values kept as one extra index) and ``OneHotEncoder`` (that extra slot
  dropped, so an unseen value encodes as all zeros);
* a ``SQLTransformer`` holding the training means and population standard
  deviations, which z-scores the ten numeric features;
* ``VectorAssembler``: categorical block, then numeric block;
* a class-weighted ``LogisticRegression``, or the forest of ``operators.forest``,
  which reads the slots and z-scores without building the long vectors.

Only fitted statistics (vocabularies, means, label counts) reach the driver.
Fitted models and held-out predictions are written to the data folder's
workspace and reused by the reporting and scoring jobs of the same session.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatscape.operators import metrics
from threatscape.operators.forest import Trees, grow_forest, read_trees, write_trees
from threatscape.operators.grouping import UNKNOWN
from threatscape.operators.sampling import split_quotas, stratified_split
from threatscape.plans.catalog import Workspace, forget, is_current, mark_current, publish_lock, workspace
from threatscape.plans.dashboard import served_rows, taxonomy_options
from threatscape.plans.dataset import published_dataset, publish_dataset
from threatscape.sources.csv_export import write_csv
from threatscape.sources.tables import read_table

CATEGORICAL = ("class_final", "order_final", "family_final")
NUMERIC = (
    "log_range_area", "log_range_length", "log_num_spatial_records",
    "has_marine", "has_terrestrial", "has_freshwater", "yrcompiled",
    "log_gbif_occurrence_count", "log_gbif_country_count", "log_gbif_geo_spread",
)
FEATURES = CATEGORICAL + NUMERIC
LABEL = "threatened"
KEY = "assessment_id"
SEED = 42
TEST_FRACTION = 0.2

# Model settings: L2 logistic regression with C = 1, and a forest of 100 trees.
LOGISTIC_C = 1.0
LOGISTIC_MAX_ITER = 1000
FOREST = dict(trees=100, depth=10, least=3, seed=SEED)
ROWS_PER_TASK = 50_000

MODEL_NAMES = ("Majority Baseline", "Logistic Regression", "Random Forest")
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")


# ------------------------------------------------------------------ features

def model_matrix(df: DataFrame, strict: bool = False) -> DataFrame:
    """Key, three categorical and ten numeric features (filled) and the label.

    Missing taxonomy becomes 'Unknown'; a missing or NaN number becomes 0.  An
    absent feature column is 0 unless ``strict`` is set, when it is an error.
    """
    missing = [c for c in FEATURES + (LABEL,) if c not in df.columns]
    if strict and missing:
        raise ValueError(f"missing model columns: {missing}")
    cols = [F.col(KEY)]
    for c in CATEGORICAL:
        cols.append(F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(c) if c in df.columns
                    else F.lit(UNKNOWN).alias(c))
    for c in NUMERIC:
        x = F.col(c).cast("double") if c in df.columns else F.lit(0.0)
        cols.append(F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x).alias(c))
    cols.append(F.col(LABEL).cast("int").alias(LABEL))
    return df.select(*cols)


def scaling_statistics(rows: DataFrame) -> DataFrame:
    """Mean and population standard deviation (1 when 0) of each numeric feature."""
    aggs = []
    for c in NUMERIC:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    wide = rows.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"), F.col(f"{c}__m").alias("mean"),
                 F.when((F.col(f"{c}__s") == 0) | F.col(f"{c}__s").isNull(), F.lit(1.0))
                 .otherwise(F.col(f"{c}__s")).alias("scale"))
        for i, c in enumerate(NUMERIC)])
    return wide.select(F.inline(entries))


def balanced_weights(rows: DataFrame) -> DataFrame:
    """Per label present: its row count and the weight N / (k * n)."""
    counts = rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy()
    return counts.select(LABEL, "n", (F.sum("n").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("n")))
                         .alias("weight"))


def with_weights(rows: DataFrame) -> DataFrame:
    """Adds the balanced training weight of each row's label."""
    w = {r[LABEL]: r["weight"] for r in balanced_weights(rows).collect()}
    expr = F.lit(0.0)
    for label, weight in w.items():
        expr = F.when(F.col(LABEL) == label, F.lit(float(weight))).otherwise(expr)
    return rows.withColumn("weight", expr)


def feature_stages(train: DataFrame) -> list:
    """Unfitted encoder stages plus a scaler frozen with ``train``'s statistics."""
    stats = {r["feature"]: (r["mean"], r["scale"]) for r in scaling_statistics(train).collect()}
    indexed = [f"{c}__idx" for c in CATEGORICAL]
    onehot = [f"{c}__vec" for c in CATEGORICAL]
    zcols = [f"{c}__z" for c in NUMERIC]
    zexpr = ", ".join(f"(`{c}` - ({stats[c][0]!r})) / ({stats[c][1]!r}) AS `{z}`" for c, z in zip(NUMERIC, zcols))
    return [
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, stringOrderType="alphabetAsc",
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, dropLast=True),
        SQLTransformer(statement=f"SELECT *, {zexpr} FROM __THIS__"),
        VectorAssembler(inputCols=onehot + zcols, outputCol="features"),
    ]


def fit_logistic(train: DataFrame) -> PipelineModel:
    weighted = in_small_parts(with_weights(train), ROWS_PER_TASK)
    total = weighted.agg(F.sum("weight")).first()[0]
    clf = LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol="weight",
                             maxIter=LOGISTIC_MAX_ITER, regParam=1.0 / (LOGISTIC_C * total),
                             elasticNetParam=0.0, standardization=False, fitIntercept=True,
                             family="binomial", tol=1e-9)
    return Pipeline(stages=feature_stages(train) + [clf]).fit(weighted)


def in_small_parts(rows: DataFrame, most: int) -> DataFrame:
    """The rows in so many partitions that each has about ``most`` at most, always in the same order."""
    parts = -(-rows.count() // most)
    return rows if parts <= rows.rdd.getNumPartitions() else rows.repartition(parts, KEY).sortWithinPartitions(KEY)


FOREST_INPUTS = [f"{c}__idx" for c in CATEGORICAL] + [f"{c}__z" for c in NUMERIC]


@dataclass(frozen=True)
class ForestModel:
    """Fitted feature stages and the trees that read their columns."""

    features: PipelineModel
    trees: Trees

    def transform(self, rows: DataFrame) -> DataFrame:
        trees = self.trees

        @F.pandas_udf("double")
        def share(inputs: pd.DataFrame) -> pd.Series:
            return pd.Series(trees.probability(inputs))

        p = share(F.struct(*FOREST_INPUTS))
        return self.features.transform(rows).withColumn("_share", p).withColumn(
            "probability", array_to_vector(F.array(1 - F.col("_share"), "_share"))).drop("_share")

    def save(self, path: str) -> None:
        """Writes the model in place of an earlier one."""
        self.features.write().overwrite().save(f"{path}/features")
        write_trees(SparkSession.active(), self.trees, f"{path}/trees")

    @staticmethod
    def load(path: str) -> ForestModel:
        return ForestModel(PipelineModel.load(f"{path}/features"), read_trees(SparkSession.active(), f"{path}/trees"))


def fit_forest(train: DataFrame) -> ForestModel:
    features = Pipeline(stages=feature_stages(train)).fit(train)
    weights = {r[LABEL]: r["weight"] for r in balanced_weights(train).collect()}
    rows = in_small_parts(features.transform(train), ROWS_PER_TASK).select(
        F.xxhash64(KEY).alias("key"), F.col(LABEL).alias("label"), *FOREST_INPUTS).cache()
    slots = [len(labels) for labels in features.stages[0].labelsArray]
    trees = grow_forest(rows, slots, FOREST_INPUTS[len(slots):], (weights.get(0, 0.0), weights.get(1, 0.0)), **FOREST)
    rows.unpersist()
    return ForestModel(features, trees)


def score(model: PipelineModel | ForestModel, rows: DataFrame, inclusive: bool) -> DataFrame:
    """Adds ``probability`` of label 1 and ``prediction`` (>= 0.5 when inclusive, else > 0.5)."""
    scored = model.transform(rows)
    p = vector_to_array(F.col("probability")).getItem(1)
    out = scored.withColumn("_p", p)
    decision = (F.col("_p") >= 0.5) if inclusive else (F.col("_p") > 0.5)
    keep = [c for c in rows.columns]
    return out.select(*keep, F.col("_p").alias("probability"), F.when(decision, 1).otherwise(0).alias("prediction"))


# ------------------------------------------------------------------ the split

def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_matrix(published_dataset(spark, data_dir))


def split_rows(rows: DataFrame) -> DataFrame:
    return stratified_split(rows, KEY, LABEL, TEST_FRACTION, SEED)


def publish_split(spark: SparkSession, data_dir: str) -> Workspace:
    ws = publish_dataset(spark, data_dir)
    with publish_lock:
        if not is_current(spark, ws, "split"):
            split_rows(model_rows(spark, data_dir)).write.mode("overwrite").parquet(ws.path("model_split"))
            mark_current(spark, ws, "split")
    return ws


def split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(publish_split(spark, data_dir).path("model_split"))


# --------------------------------------------------------------- publishing

def publish_forest(spark: SparkSession, data_dir: str) -> Workspace:
    """Fit the forest on the training split and save it with its feature list."""
    ws = publish_split(spark, data_dir)
    with publish_lock:
        if not is_current(spark, ws, "forest"):
            # Only the feature columns, the label and the row key are read.
            dataset = spark.read.parquet(ws.dataset).select(KEY, *FEATURES, LABEL)
            rows = model_matrix(dataset, strict=True)
            split = split_rows(rows)
            train = split.where(~F.col("is_test")).drop("is_test").cache()
            model = fit_forest(train)
            model.save(ws.forest_model)
            spark.createDataFrame([(list(FEATURES),)], "features array<string>").write.mode("overwrite").json(
                ws.forest_model + "_features")
            train.unpersist()
            mark_current(spark, ws, "forest")
    return ws


def load_forest(spark: SparkSession, data_dir: str) -> tuple[ForestModel, list[str]]:
    ws = publish_forest(spark, data_dir)
    features = spark.read.json(ws.forest_model + "_features").first()["features"]
    return ForestModel.load(ws.forest_model), list(features)


def _write_predictions(spark: SparkSession, ws: Workspace, name: str, model: ForestModel | None = None) -> str:
    """Score the published split's test rows and write them; fits the logistic model
    when no model is given.  Takes no lock, so it can run in a worker thread."""
    path = ws.path(f"predictions/{name}")
    split = spark.read.parquet(ws.path("model_split"))
    test = split.where(F.col("is_test")).drop("is_test")
    if model is None:
        train = split.where(~F.col("is_test")).drop("is_test").cache()
        # A model just fitted holds its session through the training summary, which
        # some sessions can't send to tasks; the saved model has no such link.
        fit_logistic(train).write().overwrite().save(ws.path(f"models/{name}"))
        model = PipelineModel.load(ws.path(f"models/{name}"))
        train.unpersist()
    scored = score(model, test, inclusive=False).select(KEY, LABEL, "probability", "prediction")
    scored.write.mode("overwrite").parquet(path)
    return path


def _publish_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ws = publish_split(spark, data_dir)
    with publish_lock:
        if not is_current(spark, ws, f"pred_{name}"):
            model = load_forest(spark, data_dir)[0] if name == "random_forest" else None
            _write_predictions(spark, ws, name, model)
            mark_current(spark, ws, f"pred_{name}")
    return spark.read.parquet(ws.path(f"predictions/{name}"))


def _evaluated(pred: DataFrame, model_name: str) -> DataFrame:
    renamed = pred.select(F.col(LABEL).alias("actual"), "prediction", F.col("probability").alias("score"))
    m = metrics.binary_metrics(renamed).first()
    auc = metrics.roc_auc(renamed).first()["roc_auc"]
    row = (model_name, m["accuracy"], m["precision"], m["recall"], m["f1"], auc)
    return pred.sparkSession.createDataFrame(
        [row], "model string, accuracy double, precision double, recall double, f1 double, roc_auc double")


def majority_baseline(split: DataFrame) -> DataFrame:
    counts = {r[LABEL]: r["n"] for r in split.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = split_quotas(counts, TEST_FRACTION)
    train = {c: q[0] for c, q in quotas.items()}
    test = {c: q[1] for c, q in quotas.items()}
    majority = 1 if train.get(1, 0) > train.get(0, 0) else 0
    n_test = sum(test.values())
    tp = test.get(1, 0) if majority == 1 else 0
    fp = test.get(0, 0) if majority == 1 else 0
    fn = 0 if majority == 1 else test.get(1, 0)
    acc = test.get(majority, 0) / n_test if n_test else 0.0
    prec = tp / (tp + fp) if tp + fp else 0.0
    rec = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * tp / (2 * tp + fp + fn) if 2 * tp + fp + fn else 0.0
    return split.sparkSession.createDataFrame(
        [(MODEL_NAMES[0], majority, float(acc), float(prec), float(rec), float(f1), None)],
        "model string, majority_label int, accuracy double, precision double, recall double, f1 double, "
        "roc_auc double")


def publish_model_results(spark: SparkSession, data_dir: str) -> Workspace:
    """Fit the baseline and both models on one split; write and export the results table."""
    ws = publish_split(spark, data_dir)
    with publish_lock:
        if not is_current(spark, ws, "model_results"):
            split = split_table(spark, data_dir)
            base = majority_baseline(split).select("model", *METRICS)
            # The logistic fit is a chain of small jobs; it runs in a second
            # thread while the forest trains, so the two share the cores.
            worker = None
            if not is_current(spark, ws, "pred_logistic_regression"):
                pool = ThreadPoolExecutor(max_workers=1)
                worker = pool.submit(_write_predictions, spark, ws, "logistic_regression")
                pool.shutdown(wait=False)
            rf_pred = _publish_predictions(spark, data_dir, "random_forest")
            if worker is not None:
                worker.result()
                mark_current(spark, ws, "pred_logistic_regression")
            lr = _evaluated(spark.read.parquet(ws.path("predictions/logistic_regression")), MODEL_NAMES[1])
            rf = _evaluated(rf_pred, MODEL_NAMES[2])
            results = base.unionByName(lr).unionByName(rf)
            results.write.mode("overwrite").parquet(ws.model_results)
            write_csv(spark.read.parquet(ws.model_results), ws.path("export/model_results_csv"), replace=True)
            renamed = rf_pred.select(F.col(LABEL).alias("actual"), "prediction")
            metrics.classification_report(renamed).write.mode("overwrite").parquet(ws.path("forest_report"))
            metrics.confusion_matrix(renamed).write.mode("overwrite").parquet(ws.path("forest_confusion"))
            mark_current(spark, ws, "model_results")
    return ws


# ------------------------------------------------------------------------- jobs

def model_matrix_job(spark, data_dir):
    """Model features and label of every dataset row."""
    return model_rows(spark, data_dir)


def stratified_split_job(spark, data_dir):
    """Seeded 80/20 split of the model rows with exact per-label quotas."""
    return split_rows(model_rows(spark, data_dir)).select(KEY, LABEL, "is_test")


def one_hot_encode_job(spark, data_dir):
    """Slot of each scenario's class, order and family in the fitted vocabularies."""
    fit_rows = model_rows(spark, data_dir)
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}__idx" for c in CATEGORICAL],
                            stringOrderType="alphabetAsc", handleInvalid="keep").fit(fit_rows)
    widths = [len(labels) for labels in indexer.labelsArray]
    scen = read_table(spark, data_dir, "scenarios")
    idx = indexer.transform(scen.select("scenario_id", *CATEGORICAL))
    entries = F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 F.when(F.col(f"{c}__idx") < w, F.col(f"{c}__idx").cast("int")).alias("slot"),
                 F.lit(w).alias("width"))
        for c, w in zip(CATEGORICAL, widths)])
    return idx.select("scenario_id", F.inline(entries))


def scaling_statistics_job(spark, data_dir):
    """Mean and population standard deviation of each numeric feature."""
    return scaling_statistics(model_rows(spark, data_dir))


def balanced_weights_job(spark, data_dir):
    """Class weights that balance the two labels."""
    return balanced_weights(model_rows(spark, data_dir))


def majority_baseline_job(spark, data_dir):
    """Metrics of predicting the commonest training label."""
    return majority_baseline(model_rows(spark, data_dir))


def logistic_regression_job(spark, data_dir):
    """Held-out scores of the class-balanced L2 logistic regression."""
    return _publish_predictions(spark, data_dir, "logistic_regression")


def random_forest_job(spark, data_dir):
    """Held-out scores of the class-balanced random forest."""
    return _publish_predictions(spark, data_dir, "random_forest")


def compare_models_job(spark, data_dir):
    """Five held-out metrics for the baseline, logistic regression and forest."""
    return spark.read.parquet(publish_model_results(spark, data_dir).model_results)


def forest_classification_report_job(spark, data_dir):
    """Per-class report of the forest on the held-out rows."""
    return spark.read.parquet(publish_model_results(spark, data_dir).path("forest_report"))


def forest_confusion_matrix_job(spark, data_dir):
    """The forest's held-out confusion matrix, normalised by the true label."""
    return spark.read.parquet(publish_model_results(spark, data_dir).path("forest_confusion"))


def unpivot_metrics_job(spark, data_dir):
    """Model results as one row per model and metric; a missing AUC shows as 0."""
    results = spark.read.parquet(publish_model_results(spark, data_dir).model_results)
    filled = results.withColumn("roc_auc", F.coalesce("roc_auc", F.lit(0.0)))
    return filled.unpivot("model", list(METRICS), "metric", "score")


def retrain_and_publish_job(spark, data_dir):
    """Refit the forest on the training split of the published dataset and save it."""
    forget(spark, workspace(spark, data_dir), "forest")
    _, features = load_forest(spark, data_dir)
    split = split_table(spark, data_dir)
    return split.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.col("is_test")).alias("n_train"),
        F.count_if(~F.col("is_test") & (F.col(LABEL) == 1)).alias("n_train_threatened"),
    ).select("n_rows", "n_train", "n_train_threatened",
             F.array(*[F.lit(f) for f in features]).alias("features"))


def score_dataset_job(spark, data_dir):
    """Threat probability and decision of every served species from the saved forest."""
    model, _ = load_forest(spark, data_dir)
    rows = model_matrix(served_rows(spark, data_dir))
    return score(model, rows, inclusive=True).select(KEY, "probability", "prediction")


def scenario_features(scen: DataFrame) -> DataFrame:
    """What-if inputs as model features: occurrence inputs are raw and get ln(1 + x)."""
    return scen.select(
        "scenario_id", *[F.col(c).cast("string").alias(c) for c in CATEGORICAL],
        *[F.col(c).cast("double").alias(c) for c in ("log_range_area", "log_range_length",
                                                      "log_num_spatial_records")],
        *[F.col(c).cast("double").alias(c) for c in ("has_marine", "has_terrestrial", "has_freshwater",
                                                      "yrcompiled")],
        F.log1p(F.col("occurrence_count").cast("double")).alias("log_gbif_occurrence_count"),
        F.log1p(F.col("country_count").cast("double")).alias("log_gbif_country_count"),
        F.log1p(F.col("geo_spread").cast("double")).alias("log_gbif_geo_spread"),
    )


def score_scenarios_job(spark, data_dir):
    """Threat probability of each hypothetical species in the scenario table."""
    model, _ = load_forest(spark, data_dir)
    rows = scenario_features(read_table(spark, data_dir, "scenarios"))
    return score(model, rows, inclusive=True).select("scenario_id", "probability", "prediction")


def prediction_agreement_job(spark, data_dir):
    """Whether the forest's decision matches each served species' recorded grouping."""
    scored = score_dataset_job(spark, data_dir)
    actual = served_rows(spark, data_dir).select(
        KEY, F.when(F.col("category_final").isin("VU", "EN", "CR"), 1).otherwise(0).alias("actual"))
    return actual.join(scored, KEY).select(KEY, "actual", "prediction",
                                           (F.col("actual") == F.col("prediction")).alias("agrees"))


def range_risk_curve_job(spark, data_dir, steps: int = 121, step: float = 0.1):
    """Predicted threat probability against log range area for each class, other inputs at defaults."""
    model, _ = load_forest(spark, data_dir)
    opts = taxonomy_options(served_rows(spark, data_dir))
    classes = opts.where(F.col("kind") == "class").select(F.col("value").alias("class_final"))
    first_order = (opts.where(F.col("kind") == "order").groupBy("class_final")
                   .agg(F.min("value").alias("order_final")))
    first_family = (opts.where(F.col("kind") == "family").groupBy("class_final", "order_final")
                    .agg(F.min("value").alias("family_final")))
    grid = (classes.join(first_order, "class_final").join(first_family, ["class_final", "order_final"])
            .select("class_final", "order_final", "family_final",
                    F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("i")))
    rows = grid.select(
        "class_final", "order_final", "family_final",
        (F.col("i") / F.lit(round(1 / step))).cast("double").alias("log_range_area"),
        F.lit(5.0).alias("log_range_length"), F.lit(1.0).alias("log_num_spatial_records"),
        F.lit(0.0).alias("has_marine"), F.lit(1.0).alias("has_terrestrial"), F.lit(0.0).alias("has_freshwater"),
        F.lit(0.0).alias("yrcompiled"), F.lit(0.0).alias("log_gbif_occurrence_count"),
        F.lit(0.0).alias("log_gbif_country_count"), F.lit(0.0).alias("log_gbif_geo_spread"))
    return score(model, rows, inclusive=True).select(
        "class_final", "order_final", "family_final", "log_range_area", "probability", "prediction")
