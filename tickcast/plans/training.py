"""Training, cross-validation, evaluation and scoring jobs over the feature table.

The split feature matrix is written once to the shared scratch folder and read
back, so every model family, fold and metric reads the same rows without
recomputing the features (and a lost executor recomputes only its task).
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.functions.columns import nan_to_null
from tickcast.operators import metrics as M
from tickcast.operators import training as T
from tickcast.operators.drift import feature_values
from tickcast.operators.features import clean_ticks, feature_build, input_columns, with_features
from tickcast.operators.ordering import broadcast_if_small
from tickcast.operators.trees import fit_trees, score_trees
from tickcast.plans.daily import summary_as_run
from tickcast.session import folder_names, shared_dir, shared_root, written_copy
from tickcast.sources import snapshots
from tickcast.sources.snapshots import content_hash
from tickcast.sources.tables import read_table, table_path

KEYS = T.KEYS
MODEL_ORDER = ("ridge", "lasso", "elasticnet", "random_forest", "gradient_boosting", "xgboost", "lightgbm")
TREE_MODELS = MODEL_ORDER[3:]
#: The tag of a run that names the folder its model was saved in.
MODEL_PLACE = "model_place"
GROUP_TYPES = {"coin_id": "string", "vs_currency": "string", "fold": "int"}


def price_files(spark: SparkSession, tables_dir: str) -> str:
    """A hash of the price table's current files: their names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(tables_dir, "price_ticks"))
    return f"{(files.agg(content_hash(['path', 'length', 'modificationTime'])).first()[0] or 0) & (2 ** 64 - 1):016x}"


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest feature snapshot of the price table, written now if the table has changed since.

    Every training, evaluation and report reads the same snapshot, so features
    are built once for each state of the prices.
    """
    root, stamp = f"{shared_root(spark)}/feature-snapshots", price_files(spark, tables_dir)
    try:
        return snapshots.read_current(spark, root, "features", stamp)
    except snapshots.SnapshotError:
        built = snapshots.write_snapshot(feature_build(read_table(spark, tables_dir, "price_ticks")), f"{root}/features", stamp, stamp)
        snapshots.append_manifest(spark, f"{root}/manifest", built.agg(F.count(F.lit(1)).alias("row_count")), stamp, stamp)
        return built


def split_matrix(spark: SparkSession, tables_dir: str, test_size: float = T.TEST_SIZE) -> tuple[DataFrame, list[str]]:
    return split_features(feature_table(spark, tables_dir), test_size)


def split_features(feats: DataFrame, test_size: float = T.TEST_SIZE) -> tuple[DataFrame, list[str]]:
    """Inputs, label and split of each row of a feature table, written once, and the names of the inputs."""
    return written_copy(T.with_split_only(T.training_matrix(feats), test_size), "split-matrix"), input_columns(feats)


def train_on_snapshot(spark: SparkSession, daily_dir: str, out_dir: str, models=MODEL_ORDER) -> DataFrame:
    """Train on the newest finished feature snapshot of the daily job that writes to ``daily_dir``."""
    rows, inputs = split_features(snapshots.read_current(spark, daily_dir, "features"))
    return run_training(spark, rows, inputs, out_dir, models)


# ---- inputs and splits ----------------------------------------------------------------------

def training_matrix(spark, d, mode: str = "all"):
    return T.training_matrix(feature_table(spark, d), mode)


def chronological_split(spark, d):
    s = T.with_split(feature_table(spark, d).select("tick_id", *KEYS, "timestamp"))
    return s.select("tick_id", *KEYS, "row_number", "split")


def shuffled_split(spark, d):
    return T.shuffled_split(feature_table(spark, d).select("tick_id", *KEYS))


def scales(feats: DataFrame) -> DataFrame:
    """Mean and population std of each model input over the training rows of each series."""
    inputs = input_columns(feats)
    s = T.with_split_only(T.training_matrix(feats)).where(F.col("split") == "train")
    sc = T.fit_scaler(s, KEYS, len(inputs))
    names = F.array(*[F.lit(c) for c in inputs])
    return sc.select(*KEYS, F.explode(F.arrays_zip(names.alias("feature"), F.col("mu").alias("mean"),
                                                   F.col("sd").alias("scale"))).alias("_z")).select(
        *KEYS, "_z.feature", "_z.mean", "_z.scale")


def standard_scale(spark, d):
    return scales(feature_table(spark, d))


def naive_forecast_baseline(spark, d):
    """'Next price = current price' scored on each series' test rows."""
    feats = feature_table(spark, d).select("tick_id", *KEYS, "timestamp", "price", "target_price_1h")
    s = T.with_split(feats).where(F.col("split") == "test")
    e = s.select(*KEYS, "timestamp", "tick_id", F.col("target_price_1h").alias("y"), F.col("price").alias("yhat"),
                 (F.col("target_price_1h") - F.col("price")).alias("e"))
    m = M.finish_metrics(e.groupBy(*KEYS).agg(*M.error_aggs()))
    da = M.directional_accuracy(e, KEYS, ("timestamp", "tick_id"))
    return m.join(da, KEYS).select(*KEYS, F.col("n").alias("n_test"), "rmse", "mae", "r2", "mape", "directional_accuracy")


# ---- fitting --------------------------------------------------------------------------------

def _scalers(rows: DataFrame, groups: list[str], p: int) -> DataFrame:
    """The scaler of each group from its 'train' rows: a small table, written once and taken to the rows.

    A join that moves the rows instead would bring all inputs of a long series into one task.
    """
    return broadcast_if_small(written_copy(T.fit_scaler(rows.where(F.col("split") == "train"), groups, p), "scalers"))


def fit_and_score_linear(rows: DataFrame, groups: list[str], p: int, models=T.LINEAR_MODELS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Scaler and coefficients per group from its 'train' rows; predictions for all its rows."""
    scaler = _scalers(rows, groups, p)
    z = rows.join(scaler, groups).withColumn("z", T.scaled(F.col("features"), F.col("mu"), F.col("sd")))
    stats = T.gram_stats(z.where(F.col("split") == "train"), groups, p, GROUP_TYPES)
    coefs = broadcast_if_small(written_copy(T.fit_linear(stats, groups, p, GROUP_TYPES, models), "linear-coefs"))
    pred = z.join(coefs, groups).withColumn(
        "prediction", T.linear_prediction(F.col("z"), F.col("intercept"), F.col("weights")))
    return scaler, coefs, pred


def fit_and_score_trees(spark: SparkSession, rows: DataFrame, groups: list[str], p: int, models, save_dir: str | None = None) -> DataFrame:
    """Tree models of all groups from their 'train' rows, saved as a table; predictions for all rows."""
    z = rows.join(_scalers(rows, groups, p), groups).select(
        *groups, "tick_id", "split", "label", T.scaled(F.col("features"), F.col("mu"), F.col("sd")).alias("z"))
    z = written_copy(z, "tree-input")
    path = save_dir or shared_dir(spark, "tree-models")
    fit_trees(z.where(F.col("split") == "train"), groups, models).write.parquet(path)
    return written_copy(score_trees(z, spark.read.parquet(path), groups), "tree-predictions")


def fit_metrics(pred: DataFrame, groups: list[str]) -> DataFrame:
    """Train and test metrics per group and model type from scored rows."""
    e = pred.select(*groups, "model_type", "split", F.col("label").alias("y"), F.col("prediction").alias("yhat"),
                    (F.col("label") - F.col("prediction")).alias("e"))
    m = M.finish_metrics(e.groupBy(*groups, "model_type", "split").agg(*M.error_aggs()))
    tr = m.where(F.col("split") == "train").select(*groups, "model_type", F.col("n").alias("n_train"),
                                                   F.col("rmse").alias("train_rmse"))
    te = m.where(F.col("split") == "test").select(*groups, "model_type", F.col("n").alias("n_test"),
                                                  F.col("rmse").alias("test_rmse"), F.col("mae").alias("test_mae"),
                                                  F.col("r2").alias("test_r2"), F.col("mape").alias("test_mape"))
    return tr.join(te, [*groups, "model_type"], "left")


def _eligible(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("n") >= T.MIN_ROWS)


def _single_linear(name: str):
    model = {m[0]: m for m in T.LINEAR_MODELS}[name]

    def job(spark, d):
        feats = feature_table(spark, d)
        inputs, rows = input_columns(feats), T.with_split_only(T.training_matrix(feats))
        _, _, pred = fit_and_score_linear(_eligible(rows), KEYS, len(inputs), [model])
        return _fit_report(fit_metrics(pred, KEYS))
    job.__name__ = f"train_{name}"
    job.__doc__ = f"Fit {name} per series on the chronological training split and report its fit."
    return job


def _fit_report(m: DataFrame) -> DataFrame:
    return m.select(*KEYS, F.col("n_train").cast("long"), F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
                    "train_rmse", "test_rmse", "test_r2")


train_ridge = _single_linear("ridge")
train_lasso = _single_linear("lasso")
train_elasticnet = _single_linear("elasticnet")


def _single_trees(models, with_preset: bool):
    def job(spark, d):
        rows, inputs = split_matrix(spark, d)
        pred = fit_and_score_trees(spark, _eligible(rows), KEYS, len(inputs), models)
        m = fit_metrics(pred, KEYS)
        r = _fit_report(m) if not with_preset else m.select(
            *KEYS, F.col("model_type").alias("preset"), F.col("n_train").cast("long"),
            F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "train_rmse", "test_rmse", "test_r2")
        return r
    return job


train_random_forest = _single_trees(["random_forest"], False)
train_gradient_boosting = _single_trees(["gradient_boosting"], False)
train_stochastic_boosting = _single_trees(["xgboost", "lightgbm"], True)


# ---- the training job -------------------------------------------------------------------------

def _best(report: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model_type"))
    w = Window.partitionBy(*KEYS).orderBy(F.col("test_rmse").asc_nulls_last(), order.asc())
    return report.withColumn("is_best", (F.row_number().over(w) == 1) & F.col("test_rmse").isNotNull())


def run_training(spark: SparkSession, rows: DataFrame, inputs: list[str], out_dir: str, models=MODEL_ORDER) -> DataFrame:
    """Fit every model per series, save the best per series as a bundle, append runs; return the report."""
    rows = _eligible(rows)
    p = len(inputs)
    lin = [m for m in T.LINEAR_MODELS if m[0] in models]
    scaler, coefs, lpred = fit_and_score_linear(rows, KEYS, p, lin)
    cols = [*KEYS, "tick_id", "split", "label", "prediction", "model_type"]
    pred = lpred.select(*cols)
    trees = [m for m in TREE_MODELS if m in models]
    if trees:
        tpred = fit_and_score_trees(spark, rows, KEYS, p, trees, save_dir=os.path.join(out_dir, "tree_models"))
        pred = pred.unionByName(tpred.select(*cols))
    fitted = fit_metrics(pred, KEYS)
    series = rows.select(*KEYS, "n", "n_train").distinct()
    grid = series.withColumn("model_type", F.explode(F.array(*[F.lit(m) for m in models])))
    report = grid.join(fitted.drop("n_train"), [*KEYS, "model_type"], "left").select(
        *KEYS, "model_type", F.col("n_train").cast("long"), (F.col("n") - F.col("n_train")).cast("long").alias("n_test"),
        "train_rmse", "test_rmse", "test_mae", "test_r2", "test_mape")
    _best(report).write.parquet(os.path.join(out_dir, "report"))
    report = spark.read.parquet(os.path.join(out_dir, "report"))
    if report.where("is_best").limit(1).count() == 0:
        raise RuntimeError("no model could be fitted")
    names = F.array(*[F.lit(c) for c in inputs])
    figures = ["train_rmse", "test_rmse", "test_mae", "test_r2", "test_mape"]
    best = report.where("is_best").select(*KEYS, "model_type", F.struct(*figures).alias("metrics"))
    pred.where(F.col("split") == "test").join(best, [*KEYS, "model_type"], "leftsemi").select(
        *KEYS, "model_type", "tick_id", "prediction").write.parquet(f"{out_dir}/fitted_predictions")
    scaler.join(coefs, KEYS).select(*KEYS, "model_type", "intercept", "weights", "mu", "sd", names.alias("feature_names")) \
        .write.parquet(f"{out_dir}/linear_models")
    bundles = best.join(scaler, KEYS).join(coefs, [*KEYS, "model_type"], "left").select(
        *KEYS, "model_type", "intercept", "weights", "mu", "sd", names.alias("feature_names"), "metrics")
    bundles.write.parquet(f"{out_dir}/bundles")
    started = datetime.now(timezone.utc)
    failures = coefs.select(*KEYS, "model_type", "failure")
    if trees:
        failures = failures.unionByName(spark.read.parquet(f"{out_dir}/tree_models").select(*KEYS, "model_type", "failure"))
    failures = failures.groupBy(*KEYS, "model_type").agg(F.min("failure").alias("failure"))
    runs = report.join(failures, [*KEYS, "model_type"], "left").select(
        F.md5(F.concat_ws("|", F.lit(started.isoformat()), *KEYS, "model_type")).alias("run_id"),
        F.concat(F.lit("price-forecast/"), F.col("coin_id")).alias("experiment"),
        F.concat_ws("-", "model_type", "vs_currency").alias("run_name"), F.lit(started).cast("timestamp").alias("start_time"),
        F.lit(started).cast("timestamp").alias("end_time"),
        F.when(F.col("test_rmse").isNull(), F.lit("FAILED")).otherwise(F.lit("FINISHED")).alias("status"),
        "model_type", F.create_map(F.lit("test_size"), F.lit("0.2")).alias("params"),
        F.map_from_arrays(F.array(*[F.lit(x) for x in ("rmse", "mae", "r2", "mape", "train_rmse")]),
                          F.array("test_rmse", "test_mae", "test_r2", "test_mape", "train_rmse")).alias("metrics"),
        F.map_from_arrays(F.array(*map(F.lit, ("run_kind", "coin_id", "vs_currency", "failure", MODEL_PLACE))),
                          F.array(F.lit("training"), "coin_id", "vs_currency", "failure", F.lit(out_dir))).alias("tags"))
    runs.write.mode("append").parquet(os.path.join(out_dir, "runs"))
    return report


def model_training(spark, d):
    """Seven models per series on the chronological split; holdout metrics and the best model."""
    _, _, out_dir = train_and_register(spark, d)
    return spark.read.parquet(os.path.join(out_dir, "report"))


def _training_log(spark: SparkSession, tables_dir: str) -> str:
    """Where training runs over the price table's current files are listed."""
    return f"{shared_root(spark)}/training-log-{price_files(spark, tables_dir)}"


def train_and_register(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str], str]:
    """Run training over the tables and list it as the newest run.

    The run is listed only after its bundles, report and runs are written, so a
    reader never sees a half-written run.
    """
    rows, inputs = split_matrix(spark, tables_dir)
    out_dir = shared_dir(spark, "training")
    run_training(spark, rows, inputs, out_dir)
    rows.write.parquet(f"{out_dir}/split_matrix")
    spark.createDataFrame([(datetime.now(timezone.utc), out_dir, inputs)], "trained_at timestamp, out_dir string, inputs array<string>") \
        .coalesce(1).write.mode("append").parquet(_training_log(spark, tables_dir))
    return spark.read.parquet(f"{out_dir}/split_matrix"), inputs, out_dir


def newest_training(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str], str] | None:
    """Split rows, input names and folder of the newest completed training run over these tables, if any."""
    log = _training_log(spark, tables_dir)
    if not folder_names(spark, log):
        return None
    run = spark.read.parquet(log).orderBy(F.desc("trained_at")).first()
    return spark.read.parquet(f"{run['out_dir']}/split_matrix"), run["inputs"], run["out_dir"]


def latest_training(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str], str]:
    """The newest completed training run over these tables, run now if there is none.

    Evaluation, importance and forecasts read the saved bundles like a serving
    process would, instead of fitting every model again.
    """
    return newest_training(spark, tables_dir) or train_and_register(spark, tables_dir)


def saved_models(spark: SparkSession, out_dir: str) -> DataFrame:
    """The saved best model of each series: its type, scaler, feature order and, if it is linear, weights."""
    if not folder_names(spark, f"{out_dir}/bundles"):
        raise FileNotFoundError(f"no saved models in {out_dir}")
    return spark.read.parquet(f"{out_dir}/bundles")


def fetch_models(spark: SparkSession, run: Row) -> tuple[str, DataFrame]:
    """The saved model of one row of the run history: its folder and its row of scaler, feature order and weights.

    Any fitted model of a training run can be fetched, not only the best one.
    """
    place = (run["tags"] or {}).get(MODEL_PLACE)
    if not place:
        raise LookupError(f"run {run['run_id']} has no saved model")
    this = (F.col("coin_id") == run["tags"]["coin_id"]) & (F.col("vs_currency") == run["tags"]["vs_currency"])
    models = spark.read.parquet(f"{place}/linear_models").where(this)
    if run["model_type"] in TREE_MODELS:  # those lie in a table of their own, with the same scaler and feature order
        scaler = models.limit(1)
        models = scaler.select(*KEYS, F.lit(run["model_type"]).alias("model_type"), F.lit(None).cast("double").alias("intercept"),
                               F.lit(None).cast("array<double>").alias("weights"), "mu", "sd", "feature_names")
    return place, models.where(F.col("model_type") == run["model_type"])


def score_with_bundles(spark: SparkSession, rows: DataFrame, out_dir: str, keep: list[str], bundles: DataFrame | None = None) -> DataFrame:
    """``rows`` (with ``tick_id`` and ``features``) scored with their series' saved best model, or those given.

    Scaler, feature order and model come from the saved files alone. Series
    without a saved model give no rows.
    """
    bundles = saved_models(spark, out_dir) if bundles is None else bundles
    cols = [*KEYS, "model_type", "tick_id", *keep, "prediction"]
    out = rows.join(bundles.where(F.col("weights").isNotNull()).select(*KEYS, "model_type", "intercept", "weights", "mu", "sd"), KEYS) \
        .withColumn("z", T.scaled(F.col("features"), F.col("mu"), F.col("sd"))) \
        .withColumn("prediction", T.linear_prediction(F.col("z"), F.col("intercept"), F.col("weights"))).select(*cols)
    models = f"{out_dir}/tree_models"
    if folder_names(spark, models):
        best = bundles.where(F.col("model_type").isin(*TREE_MODELS)).select(*KEYS, "model_type", "mu", "sd")
        z = rows.join(best.drop("model_type"), KEYS).select(
            *KEYS, "tick_id", *keep, T.scaled(F.col("features"), F.col("mu"), F.col("sd")).alias("z"))
        saved = spark.read.parquet(models).join(best, [*KEYS, "model_type"], "leftsemi")
        out = out.unionByName(score_trees(z, saved, KEYS).select(*cols))
    return out


def holdout_evaluation(spark, d):
    """Holdout error, spread and direction metrics of each series' saved best model, also appended to its run history."""
    rows, inputs, out_dir = latest_training(spark, d)
    s = score_with_bundles(spark, rows.where(F.col("split") == "test"), out_dir, ["timestamp", "label"])
    e = s.select(*KEYS, "model_type", "tick_id", "timestamp", F.col("label").alias("y"), F.col("prediction").alias("yhat"),
                 (F.col("label") - F.col("prediction")).alias("e"))
    g = [*KEYS, "model_type"]
    m = M.with_median_error(M.finish_metrics(e.groupBy(*g).agg(*M.error_aggs())), e, g)
    da = M.directional_accuracy(e, g, ("timestamp", "tick_id"))
    result = written_copy(m.join(da, g).select(
        *g, F.col("n").alias("n_test"), "rmse", "mae", "r2", "mape", "mean_error", "std_error", "max_error", "median_error",
        "directional_accuracy"), "evaluation")
    summary_as_run(result, datetime.now(timezone.utc), "evaluation", "evaluation").write.mode("append").parquet(f"{out_dir}/runs")
    return result


def feature_importance(spark, d, top: int = 10):
    """Top inputs of each series' best model: tree importances or |coefficient| on scaled inputs."""
    rows, inputs, out_dir = latest_training(spark, d)
    bundles = spark.read.parquet(os.path.join(out_dir, "bundles"))
    names = F.array(*[F.lit(c) for c in inputs])
    models = os.path.join(out_dir, "tree_models")
    if folder_names(spark, models):
        shares = spark.read.parquet(models).select(*KEYS, "model_type", F.posexplode("importances").alias("i", "share"))
        shares = shares.groupBy(*KEYS, "model_type", "i").agg(F.avg("share").alias("share")).groupBy(*KEYS, "model_type").agg(
            F.array_sort(F.collect_list(F.struct("i", "share"))).alias("shares"))
        b = bundles.join(shares.withColumn("_imp", F.col("shares.share")), [*KEYS, "model_type"], "left")
    else:
        b = bundles.withColumn("_imp", F.lit(None).cast("array<double>"))
    vals = F.coalesce(F.transform("weights", lambda w: F.abs(w)), F.col("_imp"))
    long = b.select(*KEYS, "model_type", F.explode(F.arrays_zip(names.alias("feature"), vals.alias("importance"))).alias("_z"))
    long = long.select(*KEYS, "model_type", "_z.feature", "_z.importance")
    w = Window.partitionBy(*KEYS).orderBy(F.col("importance").desc(), F.col("feature").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)


def time_series_cv(spark, d, models=MODEL_ORDER):
    """Per series, model and fold: training and test rows and the fold's test RMSE."""
    rows, inputs = split_matrix(spark, d)
    folds = T.cv_rows(rows)
    groups = [*KEYS, "fold"]
    lin = [m for m in T.LINEAR_MODELS if m[0] in models]
    _, _, pred = fit_and_score_linear(folds, groups, len(inputs), lin)
    cols = [*groups, "split", "label", "prediction", "model_type"]
    pred = pred.select(*cols)
    trees = [m for m in TREE_MODELS if m in models]
    if trees:
        tp = fit_and_score_trees(spark, folds, groups, len(inputs), trees)
        pred = pred.unionByName(tp.select(*cols))
    e = pred.select(*groups, "model_type", "split", (F.col("label") - F.col("prediction")).alias("e"))
    agg = e.groupBy(*groups, "model_type").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"), F.count_if(F.col("split") == "test").alias("test_rows"),
        F.sqrt(F.avg(F.when(F.col("split") == "test", F.col("e") * F.col("e")))).alias("rmse"))
    return agg.select(*KEYS, "model_type", "fold", "train_rows", "test_rows", "rmse")


# ---- scoring --------------------------------------------------------------------------------

def linear_bundle(spark: SparkSession, tables_dir: str, coin: str = "quorvex", currency: str = "usd") -> dict:
    """The ridge model of one series: feature order, scaler and weights.

    Taken from the newest training run over these tables. Without one, the model
    is fitted from this series alone.
    """
    this = (F.col("coin_id") == coin) & (F.col("vs_currency") == currency)
    trained = newest_training(spark, tables_dir)
    if trained:
        _, inputs, out_dir = trained
        found = spark.read.parquet(f"{out_dir}/linear_models").where(this & (F.col("model_type") == T.RIDGE[0]))
    else:
        feats = written_copy(feature_build(read_table(spark, tables_dir, "price_ticks").where(this)), "features")
        inputs = input_columns(feats)
        scaler, coefs, _ = fit_and_score_linear(T.with_split(T.training_matrix(feats)), KEYS, len(inputs), [T.RIDGE])
        found = coefs.join(scaler, KEYS)
    b = found.first()
    if b is None or b["weights"] is None:
        raise LookupError(f"no ridge model of {coin}/{currency}")
    return {"model_name": f"forecaster-{coin}", "features": list(inputs), "mu": list(b["mu"]), "sd": list(b["sd"]),
            "weights": list(b["weights"]), "intercept": float(b["intercept"])}


def save_bundle(spark: SparkSession, bundle: dict, path: str) -> None:
    """Save a model as the newest version in the folder ``path``; earlier versions stay."""
    spark.createDataFrame([(datetime.now(timezone.utc), json.dumps(bundle))], "saved_at timestamp, bundle string") \
        .coalesce(1).write.mode("append").parquet(path)


def load_bundle(spark: SparkSession, path: str) -> dict:
    """The newest model saved in the folder ``path``."""
    return json.loads(spark.read.parquet(path).orderBy(F.desc("saved_at")).first()["bundle"])


def score_maps(maps, bundle: dict):
    """prediction = b + sum w_i (x_i - mu_i)/s_i; absent, NULL or NaN inputs are 0.0."""
    xs = [F.coalesce(nan_to_null(F.try_element_at(maps, F.lit(f))), F.lit(0.0)) for f in bundle["features"]]
    terms = [(x - F.lit(m)) / F.lit(s) * F.lit(w) for x, m, s, w in zip(xs, bundle["mu"], bundle["sd"], bundle["weights"])]
    total = F.lit(bundle["intercept"])
    for t in terms:
        total = total + t
    return total


def batch_requests(api: DataFrame) -> DataFrame:
    r = api.where((F.col("endpoint") == "/predict/batch") & (F.col("status_code") == 200) & F.col("instances").isNotNull())
    return r.dropDuplicates(["request_id"]).select("request_id", F.posexplode("instances").alias("pos", "m"))


def score_batch(api: DataFrame, bundle: dict) -> DataFrame:
    b = batch_requests(api)
    return b.select("request_id", F.col("pos").cast("int"), score_maps(F.col("m"), bundle).alias("prediction"),
                    F.lit(bundle["model_name"]).alias("model_name"))


def batch_scoring(spark, d):
    """Score every instance of the batch requests with the saved linear model of the flagship series."""
    path = shared_dir(spark, "bundle")
    save_bundle(spark, linear_bundle(spark, d), path)
    out = shared_dir(spark, "batch-scores")
    score_batch(read_table(spark, d, "api_requests"), load_bundle(spark, path)).write.parquet(out)
    return spark.read.parquet(out)


# ---- forecasts and checks of served models ----------------------------------------------------

def newest_inputs(ticks: DataFrame, inputs: list[str]) -> DataFrame:
    """Per series, the last tick for which every model input is known; it needs no later tick."""
    table = with_features(clean_ticks(ticks)).dropna(subset=inputs)
    last = F.max_by(F.struct("tick_id", "timestamp", "price", F.array(*[F.col(c).cast("double") for c in inputs]).alias("features")),
                    F.struct("timestamp", "tick_id"))
    return table.groupBy(*KEYS).agg(last.alias("_l")).select(*KEYS, "_l.*")


def next_hour_forecast(spark, d):
    """The next price of every series, forecast from its newest data with its saved best model."""
    _, inputs, out_dir = latest_training(spark, d)
    newest = written_copy(newest_inputs(read_table(spark, d, "price_ticks"), inputs), "newest-inputs")
    scored = score_with_bundles(spark, newest, out_dir, ["timestamp", "price"])
    return written_copy(scored.where(F.col("prediction").isNotNull()).select(
        *KEYS, "tick_id", "timestamp", "price", "model_type", F.col("prediction").alias("forecast")), "forecasts")


def model_bundle_roundtrip(spark, d):
    """Test rows scored by each series' best model as it was fitted, and by its bundle loaded from storage."""
    rows, _, out_dir = latest_training(spark, d)
    fitted = spark.read.parquet(f"{out_dir}/fitted_predictions")
    loaded = score_with_bundles(spark, rows.where(F.col("split") == "test"), out_dir, [])
    return fitted.withColumnRenamed("prediction", "predicted_before").join(
        loaded.withColumnRenamed("prediction", "predicted_after"), [*KEYS, "model_type", "tick_id"]).select(
        "tick_id", *KEYS, "model_type", "predicted_before", "predicted_after")


def training_serving_skew(spark, d, coin: str = "quorvex", currency: str = "usd"):
    """Per model input: its training mean and scale, the mean the scoring service receives, and their distance."""
    ticks = read_table(spark, d, "price_ticks").where((F.col("coin_id") == coin) & (F.col("vs_currency") == currency))
    served = feature_values(read_table(spark, d, "api_requests")).groupBy("feature").agg(
        F.count("value").alias("served_count"), F.avg("value").alias("served_mean"))
    shift = (F.col("served_mean") - F.col("train_mean")) / F.col("train_scale")
    return scales(written_copy(feature_build(ticks), "features")).join(served, "feature", "left").select(
        "feature", F.col("mean").alias("train_mean"), F.col("scale").alias("train_scale"),
        F.coalesce("served_count", F.lit(0)).cast("long").alias("served_count"), "served_mean"
    ).withColumn("shift", shift).withColumn("skewed", F.abs("shift") > 3)
