"""Delay-model jobs: splits, encoders, training and publishing, scoring and importance.

A trained model is published as a numbered version under the shared folder, keyed by the flights table it was
trained on and the training settings, with a one-row metadata table, the feature importance
CSV and an appended run record.  Scoring uses the version published last; it is never changed or
overwritten.  ``train_delay_model`` always trains; later jobs in the same
deployment load the published model, and ``score_saved_model`` never trains one.
"""

from __future__ import annotations

import hashlib
import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import schemas as S
from delaylens.operators import advice as AD
from delaylens.operators import encoding as EN
from delaylens.operators import regression as RG
from delaylens.operators import requests as RQ
from delaylens.operators import sampling as SM
from delaylens.operators.boosting import boost
from delaylens.operators.log_records import delay_log_records
from delaylens.operators.ordering import rank_small
from delaylens.plans.common import BASELINE_YEAR, CURRENT_YEAR, clean_flights, clean_year
from delaylens.plans.reviews import airline_sentiment
from delaylens.session import new_run_dir, shared_dir
from delaylens.sources import model_store as MS
from delaylens.sources.prediction_log import append_prediction_log, path_exists, served_inputs
from delaylens.sources.sinks import write_csv
from delaylens.sources.tables import read_table, table_path

TRAIN_SAMPLE_ROWS = 1_000_000
TEST_SIZE = 0.2
SEED = 42
# Models may be trained side by side, but Spark cannot append to one table twice at a time.
_RUN_RECORDS = Lock()


# ---------------------------------------------------------------- splits and encoders

def train_test_split(spark: SparkSession, data_dir: str, year: int = BASELINE_YEAR) -> DataFrame:
    """The training year's clean flights, each row marked 'train' or 'test' (exact 20% test)."""
    return SM.train_test_split(clean_year(spark, data_dir, year), TEST_SIZE, SEED)


def validation_holdout(spark: SparkSession, data_dir: str, year: int = BASELINE_YEAR) -> DataFrame:
    """Sizes of the fit, holdout and test sets; a set without rows counts 0."""
    roles = SM.validation_holdout(train_test_split(spark, data_dir, year), SEED)
    names = spark.createDataFrame([("fit",), ("holdout",), ("test",)], "role string")
    sizes = roles.groupBy("role").agg(F.count(F.lit(1)).alias("n_rows"))
    return names.join(sizes, "role", "left").select("role", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def _fit_rows(spark: SparkSession, data_dir: str, year: int = BASELINE_YEAR) -> DataFrame:
    return clean_year(spark, data_dir, year)


def impute_median_features(spark: SparkSession, data_dir: str) -> DataFrame:
    medians = EN.fit_medians(_fit_rows(spark, data_dir), S.NUMERIC_FEATURES)
    return spark.createDataFrame([(k, v) for k, v in medians.items()], "feature string, median double")


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _fit_rows(spark, data_dir)
    scaling = EN.fit_scaling(rows, EN.fit_medians(rows, S.NUMERIC_FEATURES))
    return spark.createDataFrame([(k, v["mean"], v["scale"]) for k, v in scaling.items()],
                                 "feature string, mean double, scale double")


def impute_mode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    modes = EN.fit_modes(_fit_rows(spark, data_dir), S.CATEGORICAL_FEATURES)
    return spark.createDataFrame([(k, v) for k, v in modes.items()], "feature string, mode string")


def _fitted_encoder(spark: SparkSession, data_dir: str) -> EN.FlightFeatureEncoderModel:
    return EN.FlightFeatureEncoder().fit(_fit_rows(spark, data_dir))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _fitted_encoder(spark, data_dir).fitted
    rows = [(c, v, i, f"{c}_{v}") for c in st["one_hot_order"] for i, v in enumerate(st["one_hot"][c])]
    return spark.createDataFrame(rows, "column string, value string, position int, feature_name string")


def ordinal_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the fit year numbered by first appearance; codes seen only in the current year
    get the number of fit codes."""
    st = _fitted_encoder(spark, data_dir).fitted
    fitted = spark.createDataFrame(
        [(c, code, i) for c in st["ordinal_order"] for i, code in enumerate(st["ordinal"][c])],
        "column string, code string, ordinal int")
    counts = {c: len(st["ordinal"][c]) for c in st["ordinal_order"]}
    current = clean_year(spark, data_dir, CURRENT_YEAR)
    modes = EN.fill_modes(st["modes"])
    applied = current.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), modes[c].alias("code")) for c in st["ordinal_order"]]))) \
        .where(F.col("code").isNotNull()).distinct()
    unseen = applied.join(fitted.select("column", "code"), ["column", "code"], "left_anti")
    default = F.create_map(*[x for c, n in counts.items() for x in (F.lit(c), F.lit(n))])
    return fitted.unionByName(unseen.select("column", "code",
                                            F.element_at(default, F.col("column")).cast("int").alias("ordinal")))


def assemble_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    names = _fitted_encoder(spark, data_dir).feature_names()
    return spark.createDataFrame(list(enumerate(names)), "position int, feature string")


# ---------------------------------------------------------------- training and publishing

def _model_key(spark: SparkSession, data_dir: str, params: RG.BoosterParams, year: int) -> str:
    path = table_path(data_dir, "flights")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    held = fs.getContentSummary(hpath)
    ident = json.dumps([os.path.abspath(path) if "://" not in path else path, held.getLength(), held.getFileCount(),
                        fs.getFileStatus(hpath).getModificationTime(), asdict(params), year], sort_keys=True)
    return hashlib.sha1(ident.encode()).hexdigest()[:16]


def model_home(spark: SparkSession, data_dir: str, params: RG.BoosterParams = RG.BoosterParams(),
               year: int = BASELINE_YEAR) -> str:
    """Where the versions of the model of these tables, settings and training year are published."""
    return f"{shared_dir(spark)}/delaylens-models/{_model_key(spark, data_dir, params, year)}"


def publish_model(spark: SparkSession, rows: DataFrame, home: str, params: RG.BoosterParams, year: int) -> str:
    """Train on ``rows`` (an exact 1M-row sample when larger), evaluate on the test split and serve the model under ``home``.

    The version that was served before stays so until the new one is complete.  Returns the new version's folder.
    """
    version = _trained_version(spark, rows, home, params, year)
    MS.publish(spark, home, version)
    return version


def _trained_version(spark: SparkSession, rows: DataFrame, home: str, params: RG.BoosterParams, year: int) -> str:
    """Folder of a new, complete version under ``home`` that is not served yet."""
    version = MS.new_version(home)
    n = rows.count()
    if n > TRAIN_SAMPLE_ROWS:
        rows = SM.sample_exact(rows, TRAIN_SAMPLE_ROWS, SEED, "train-sample")
        n = TRAIN_SAMPLE_ROWS
    split = SM.train_test_split(rows, TEST_SIZE, SEED)
    roles = SM.validation_holdout(split, SEED).persist()
    fit = roles.where(F.col("role") == "fit").drop("role")
    holdout = roles.where(F.col("role") == "holdout").drop("role")
    test = roles.where(F.col("role") == "test").drop("role")
    has_holdout = holdout.limit(1).count() > 0
    trained = RG.train_delay_regressor(fit, holdout if has_holdout else None, params)
    trained.model.save(f"{version}/model")
    metrics = RG.regression_metrics(trained.model.transform(test)).first()
    n_test = SM.test_rows(n, TEST_SIZE)
    meta = [(S.DELAY_MODEL_TYPE, n - n_test, n_test, metrics["test_mae"], metrics["test_mse"],
             metrics["test_rmse"], metrics["test_r2"], trained.best_iteration, len(trained.feature_names),
             json.dumps(trained.feature_names), json.dumps(trained.holdout_curve), json.dumps(asdict(params)), year)]
    schema = ("model_type string, n_train long, n_test long, test_mae double, test_mse double, test_rmse double, "
              "test_r2 double, best_iteration int, n_features int, feature_names string, holdout_curve string, "
              "params string, train_year int")
    roles.unpersist()
    _complete_version(spark, home, version, spark.createDataFrame(meta, schema))
    return version


def _complete_version(spark: SparkSession, home: str, version: str, metadata: DataFrame) -> None:
    """Write a saved model's metadata and importance, and append the run record."""
    metadata.write.parquet(f"{version}/metadata")
    meta = spark.read.parquet(f"{version}/metadata")
    names = json.loads(meta.first()["feature_names"])
    write_csv(RG.tree_node_importance(spark, _gbt_data_path(spark, f"{version}/model"), names), f"{version}/feature_importance")
    with _RUN_RECORDS:
        meta.withColumn("trained_at", F.current_timestamp()).write.mode("append").parquet(f"{home.rsplit('/', 1)[0]}/runs")


def _gbt_data_path(spark: SparkSession, model_path: str) -> str:
    stages = f"{model_path}/stages"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(stages)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if "GBTRegress" in name:
            return f"{stages}/{name}/data"
    raise FileNotFoundError(f"no tree ensemble under {stages}")


def published_model(spark: SparkSession, data_dir: str, params: RG.BoosterParams = RG.BoosterParams(),
                    train_if_missing: bool = True, force: bool = False, year: int = BASELINE_YEAR) -> str:
    """Folder of the served model for these tables and settings, training it if needed."""
    home = model_home(spark, data_dir, params, year)
    served = None if force else MS.served_model(spark, home)
    if served is None and not (train_if_missing or force):
        raise FileNotFoundError(f"no saved delay model at {home}; run train_delay_model first")
    return served or publish_model(spark, clean_year(spark, data_dir, year), home, params, year)


def load_model(spark: SparkSession, home: str) -> tuple[PipelineModel, dict]:
    """The saved pipeline and its metadata row; a clear error when nothing was saved."""
    if not path_exists(spark, f"{home}/metadata") or not path_exists(spark, f"{home}/model"):
        raise FileNotFoundError(f"no saved delay model at {home}")
    meta = spark.read.parquet(f"{home}/metadata").first().asDict()
    return PipelineModel.load(f"{home}/model"), meta


def train_delay_model(spark: SparkSession, data_dir: str,
                      params: RG.BoosterParams = RG.BoosterParams()) -> DataFrame:
    """Train and publish a model and append a run record; one row of test metrics and best round."""
    home = published_model(spark, data_dir, params, force=True)
    return spark.read.parquet(f"{home}/metadata").select(
        "model_type", "n_train", "n_test", "test_mae", "test_mse", "test_rmse", "test_r2", "best_iteration")


def continue_delay_model(spark: SparkSession, data_dir: str, rounds: int = 50, year: int = CURRENT_YEAR,
                         params: RG.BoosterParams = RG.BoosterParams(), home: str | None = None) -> DataFrame:
    """Let the saved model learn from another year's flights by more trees; one row of errors per added round.

    Its encoders and trees stay as they are, and the model it started from can still be loaded.  The longer model is
    published under ``home``, by default in a folder of its own.
    """
    start = published_model(spark, data_dir, params)
    saved, meta = load_model(spark, start)
    encoder, trees = saved.stages
    split = train_test_split(spark, data_dir, year)
    rows = encoder.transform(split).select("features", F.col(S.DELAY).cast("double").alias("label"), (F.col("split") == "train").alias("train"))
    error, test = F.col("label") - F.col("fitted"), ~F.col("train")
    measures = {"train_mse": F.avg(F.when(F.col("train"), error ** 2)), "test_mae": F.avg(F.when(test, F.abs(error))),
                "test_mse": F.avg(F.when(test, error ** 2)), "n_train": F.count_if("train"), "n_test": F.count_if(test),
                "test_variance": F.var_pop(F.when(test, F.col("label")))}
    longer, history = boost(rows, rounds, params, measures, trees)
    home = home or new_run_dir(spark, "continued-model")
    version = MS.new_version(home)
    PipelineModel(stages=[encoder, longer]).save(f"{version}/model")
    last = history[-1]
    changed = {"n_train": last["n_train"], "n_test": last["n_test"], "test_mae": last["test_mae"], "test_mse": last["test_mse"],
               "test_rmse": (last["test_mse"] or 0.0) ** 0.5, "train_year": year, "best_iteration": meta["best_iteration"] + len(history) - 1,
               "test_r2": 1 - last["test_mse"] / last["test_variance"] if last["test_variance"] else None}
    old = spark.read.parquet(f"{start}/metadata")
    _complete_version(spark, home, version, old.withColumns({c: F.lit(v).cast(old.schema[c].dataType) for c, v in changed.items()}))
    MS.publish(spark, home, version)
    return spark.createDataFrame([(i, meta["best_iteration"] + i, h["train_mse"], h["test_mae"], h["test_mse"]) for i, h in enumerate(history)],
                                 "round int, n_trees int, train_mse double, test_mae double, test_mse double")


def early_stopping_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout mean absolute error after each round and the best round under 20-round patience."""
    home = published_model(spark, data_dir)
    meta = spark.read.parquet(f"{home}/metadata").first()
    curve = json.loads(meta["holdout_curve"])
    best = meta["best_iteration"]
    rows = [(i + 1, float(e), i + 1 == best) for i, e in enumerate(curve)]
    return spark.createDataFrame(rows, "round int, holdout_mae double, is_best boolean")


def predict_flight_delays(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    """Every clean flight of the current year with the model's unclipped ``predicted_delay``."""
    model, _ = load_model(spark, published_model(spark, data_dir))
    scored = model.transform(clean_year(spark, data_dir, year))
    return scored.select("FlightDate", S.CARRIER, "Origin", "Dest", "dep_hour", S.DELAY,
                         F.col("prediction").alias("predicted_delay"))


def regression_metrics(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    """Error figures of the stand-in prediction ``2 * dep_hour - 5`` on the current year."""
    rows = clean_year(spark, data_dir, year).withColumn("prediction", RQ.stand_in_delay())
    return RG.regression_metrics(rows)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    home = published_model(spark, data_dir)
    meta = spark.read.parquet(f"{home}/metadata").first()
    imp = RG.tree_node_importance(spark, _gbt_data_path(spark, f"{home}/model"), json.loads(meta["feature_names"]))
    return imp


def top_features(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return RG.top_features(feature_importance(spark, data_dir), k)


def _scored_requests(spark: SparkSession, data_dir: str, home: str) -> tuple[DataFrame, dict]:
    model, meta = load_model(spark, home)
    reqs = RQ.admitted(read_table(spark, data_dir, "delay_requests"))
    feats = RQ.request_features(reqs, keep=["requested_at", "flight_date", "dep_time", "airline"])
    return model.transform(feats).withColumnRenamed("prediction", "predicted_delay").drop("features"), meta


def score_saved_model(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Admitted requests scored by a model loaded from disk, with its recorded type and size.

    Fails when no model was saved: ``home`` names its folder, by default the one that
    ``train_delay_model`` publishes to.
    """
    home = home or published_model(spark, data_dir, train_if_missing=False)
    scored, meta = _scored_requests(spark, data_dir, home)
    return scored.select("request_id", "predicted_delay", F.lit(meta["model_type"]).alias("model_type"),
                         F.lit(int(meta["n_features"])).alias("n_features"))


def serve_refreshed_model(spark: SparkSession, data_dir: str, home: str | None = None,
                          params: RG.BoosterParams = RG.BoosterParams()) -> DataFrame:
    """Retrain on the current year, publish in place of the served model, and score requests with what is then served.

    ``home`` is where scoring finds its model; by default a new folder that first serves the baseline year's model.  Where that
    is missing, both are trained side by side.
    """
    rows = clean_year(spark, data_dir, CURRENT_YEAR)
    if home is None:
        home = new_run_dir(spark, "served-model")
        with ThreadPoolExecutor(1) as pool:
            first = pool.submit(inheritable_thread_target(spark)(lambda: MS.publish(spark, home, published_model(spark, data_dir, params))))
            refreshed = _trained_version(spark, rows, home, params, CURRENT_YEAR)
            first.result()
        MS.publish(spark, home, refreshed)
    else:
        publish_model(spark, rows, home, params, CURRENT_YEAR)
    scored, meta = _scored_requests(spark, data_dir, MS.served_model(spark, home))
    return scored.select("request_id", "predicted_delay", F.lit(meta["train_year"]).alias("train_year"),
                         F.lit(meta["n_train"]).cast("long").alias("n_train"))


def advise(scored: DataFrame, summary: DataFrame) -> DataFrame:
    """Delay band, airline sentiment and recommendation for scored requests."""
    with_sent = AD.attach_sentiment(scored, summary, airline_col="airline")
    return with_sent.select("request_id", "predicted_delay", AD.delay_status().alias("delay_status"),
                            "sentiment_score", AD.recommendation().alias("recommendation"))


def recommend_requested_flights(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """The whole advice job: admitted requests scored by the trained model, banded, joined to
    airline sentiment and recommended; one prediction-log record is appended per request."""
    home = published_model(spark, data_dir)
    scored, _ = _scored_requests(spark, data_dir, home)
    scored = scored.persist()
    log_path = log_path or f"{new_run_dir(spark, 'advice-log')}/log"
    append_prediction_log(delay_log_records(scored, read_table(spark, data_dir, "carriers")), log_path)
    return advise(scored, airline_sentiment(spark, data_dir))


def suggest_alternative_airlines(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """For each admitted request, the other airline on its route that the delay model expects to be least delayed.

    ``home`` is a saved model's folder, by default the served one's.  Requests on routes that nobody else flies stay, without an alternative.
    """
    model, _ = load_model(spark, home or published_model(spark, data_dir))
    routes = (clean_flights(spark, data_dir).where(F.col(S.CARRIER).isNotNull())
              .groupBy("Origin", "Dest").agg(F.collect_set(S.CARRIER).alias("carriers")))
    requests = RQ.request_features(RQ.admitted(read_table(spark, data_dir, "delay_requests")), keep=["airline"])
    others = F.filter(F.coalesce("carriers", F.array().cast("array<string>")), lambda c: ~c.eqNullSafe(F.col("airline")))
    # A null stands for the request as it is.
    asked = (requests.join(routes, ["Origin", "Dest"], "left")
             .withColumn("other", F.explode(F.concat(F.array(F.lit(None).cast("string")), others))).drop("carriers")
             .withColumn(S.CARRIER, F.coalesce("other", S.CARRIER)))
    is_other = F.col("other").isNotNull()
    best = F.min(F.when(is_other, F.struct(F.col("prediction").alias("delay"), F.col("other").alias("airline"))))
    return (model.transform(asked).groupBy("request_id", "airline")
            .agg(F.max(F.when(~is_other, F.col("prediction"))).alias("predicted_delay"), F.count_if(is_other).alias("n_alternatives"), best.alias("best"))
            .select("request_id", "airline", "predicted_delay", "n_alternatives", F.col("best.airline").alias("alternative_airline"),
                    F.col("best.delay").alias("alternative_delay")))


def compare_on_requests(requests: DataFrame, served, refreshed) -> DataFrame:
    """Per carrier, how the predictions of two models differ on the same requests, which hold the model inputs."""
    both = requests
    for model, name in ((served, "served"), (refreshed, "refreshed")):
        both = model.transform(both).withColumnRenamed("prediction", name).select(*both.columns, name)
    return both.groupBy(S.CARRIER).agg(
        F.count("*").alias("n_requests"), F.avg("served").alias("avg_served"), F.avg("refreshed").alias("avg_refreshed"),
        F.avg(F.abs(F.col("refreshed") - F.col("served"))).alias("avg_change"),
        F.count_if(AD.delay_status("served") != AD.delay_status("refreshed")).alias("n_status_changed"))


def replay_served_requests(spark: SparkSession, data_dir: str, served: str | None = None, refreshed: str | None = None) -> DataFrame:
    """Before a model of the current year replaces the served one: what it would change for the requests in the log.

    Both are folders of saved models; by default they are trained where missing, side by side and each under its own year, and
    neither takes the other's place.
    """
    with ThreadPoolExecutor(2) as pool:
        homes = [pool.submit(inheritable_thread_target(spark)(lambda home=home, year=year: home or published_model(spark, data_dir, year=year)))
                 for home, year in ((served, BASELINE_YEAR), (refreshed, CURRENT_YEAR))]
    models = [load_model(spark, home.result())[0] for home in homes]
    return compare_on_requests(served_inputs(read_table(spark, data_dir, "prediction_log")), *models)


def flight_sample_extract(spark: SparkSession, data_dir: str, n: int = 500_000, seed: int = SEED,
                          out_dir: str | None = None) -> DataFrame:
    """An exact, repeatable sample of clean flights written as a header CSV and read back."""
    from delaylens.sources.sinks import read_csv_table
    out_dir = out_dir or new_run_dir(spark, "flight-sample")
    clean = clean_flights(spark, data_dir)
    sample = SM.sample_exact(clean, n, seed, "sample")
    write_csv(sample, f"{out_dir}/sample")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in clean.schema.fields)
    return read_csv_table(spark, f"{out_dir}/sample", schema)
