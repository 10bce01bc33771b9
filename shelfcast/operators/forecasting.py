"""Backtests of the four forecasting models for every series in one Spark job.

ARIMA and the additive model fit one series each inside a grouped map (``applyInPandas``):
a series is a product's daily sums, so its length is bounded by the calendar and never by
sales volume. The two tree ensembles are single MLlib models trained on the training rows
of all series together (pooled), then scored on each test row from its own features, so
they predict one day ahead while ARIMA and the additive model forecast the whole test span;
their errors are not comparable across the two families."""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (GBTRegressionModel, GBTRegressor,
                                   RandomForestRegressionModel, RandomForestRegressor)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.evaluation import clamp_at_zero
from shelfcast.session import job_dir, shared_dir
from shelfcast.sources.files import write_table
from shelfcast.workers import ship_package

MODELS = ("arima", "additive", "random_forest", "boosted_trees")


def check_model(name: str) -> str:
    if name not in MODELS:
        raise ValueError(f"unknown model {name!r}; choose one of {', '.join(MODELS)}")
    return name


def with_split(daily: DataFrame, by: Sequence[str] = ("sku",), test_size: float = 0.2
               ) -> DataFrame:
    """Flag the later part of each series as test: the first ``int(n * (1 - test_size))``
    rows in date order (double arithmetic, truncated) train, the rest test."""
    if not 0.0 < test_size < 1.0:
        raise ValueError("test_size must lie strictly between 0 and 1")
    by = list(by)
    w = Window.partitionBy(*by).orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy(*by))
    n_train = F.floor(n.cast("double") * F.lit(1.0 - test_size))
    return daily.withColumn("is_test", F.row_number().over(w) > n_train)


# --------------------------------------------------------------------------- grouped fits

def _days(dates: pd.Series) -> np.ndarray:
    return (pd.to_datetime(dates) - pd.Timestamp("1970-01-01")).dt.days.to_numpy(dtype=float)


def _series_schema(split: DataFrame, by: Sequence[str], extra: str) -> str:
    kept = split.select(*by, "date", "units").dtypes
    return ", ".join(f"{name} {kind}" for name, kind in kept) + ", forecast double, " + extra


def arima_backtest(split: DataFrame, by: Sequence[str] = ("sku",), order=(2, 2)) -> DataFrame:
    """ARIMA(p, 1, q) per series fitted on its training rows, forecasting every test row at
    its horizon; forecasts floored at 0. ``degenerate`` marks series forecast with their
    last training value because the fit was impossible (too short, constant, unstable)."""
    by = list(by)
    ship_package(split.sparkSession)
    p, q = order

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        from shelfcast.operators.models import arima

        pdf = pdf.sort_values("date")
        train = pdf[~pdf["is_test"]]
        test = pdf[pdf["is_test"]]
        if test.empty:
            return test[by + ["date", "units"]].assign(forecast=[], degenerate=[])
        pred, degenerate = arima.forecast(train["units"].to_numpy(dtype=float), len(test), p, q)
        return test[by + ["date", "units"]].assign(
            forecast=np.maximum(pred, 0.0), degenerate=bool(degenerate))

    cols = split.select(*by, "date", "units", "is_test")
    schema = _series_schema(split, by, "degenerate boolean")
    grouped = cols.groupBy(*by) if by else cols.groupBy()
    return grouped.applyInPandas(fit_one, schema)


def additive_backtest(split: DataFrame, by: Sequence[str] = ("sku",)) -> DataFrame:
    """Piecewise-linear trend plus weekly and yearly seasonality per series, fitted on its
    training rows; forecast floored at 0, 80 % bounds left unclamped."""
    by = list(by)
    ship_package(split.sparkSession)

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        from shelfcast.operators.models import additive

        pdf = pdf.sort_values("date")
        train = pdf[~pdf["is_test"]]
        test = pdf[pdf["is_test"]]
        if test.empty:
            return test[by + ["date", "units"]].assign(forecast=[], lower=[], upper=[])
        point, lower, upper = additive.fit_predict(_days(train["date"]),
                                                   train["units"].to_numpy(dtype=float),
                                                   _days(test["date"]))
        return test[by + ["date", "units"]].assign(
            forecast=np.maximum(point, 0.0), lower=lower, upper=upper)

    cols = split.select(*by, "date", "units", "is_test")
    schema = _series_schema(split, by, "lower double, upper double")
    grouped = cols.groupBy(*by) if by else cols.groupBy()
    return grouped.applyInPandas(fit_one, schema)


# --------------------------------------------------------------------------- pooled trees

# Split statistics are gathered in passes of at most 64 MB, and node ids are recomputed instead
# of cached per row, which bounds the memory of training. 128 bins keep every week of the year
# and most small demand figures apart.
FOREST_PARAMS = dict(numTrees=300, featureSubsetStrategy="all", seed=42, maxDepth=10, maxBins=128,
                     cacheNodeIds=False, maxMemoryInMB=64)
BOOSTING_PARAMS = dict(maxIter=500, stepSize=0.03, maxDepth=6, subsamplingRate=0.9,
                       featureSubsetStrategy="0.9", seed=42, lossType="squared",
                       cacheNodeIds=False, checkpointInterval=10, maxMemoryInMB=64)

# A boosting round is a chain of short jobs, where starting a task costs as much as reading some ten
# thousand rows.
BOOSTING_ROWS_PER_TASK = 30_000


def weighted_rows(train: DataFrame, rows_per_task: int | None = None, cores: int | None = None
                  ) -> DataFrame:
    """Training rows with the same ``features`` as one row: their mean ``label`` and their number
    as ``weight``. Splits by squared error are the same on both. Demand comes in whole units and
    days are shared by all products, so these rows grow far more slowly than sales.

    Each task sends its own split statistics of every node, so there is one part per core, however
    many files were read, or fewer where ``rows_per_task`` rows each need fewer. ``cores`` is the number
    of cores to use, all by default. The fixed order lets a seed draw the same rows again."""
    parts = cores or train.sparkSession.sparkContext.defaultParallelism
    if rows_per_task:
        n_rows = train.select("features").distinct().count()
        parts = max(1, min(parts, math.ceil(n_rows / rows_per_task)))
    return (train.groupBy("features").agg(F.avg("label").alias("label"),
                                          F.count(F.lit(1)).cast("double").alias("weight"))
            .repartition(parts, "features").sortWithinPartitions("features")
            .select(array_to_vector("features").alias("fv"), "label", "weight"))


def training_fingerprint(train: DataFrame) -> str:
    """Order-independent fingerprint of the exact training rows: count, XOR and modular sum
    of row hashes, from one aggregate."""
    h = F.xxhash64(*train.columns)
    r = train.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(h).alias("x"),
                  F.sum(F.pmod(h, F.lit(2147483647))).alias("s")).first()
    return f"{r['n']}-{r['x'] & 0xFFFFFFFFFFFFFFFF:016x}-{r['s']}"


def fit_or_reuse(estimator, train: DataFrame, model_class, cache_dir: str | None):
    """Fit ``estimator`` on ``train``, or load the model an earlier run fitted on exactly
    the same rows with the same parameters (saved under ``cache_dir``). Training is
    seeded, so reuse returns the model a refit would produce."""
    if not cache_dir:
        return estimator.fit(train)
    params = sorted((p.name, str(v)) for p, v in estimator.extractParamMap().items())
    digest = hashlib.sha1(repr(params).encode()).hexdigest()[:12]
    key = f"{type(estimator).__name__}-{digest}-{training_fingerprint(train)}"
    path, spark = f"{cache_dir.rstrip('/')}/{key}", train.sparkSession
    # A model counts as saved once the list of finished copies names its folder. Runs that save
    # the same model at the same time write different copies, and a half-written one is never read.
    try:
        finished = spark.read.schema("folder string").parquet(f"{path}/finished").first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        finished = None
    if finished:
        return model_class.load(finished["folder"])
    model = estimator.fit(train)
    folder = f"{path}/{uuid.uuid4().hex}"
    model.save(folder)
    spark.createDataFrame([(folder,)], "folder string").write.mode("append").parquet(
        f"{path}/finished")
    return model


def tree_backtest(vectors: DataFrame, features: Sequence[str], kind: str,
                  by: Sequence[str] = ("sku",), cache_dir: str | None = None,
                  cores: int | None = None, **overrides):
    """Train one pooled ensemble on the training rows and score the test rows.

    ``vectors`` holds ``label``, the ``features`` array, ``is_test``, the keys, ``date``
    and ``units``. With ``cache_dir``, a model fitted earlier on the same training rows and
    parameters is reused. Training takes ``cores`` cores at most, all by default. Returns
    (predictions, importances, model)."""
    if not features:
        raise ValueError("no feature column remains to train on")
    by = list(by)
    shared_dir(vectors.sparkSession)  # boosting checkpoints its lineage there
    data = vectors.withColumn("fv", array_to_vector("features"))
    if kind == "random_forest":
        est = RandomForestRegressor(featuresCol="fv", labelCol="label", weightCol="weight",
                                    **{**FOREST_PARAMS, **overrides})
        model_class, rows_per_task = RandomForestRegressionModel, None
    elif kind == "boosted_trees":
        est = GBTRegressor(featuresCol="fv", labelCol="label", weightCol="weight",
                           **{**BOOSTING_PARAMS, **overrides})
        model_class, rows_per_task = GBTRegressionModel, BOOSTING_ROWS_PER_TASK
    else:
        raise ValueError(f"not a tree model: {kind!r}")
    # Checkpointed, as every task of every training job would carry the plan behind cached rows.
    train = weighted_rows(data.where(~F.col("is_test")), rows_per_task, cores).checkpoint()
    model = fit_or_reuse(est, train, model_class, cache_dir)
    scored = model.transform(data.where(F.col("is_test")))
    # Written, so that the result does not hold on to the model.
    preds = vectors.sparkSession.read.parquet(write_table(
        scored.select(*by, "date", "units", clamp_at_zero("prediction").alias("forecast")),
        job_dir(vectors.sparkSession, f"predictions_{kind}")))
    imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    rows = [(kind, f, float(v) / total) for f, v in zip(features, imp)]
    importances = vectors.sparkSession.createDataFrame(
        rows, "model string, feature string, importance double")
    return preds, importances, model


def tree_backtests(vectors: DataFrame, features: Sequence[str], by: Sequence[str] = ("sku",),
                   cache_dir: str | None = None) -> dict[str, tuple]:
    """:func:`tree_backtest` of both ensembles by name, trained at the same time.

    Boosting is a long chain of short jobs that leaves cores idle, while the tasks of the forest run
    for long. The forest gets half of the cores, so that the boosting jobs find free ones."""
    spark = vectors.sparkSession
    cores = {"random_forest": max(1, spark.sparkContext.defaultParallelism // 2),
             "boosted_trees": None}

    def run(kind: str) -> tuple:
        return tree_backtest(vectors, features, kind, by, cache_dir, cores[kind])

    with ThreadPoolExecutor(len(cores)) as pool:
        started = {kind: pool.submit(inheritable_thread_target(spark)(run), kind) for kind in cores}
        return {kind: done.result() for kind, done in started.items()}


def rank_importances(importances: DataFrame, top: int = 15) -> DataFrame:
    """Rank each model's features by importance (ties by name) and keep the top ones."""
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature"))
    ranked = importances.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top)
