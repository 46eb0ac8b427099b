"""Models that predict the failure probability and duration of report runs.

Both are linear models on features available when a run is queued: the client's template, the
fund's size, and target encodings of the client and the fund. A model is stored as a table of
``(term, key, effect)`` rows, with one row per feature, client and fund. It can therefore be saved
like any other table, and scoring is a join that scales to any number of clients and funds.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    exp,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    struct,
)

from fundlake.functions.text import as_code
from fundlake.functions.times import MICROS_PER_SECOND, micros_between
from fundlake.operators import union_all
from fundlake.operators.joins import splittable
from fundlake.schema import CLIENTS, COMPLETED, FAILED
from fundlake.session import checkpoint

_ENTITY_KEYS = ("client_id", "fund_id")
_TEMPLATES = CLIENTS.field("report_template").listed
_DURATION_FEATURES = [*_TEMPLATES, "log_holdings"]
_FAILURE_FEATURES = [*_DURATION_FEATURES, "queued_late", "log_hours_late"]

# Smoothing weight: each target encoding is shrunk as if it included this many average runs.
_PRIOR_RUNS = 20
_RIDGE = 1e-3


def finished_runs(runs: DataFrame) -> DataFrame:
    """Return completed and failed runs, with a boolean ``failed`` column."""
    status = col("status")
    return runs.where(status.isin(COMPLETED, FAILED)).withColumn(
        "failed", status == FAILED
    )


def timed_runs(runs: DataFrame) -> DataFrame:
    """Return completed runs with a positive duration, added as ``actual_seconds``."""
    seconds = micros_between("started_at", "completed_at") / MICROS_PER_SECOND
    completed_df = runs.where(col("status") == COMPLETED).withColumn(
        "actual_seconds", seconds
    )
    return completed_df.where("actual_seconds > 0")


def with_features(
    runs: DataFrame, clients: DataFrame, positions: DataFrame
) -> DataFrame:
    """Add the features of both models. They are never null, even if the client or fund is missing."""
    fund_sizes = (
        positions.groupBy("fund_id", "position_date")
        .count()
        .groupBy("fund_id")
        .agg(avg("count").alias("holdings"))
    )
    templates = clients.select(
        "client_id", as_code("report_template").alias("template")
    )
    # Runs are queued just after the day ends, so a late one is usually a retry.
    day_end = date_add("run_date", 1).cast("timestamp_ntz")
    hours_late = greatest(
        micros_between(day_end, "created_at") / 3600 / MICROS_PER_SECOND, lit(0)
    )
    features = {name: col("template").eqNullSafe(name) for name in _TEMPLATES} | {
        "log_holdings": log1p(coalesce("holdings", lit(0))),
        "queued_late": hours_late > 1,
        "log_hours_late": log1p(hours_late),
    }
    return (
        runs.join(templates, "client_id", "left")
        .join(splittable(fund_sizes), "fund_id", "left")
        .select(
            *runs.columns,
            *(value.cast("double").alias(n) for n, value in features.items()),
        )
        .drop("file_path", "error_message")
    )


def train_failure_model(features_df: DataFrame) -> DataFrame:
    """Fit a logistic regression that predicts failure from the features of finished runs."""
    labelled_df = features_df.withColumn("label", col("failed").cast("double"))
    return _train(
        labelled_df, _FAILURE_FEATURES, LogisticRegression(regParam=_RIDGE, tol=1e-4)
    )


def train_duration_model(features_df: DataFrame) -> DataFrame:
    """Fit a linear regression that predicts log duration from the features of timed runs."""
    labelled_df = features_df.withColumn("label", log("actual_seconds"))
    return _train(
        labelled_df,
        _DURATION_FEATURES,
        LinearRegression(regParam=_RIDGE, solver="normal"),
    )


def predict_failure(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add each run's ``probability`` of failing."""
    probability = 1 / (1 + exp(-col("score")))
    return (
        _score(features_df, model).withColumn("probability", probability).drop("score")
    )


def predict_duration(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add each run's ``predicted_seconds``."""
    return (
        _score(features_df, model)
        .withColumn("predicted_seconds", exp("score"))
        .drop("score")
    )


def _train(
    labelled_df: DataFrame, features: list[str], estimator: Estimator
) -> DataFrame:
    """Fit the estimator and return a model table. All effects are zero if the input is empty."""
    (label_mean,) = labelled_df.agg(avg("label")).first()
    residual = col("label") - label_mean
    entity_stats = {
        key: labelled_df.groupBy(key).agg(
            F.sum(residual).alias("sum"), count("*").alias("runs")
        )
        for key in _ENTITY_KEYS
    }

    train_df = labelled_df.select(*_ENTITY_KEYS, *features, "label")
    for key, stats_df in entity_stats.items():
        # Leave-one-out encoding: exclude each run's own label to avoid target leakage.
        loo_encoding = (col("sum") - residual) / (col("runs") - 1 + _PRIOR_RUNS)
        train_df = train_df.join(splittable(stats_df), key).select(
            *train_df.columns, loo_encoding.alias(f"{key}_record")
        )
    weights = dict.fromkeys(["intercept", *features, *_ENTITY_KEYS], 0.0)
    if label_mean is not None:
        vector = array_to_vector(
            array(*features, *(f"{key}_record" for key in _ENTITY_KEYS))
        )
        model = estimator.fit(
            checkpoint(train_df.select("label", vector.alias("features")))
        )
        coefficients = map(float, [model.intercept, *model.coefficients])
        weights = dict(zip(weights, coefficients, strict=True))

    global_terms = (
        struct(lit(term), lit(None).cast("bigint"), lit(weights[term]))
        for term in ["intercept", *features]
    )
    encoding = col("sum") / (col("runs") + _PRIOR_RUNS)
    effect_dfs = [
        labelled_df.sparkSession.tvf.inline(array(*global_terms)),
        *(
            entity_stats[key].select(lit(key), key, encoding * weights[key])
            for key in entity_stats
        ),
    ]
    # Round off floating-point noise, which depends on the order in which tasks finish.
    return (
        union_all(effect_dfs)
        .toDF("term", "key", "effect")
        .withColumn("effect", F.round("effect", 6))
    )


def _score(features_df: DataFrame, model: DataFrame) -> DataFrame:
    weights = dict(model.where(isnull("key")).select("term", "effect").collect())
    score = lit(weights.pop("intercept"))
    for name, weight in sorted(weights.items()):
        score += col(name) * weight
    scored_df = features_df
    for key in _ENTITY_KEYS:
        effect_column = f"{key}_effect"
        effects = (
            model.where(col("term") == key)
            .select("key", "effect")
            .toDF(key, effect_column)
        )
        scored_df = scored_df.join(effects, key, "left")
        score += coalesce(effect_column, lit(0.0))
    return scored_df.select(*features_df.columns, score.alias("score"))
