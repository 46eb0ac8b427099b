"""Modelling jobs that run on a directory of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundlake.defaults import REPORT_DAY, SEED
from fundlake.models import clusters, factors, neighbours, run_forecasts
from fundlake.models.profiles import build_return_profiles
from fundlake.reporting.subscriptions import active_subscriptions
from fundlake.session import checkpoint, map_in_parallel
from fundlake.sources.tables import Store, Tables

FIRST_SCORED_DAY = date(2026, 1, 28)
FAILURE_MODEL = "run_failure_model"
DURATION_MODEL = "run_duration_model"


def _train_test_split(
    tables: Tables, runs: DataFrame, first_scored: date
) -> tuple[DataFrame, DataFrame]:
    """Add features to the runs and split them by date into training and test sets."""
    features_df = checkpoint(
        run_forecasts.with_features(runs, tables.fund_clients, tables.positions)
    )
    is_train = col("run_date") < first_scored
    return features_df.where(is_train), features_df.where(~is_train)


def approx_similar_instruments(
    spark: SparkSession, data_dir: str, count: int = 5, seed: int = SEED
) -> DataFrame:
    """Find each instrument's approximate nearest neighbours by returns, as pricing or hedging proxies."""
    profiles = build_return_profiles(Tables(spark, data_dir).prices)
    return neighbours.similar_instruments(profiles, count, seed)


def instrument_clusters(
    spark: SparkSession, data_dir: str, count: int = 8, seed: int = SEED
) -> DataFrame:
    """Cluster instruments by the similarity of their returns."""
    profiles = build_return_profiles(Tables(spark, data_dir).prices)
    return clusters.instrument_clusters(profiles, count, seed)


def return_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 3
) -> DataFrame:
    """Fit and save common market factors, and return the explained variance ratios per instrument."""
    profiles = build_return_profiles(Tables(spark, data_dir).prices)
    factors_table = Store(spark, out_dir).output("return_factors")
    factors_table.replace(factors.learn_factors(profiles, count))
    return factors.explained_variance_ratios(profiles, factors_table.read())


def run_failure_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_scored: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train the failure model on runs before ``first_scored``, save it, and score the rest."""
    tables = Tables(spark, data_dir)
    train_df, test_df = _train_test_split(
        tables, run_forecasts.finished_runs(tables.report_runs), first_scored
    )
    model_table = Store(spark, out_dir).output(FAILURE_MODEL)
    model_table.replace(run_forecasts.train_failure_model(train_df))
    predictions = run_forecasts.predict_failure(test_df, model_table.read())
    return predictions.select("run_id", "failed", "probability")


def run_duration_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_scored: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train the duration model on runs before ``first_scored``, save it, and score the rest."""
    tables = Tables(spark, data_dir)
    train_df, test_df = _train_test_split(
        tables, run_forecasts.timed_runs(tables.report_runs), first_scored
    )
    model_table = Store(spark, out_dir).output(DURATION_MODEL)
    model_table.replace(run_forecasts.train_duration_model(train_df))
    predictions = run_forecasts.predict_duration(test_df, model_table.read())
    return predictions.select("run_id", "actual_seconds", "predicted_seconds")
