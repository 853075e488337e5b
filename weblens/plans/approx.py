"""Estimate jobs over ``request_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.operators import approx as X
from weblens.sources.tables import logs_in


def approx_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct clients per month and endpoint."""
    return X.approx_distinct_clients(logs_in(spark, folder))


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated p50, p95 and p99 latency per month and path."""
    return X.approx_latency_quantiles(logs_in(spark, folder))


def approx_top_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter paths per month with estimated counts."""
    return X.approx_top_endpoints(logs_in(spark, folder))


def sampled_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly hits per path from a one-percent sample."""
    return X.sampled_overview(logs_in(spark, folder))


def hourly_hits_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next day's hourly hits for busy paths."""
    return X.hourly_hits_forecast(logs_in(spark, folder))
