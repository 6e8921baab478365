"""Queries for resolving, validating and planning load requests before fetching."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartwright.operators import requests
from chartwright.plans.inputs import AS_OF, load_validated_requests
from chartwright.sources.tables import Tables

BASE_URL = "https://charts.example"


def request_resolution(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Resolve each request's chart name or alias to a chart, and its date keywords to dates."""
    tables = Tables(spark, data_dir)
    return requests.resolve_requests(tables.requests(), tables.catalog(), today)


def request_validation(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Return each request's errors and warnings from catalog, date and store validation."""
    validated = load_validated_requests(Tables(spark, data_dir), today)
    return validated.select("request_id", "error", "warning")


def chart_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely catalog matches for each unrecognized chart name in the requests."""
    tables = Tables(spark, data_dir)
    return requests.suggest_charts(tables.requests(), tables.catalog())


def page_manifest(
    spark: SparkSession, data_dir: str, today: date = AS_OF, base_url: str = BASE_URL
) -> DataFrame:
    """Build the fetch manifest of numbered weeks and page URLs for each valid request."""
    tables = Tables(spark, data_dir)
    return requests.page_manifest(
        load_validated_requests(tables, today), tables.charts(), base_url
    )


def load_coverage(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Report how much of each valid request's date range is already in the store."""
    tables = Tables(spark, data_dir)
    return requests.load_coverage(
        load_validated_requests(tables, today), tables.charts()
    )
