"""Queries for each stage of parsing raw responses into chart entries, plus fetch reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from chartwright.operators import pages
from chartwright.operators.requests import wanted_weeks
from chartwright.plans.inputs import AS_OF, load_validated_requests
from chartwright.schemas import WEEK_KEY
from chartwright.sources.page_files import land_pages, scan_pages
from chartwright.sources.scratch import scratch_path
from chartwright.sources.tables import Tables


def accepted_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one response per page: the first success within five attempts, otherwise the last."""
    return pages.accepted_responses(Tables(spark, data_dir).responses())


def page_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw position, title and credit text from each chart row on accepted pages."""
    tables = Tables(spark, data_dir)
    return pages.page_slots(tables.raw_pages(), tables.catalog())


def page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as complete, shell, bad_position, http_error or unknown_chart."""
    tables = Tables(spark, data_dir)
    return pages.page_status(
        pages.classify_responses(tables.raw_pages(), tables.catalog())
    )


def page_entries(spark: SparkSession, data_dir: str, legacy: bool = True) -> DataFrame:
    """Extract ranked entries from complete pages, stripping badges and fixing credit spacing."""
    tables = Tables(spark, data_dir)
    return pages.page_entries(
        pages.classify_responses(tables.raw_pages(), tables.catalog(), legacy)
    )


def fetch_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report responses, retries, throttling, duration and page outcomes per fetch run and chart."""
    return pages.fetch_run_report(
        Tables(spark, data_dir).responses(), page_status(spark, data_dir)
    )


def scan_landed_pages(
    spark: SparkSession,
    data_dir: str,
    today: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive each week's latest page as HTML and list the requested pages with their checksums."""
    tables = Tables(spark, data_dir)
    root = output_dir or scratch_path(spark, "pages")
    land_pages(pages.get_latest_bodies(tables.responses(), tables.catalog()), root)
    requested_weeks = wanted_weeks(
        load_validated_requests(tables, today), tables.charts()
    )
    return scan_pages(spark, root, requested_weeks).select(
        *WEEK_KEY,
        length("html").cast("bigint").alias("n_chars"),
        sha2("html", 256).alias("sha256")
    )
