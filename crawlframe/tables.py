"""Names and readers of the crawl tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRAWL_TABLES = (
    "site_configs", "page_fetches", "seen_details", "config_docs", "fetch_tasks",
    "fetch_results", "header_captures", "queue_messages", "queue_bindings",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder.

    Sets the session to keep the last value of a key that a JSON object repeats,
    as most JSON parsers do; without it, such texts would not count as JSON.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.parquet(table_path(folder, name))
