"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from crawlframe.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back.

    Later steps then start from files that outlive any executor, are computed
    once, and have a known size by which Spark chooses its joins.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Write a table once, bucketed by a key, and read it back.

    Joins on the key then shuffle the other side only. ``df`` should come out of
    ``repartition(shuffle_partitions(spark), key)``, so that each task writes one file.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    (df.write.format("parquet").bucketBy(shuffle_partitions(spark), key)
     .option("path", run_folder(spark, name)).saveAsTable(table))
    return spark.table(table)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sample_rows(df: DataFrame, by: list[str], rows: int, total: int) -> list[Row]:
    """At most ``rows`` rows of a table of ``total`` rows, the same ones at every run.

    They are those with the lowest hashes of the columns ``by``. Higher hashes are
    left out before the sort, so the tasks together send about ``rows`` rows to the driver.
    """
    draw = F.xxhash64(*by)
    share = min(1.0, (1.2 * rows + 100) / max(total, 1))
    return df.where(draw <= F.lit(int(-(2**63) + share * (2**64 - 2048)))).orderBy(draw).limit(rows).collect()
