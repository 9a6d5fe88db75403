"""A JSON Lines archive of captured responses, partitioned by feed and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.sources.files import Location

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_PARTITION_COLUMNS = ["api_name", "fetch_date"]


def archive_responses(
    responses: DataFrame, archive_dir: str, compression: str = "gzip"
) -> None:
    """Append responses that are not yet archived, regardless of status or body.

    The archive is append-only, so a late-arriving response cannot overwrite its partition, and
    retries or reruns write only the missing responses.
    """
    spark = responses.sparkSession
    new_responses = responses.withColumn("fetch_date", F.to_date("fetched_at"))
    if Location(spark, archive_dir).names():
        min_date, max_date = new_responses.agg(
            F.min("fetch_date"), F.max("fetch_date")
        ).first()
        archived = read_archive(spark, archive_dir).filter(
            F.col("fetch_date").between(min_date, max_date)
        )
        new_responses = new_responses.join(
            archived.select("response_id"), "response_id", "anti"
        )
    (
        new_responses.hint("rebalance", *_PARTITION_COLUMNS)
        .write.partitionBy(*_PARTITION_COLUMNS)
        .options(compression=compression, **_JSON_OPTIONS)
        .json(archive_dir, mode="append")
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archived responses, including the ``fetch_date`` partition column."""
    schema = schemas.API_RESPONSES.schema.add("fetch_date", schemas.DATE)
    return (
        spark.read.schema(schema)
        .options(**_JSON_OPTIONS)
        .json(archive_dir)
        .select(*schema.names)
    )


def archive_inventory(responses: DataFrame) -> DataFrame:
    """Return control totals per feed and day for reconciling an archive with its source."""
    return responses.groupBy(
        "api_name", F.to_date("fetched_at").alias("fetch_date")
    ).agg(
        F.count("*").alias("responses"),
        F.count_if(F.isnull("body")).alias("null_bodies"),
        F.count_if(F.col("body") == "").alias("empty_bodies"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).alias("body_bytes"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
