"""Detect schema drift in a feed, since renamed or retyped fields silently parse as null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.sources.payloads import MARKET_API, MARKET_FIELDS, Endpoint

# Maps the prefix of a Spark variant type name to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Return counts and first/last seen times per market feed field and JSON type.

    Fields that the loads rely on are flagged as ``expected``. An expected field that is missing
    from an object is counted under the type ``absent``.
    """
    expected = list(MARKET_FIELDS.values())
    items_df = Endpoint(MARKET_API.api_name, "map<string, variant>").items(responses)
    fields = F.transform(
        F.array_union(F.map_keys("item"), F.lit(expected)),
        lambda name: F.struct(
            name.alias("field_name"), _json_type(F.col("item")[name]).alias("json_type")
        ),
    )
    return (
        items_df.select("fetched_at", F.inline(fields))
        .groupBy(
            "field_name",
            "json_type",
            F.col("field_name").isin(expected).alias("expected"),
        )
        .agg(
            F.count("*").alias("occurrences"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _json_type(value: Column) -> Column:
    type_map = F.create_map(
        *[F.lit(text) for pair in _JSON_TYPES.items() for text in pair]
    )
    mapped_type = type_map[F.substring(F.schema_of_variant(value), 1, 3)]
    return F.when(value.isNull(), "absent").otherwise(
        F.coalesce(mapped_type, F.lit("number"))
    )
