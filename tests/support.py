"""Helpers for building small synthetic tables and comparing results against plain SQL."""

import math
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from quotemill import schemas
from quotemill.plain_sql import plain_sql

NOW = datetime(2025, 6, 30, 18, 30)
ONE_MICROSECOND = timedelta(microseconds=1)

DATA_SET_TABLES = (
    schemas.API_RESPONSES,
    schemas.TRACKED_ASSETS,
    schemas.MARKET_BATCH,
    schemas.CANDLE_BATCH,
    schemas.SENTIMENT_BATCH,
    schemas.RAW_MARKET,
    *schemas.PROCESSED_TABLES,
    *schemas.LOG_TABLES,
)


def ago(**duration):
    return NOW - timedelta(**duration)


def snapshot(**changes):
    return {
        "coin_id": "bitcoin",
        "symbol": "BTC",
        "name": "Bitcoin",
        "price": "100",
        "market_cap": "1000",
        "volume": "10",
        "circulating_supply": "10",
        "price_change_24h": "1.5",
        "snapshot_time": NOW,
        "source": "coingecko",
        "processed_time": NOW,
        "created_at": NOW,
        "fetched_at": NOW,
        **changes,
    }


def candle(**changes):
    return {
        "symbol": "BTCUSDT",
        "open": "100",
        "high": "110",
        "low": "90",
        "close": "105",
        "volume": "7.5",
        "timestamp": NOW.replace(minute=0),
        "source": "binance",
        "processed_time": NOW,
        "fetched_at": NOW,
        **changes,
    }


def reading(**changes):
    return {
        "index_value": 62,
        "classification": "Greed",
        "timestamp": NOW,
        "source": "alternative_me",
        "processed_time": NOW,
        "fetched_at": NOW,
        **changes,
    }


def make_response(api_name, body, **changes):
    return {
        "api_name": api_name,
        "body": body,
        "status": "success",
        "fetched_at": NOW,
        **changes,
    }


def make_stage_entry(**changes):
    return {
        "run_id": "run",
        "stage": "load_raw",
        "status": "success",
        "rows_processed": 0,
        "rows_rejected": 0,
        "run_time": NOW,
        **changes,
    }


def make_api_call(**changes):
    return {"api_name": "fear_greed", "status": "success", "timestamp": NOW, **changes}


def make_arrow_table(spec, rows):
    """Build an Arrow table with the schema of ``spec``. IDs default to the 1-based row number."""

    def cast_value(value, data_type):
        if value is None:
            return None
        if isinstance(data_type, DecimalType):
            return Decimal(str(value))
        return str(value) if data_type == schemas.TEXT else value

    rows_with_ids = [
        {"id": n, "row_id": n, "response_id": n, **row} for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        [
            {
                name: cast_value(row.get(name), data_type)
                for name, data_type in spec.columns.items()
            }
            for row in rows_with_ids
        ],
        to_arrow_schema(spec.schema),
    )


def make_df(spark, spec, rows):
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def write_data_set(data_dir, rows_by_table):
    """Write each dataset table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for spec in DATA_SET_TABLES:
        table = make_arrow_table(spec, rows_by_table.get(spec, []))
        pq.write_table(table, Path(data_dir) / f"{spec.name}.parquet")
    return str(data_dir)


def values(df, *columns):
    """Collect and sort ``columns`` (default: all) as tuples, or as scalars if only one is given."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns or ["*"]).collect()), key=_nulls_first_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def run_sql(sql, data_dir):
    """Run a DuckDB query over a dataset and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert rows match in any order: doubles to nine significant digits, other values exactly."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    assert len(actual) == len(expected)
    float_indices = {
        i for row in expected for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row):
        return _nulls_first_key(
            value for i, value in enumerate(row) if i not in float_indices
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df, query, data_dir):
    columns, expected = run_sql(plain_sql(query), data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-14)
    return a == b
