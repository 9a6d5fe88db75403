"""Helpers for applying per-row functions to Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_ROWS_PER_DECODE_BATCH = 256
_ROWS_PER_OUTPUT_BATCH = 16_384


def struct_udf(func: Callable[..., tuple], schema_ddl: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row and returns a ``schema_ddl`` struct."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (func(*values) for values in _iter_rows(columns))
        arrays = [
            pa.array(chunk, arrow_type)
            for chunk in _iter_chunks(results, _ROWS_PER_DECODE_BATCH)
        ]
        return pa.chunked_array(arrays, arrow_type).combine_chunks()

    return F.arrow_udf(apply, schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each row of ``df`` and flatten the results into ``schema_ddl`` rows."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (values for batch in batches for values in _iter_rows(batch.columns))
        results = (row for values in inputs for row in func(*values))
        for chunk in _iter_chunks(results, _ROWS_PER_OUTPUT_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return df.mapInArrow(apply, schema)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` is under ``size_bytes`` in each, excluding its last value."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        starts = np.unique(
            (lengths.cumsum() - lengths) // size_bytes, return_index=True
        )[1].tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:end]


def _iter_rows(columns: list[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), _ROWS_PER_DECODE_BATCH):
        yield from zip(
            *(
                column.slice(start, _ROWS_PER_DECODE_BATCH).to_pylist()
                for column in columns
            )
        )


def _iter_chunks(items: Iterator, size: int) -> Iterator[list]:
    while chunk := list(islice(items, size)):
        yield chunk
