"""Shared helpers for exchanging texts and results with Python workers through Arrow."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# The UTF-8 bytes of the ``text`` column, with null treated as empty.
TEXT_BYTES = "coalesce(binary(text), X'')"
# A 128-bit content hash, used as the shuffle key in place of the full text.
TEXT_KEY = f"unhex(left(sha2({TEXT_BYTES}, 256), 32))"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_SLICE = 256
_BLOCK_BYTES = 1 << 20
_WHITESPACE_PATTERN = re.compile(rb"\s")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The JVM and Python both keep buffers several times the batch size, and idle workers do not release theirs.
    With Spark's default of 64 MB, this exceeds the executor's memory overhead.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def _to_python_values(column: pa.Array) -> list:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return [
            item.values.to_numpy(zero_copy_only=False) if item.is_valid else None
            for item in column
        ]
    return column.to_pylist()


def _iter_row_slices(columns: Iterable[pa.Array]) -> Iterator[Iterator[tuple]]:
    columns = list(columns)
    for start in range(0, len(columns[0]), _ROWS_PER_SLICE):
        yield zip(
            *(
                _to_python_values(column.slice(start, _ROWS_PER_SLICE))
                for column in columns
            )
        )


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as tuples, converting one slice at a time. Numeric arrays become NumPy arrays."""
    for batch in batches:
        for rows in _iter_row_slices(batch.columns):
            yield from rows


def apply_row_udf(func: Callable, result_type: str, *expressions: str) -> Column:
    """Return a column that applies ``func`` row by row to the SQL ``expressions`` using an Arrow UDF."""
    use_small_batches(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in _iter_row_slices(batch if len(expressions) > 1 else [batch]):
                yield pa.array([func(*row) for row in rows], arrow_type)

    # Mark the UDF nondeterministic so the optimiser does not duplicate it in every filter and column that uses it.
    udf = arrow_udf(apply, spark_type).asNondeterministic()
    return udf(*map(expr, expressions))


def map_records(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which takes an iterator of rows and yields any number of small rows."""
    use_small_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(func(iter_records(batches)), 16 * _ROWS_PER_SLICE):
            yield pa.record_batch(list(zip(*results)), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def split_text_blocks(text: bytes) -> Iterator[bytes]:
    """Split ``text`` at whitespace into blocks of about a megabyte, to keep word lists small."""
    start = 0
    while start < len(text):
        whitespace_match = _WHITESPACE_PATTERN.search(text, start + _BLOCK_BYTES)
        stop = whitespace_match.end() if whitespace_match else len(text)
        yield text[start:stop]
        start = stop


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values. Use ``mix_hash(a) + b`` to hash two arrays element-wise."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed
