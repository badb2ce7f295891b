"""Helpers for adding computed columns with Arrow UDFs that process input in chunks of bounded size."""

import ctypes
import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wallchart.llm.columns import with_struct_fields
from wallchart.llm.ragged import run_offsets

CHUNK_SIZE = 1 << 20
# Fixed overhead added to each row's size, so that chunks of very short texts are also bounded.
_ROW_OVERHEAD = 64


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle, like task functions, so executors can load it without this package."""

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size to all workers. Only access the broadcast's ``value`` inside tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def pieces(row_sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices. A slice may exceed ``chunk_size``, but by less than its first row's size."""
    offsets = run_offsets(np.cumsum(row_sizes, dtype=np.int64) // chunk_size).tolist()
    return map(slice, offsets, offsets[1:])


def split_values(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Split a string or list array into chunks of about ``chunk_size`` bytes or items, keeping each value intact."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return (
        values[chunk]
        for chunk in pieces(
            length_fn(values).fill_null(0).to_numpy() + _ROW_OVERHEAD, chunk_size
        )
    )


def gathered(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches of narrow rows until they reach ``target_bytes``. Never yields an empty batch."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def add_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Sequence[Any]],
    output_ddl: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in ``output_ddl``. ``compute_fn`` maps a chunk of ``input_col`` to one array per output column.

    Only ``input_col`` is serialized to Python, so other columns may have any type and column pruning still applies.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in split_values(batch, chunk_size):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(compute_fn(chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        release_memory()

    return with_struct_fields(df, compute_columns(input_col))
