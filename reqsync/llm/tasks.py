"""Helpers for applying Arrow and NumPy functions to a column in chunks of bounded size."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reqsync.llm.arrays import lengths_to_offsets
from reqsync.llm.columns import with_struct_fields

# Intermediate arrays are tens of times larger than the input text.
CHUNK_SIZE = 2 << 20


class WorkerSingleton:
    """An object initialized lazily, once per Python worker, and reused across a job's tasks.

    `factory` and its arguments are broadcast, so their size must be bounded.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *args):
        payload = cloudpickle.dumps((factory, args))
        self._shared = spark.sparkContext.broadcast({"recipe": payload})

    def get(self):
        state = self._shared.value
        if "built" not in state:
            factory, args = pickle.loads(state["recipe"])
            state["built"] = factory(*args)
        return state["built"]


def chunk_slices(values: pa.Array, max_size: int | None = None) -> Iterator[slice]:
    """Yield slices of a string or list array, each covering at most `max_size` bytes or elements.

    `max_size` defaults to `CHUNK_SIZE`. An oversized value is never split and gets its own slice.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start, max_size = 0, max_size or CHUNK_SIZE
    while start < len(values):
        candidate_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = max(candidate_stop, start + 1)
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_batches(df: DataFrame, func: Callable, schema_ddl: str) -> DataFrame:
    """Apply `func` with `mapInArrow` and release unused memory at the end of each task."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema_ddl)


def sum_counts(
    df: DataFrame, input_col: Column, num_bins: int, factory: Callable
) -> np.ndarray:
    """Return the element-wise sum of count vectors over all chunks of `input_col`.

    `factory()` returns a callable that maps a chunk to `num_bins` integers. Each task emits at most
    one row per bin, and at most one row per bin is collected to the driver.
    """
    counter = WorkerSingleton(df.sparkSession, factory)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_bins, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch[0]):
                counts += counter.get()(batch[0][chunk])
        nonzero_bins = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_bins, "n": counts[nonzero_bins]})

    partial_counts_df = map_batches(
        df.select(input_col.alias("source")), count_partition, "cell long, n long"
    )
    totals_table = (
        partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(num_bins, np.int64)
    totals[totals_table["cell"].to_numpy()] = totals_table["n"].to_numpy()
    return totals


def with_arrow_columns(
    df: DataFrame, input_col: Column, schema_ddl: str, factory: Callable, *args
) -> DataFrame:
    """Add the columns in `schema_ddl`, computed from `input_col` by an Arrow UDF.

    `factory(*args)` returns a callable that takes a chunk of `input_col` as an Arrow array and
    returns one array per output column. Only `input_col` is sent to Python, and there is no shuffle.
    """
    transform = WorkerSingleton(df.sparkSession, factory, *args)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def compute_chunk(values: pa.Array) -> pa.Array:
        results = zip(transform.get()(values), fields, strict=True)
        arrays = [pa.array(result, field.type) for result, field in results]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            compute_chunk(batch[chunk])
            for batch in batches
            for chunk in chunk_slices(batch)
        )
        release_memory()

    # Mark the UDF nondeterministic so Spark doesn't inline it into a later filter and run it twice.
    return with_struct_fields(
        df, F.arrow_udf(compute, schema).asNondeterministic()(input_col)
    )
