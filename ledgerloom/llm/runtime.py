"""Corpus operator utilities for materialising tables and passing data to Python workers."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources.scratch import ScratchSpace

# Target text size per chunk for vectorised code, whose arrays are many times larger than the text.
CHUNK_BYTES = 1 << 20
ARROW_BATCH_BYTES = "8m"
RESULT_BATCH_ROWS = 1024
# A conservative lower bound on the number of objects in a worker's imported libraries.
_LIBRARY_OBJECTS = 10_000
_PRIMITIVE_TYPES = {pa.bool_(), pa.int32(), pa.int64(), pa.binary(), pa.string()}
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, ARROW_BATCH_BYTES)


class Workspace(ScratchSpace):
    """Scratch space that cleans up executor shuffle files after writing each table.

    Materialised tables are never recomputed, so a job's peak disk usage is that of its largest step.
    """

    def table(self, df: DataFrame, name: str | None = None) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_CLEANUP_SETTING)
        conf.set(_CLEANUP_SETTING, "true")
        try:
            return super().table(df, name)
        finally:
            conf.set(_CLEANUP_SETTING, previous_value)


def keep(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialise `df` for the lifetime of the session, so returned DataFrames can read from it."""
    return Workspace(df.sparkSession, compression).table(df)


def unique_column_name(df: DataFrame, *reserved: str) -> str:
    """Return a temporary column name that does not collide with existing or reserved names."""
    used_names = {name.lower() for name in (*df.columns, *reserved)}
    return next(name for n in count() if (name := f"_work{n}") not in used_names)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(rows: Iterable[tuple | dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def iter_chunks(texts: pa.Array, *other_arrays: pa.Array) -> Iterator[list[pa.Array]]:
    """Yield aligned slices of equal-length arrays, with about `CHUNK_BYTES` of `texts` in each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *starts, len(texts)]):
        yield [array[start:end] for array in (texts, *other_arrays)]


def freeze_worker_gc() -> None:
    """Freeze loaded objects once per Python worker so post-task garbage collection skips them."""
    if gc.get_freeze_count() < _LIBRARY_OBJECTS:
        gc.freeze()


def python_values(column: pa.Array) -> list:
    """Convert an array like `to_pylist`, but avoid creating an Arrow scalar for each value."""
    if column.null_count:
        non_null = iter(python_values(column.drop_null()))
        return [
            next(non_null) if valid else None
            for valid in python_values(column.is_valid())
        ]
    if column.type in _PRIMITIVE_TYPES:
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_list(column.type):
        values = python_values(column.flatten())
        sizes = python_values(column.value_lengths())
        return [
            values[start:end] for start, end in pairwise(accumulate(sizes, initial=0))
        ]
    if pa.types.is_struct(column.type):
        names = [field.name for field in column.type]
        return [
            dict(zip(names, row)) for row in zip(*map(python_values, column.flatten()))
        ]
    return column.to_pylist()


def iter_python_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting in chunks because Python objects use far more memory."""
    for batch in batches:
        chunk_rows = max(len(batch) * CHUNK_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), chunk_rows):
            yield from zip(*map(python_values, batch.slice(start, chunk_rows).columns))


def flat_map(df: DataFrame, func: Callable[..., Iterable], ddl: str) -> DataFrame:
    """Apply `func` to each row's values and flatten the results, using Arrow batches.

    Results are streamed, so one input row can produce any number of output rows.
    """
    schema = arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        results = (result for row in iter_python_rows(batches) for result in func(*row))
        while len(batch := to_record_batch(islice(results, RESULT_BATCH_ROWS), schema)):
            yield batch

    return df.mapInArrow(map_batches, ddl)


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Sequence], ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns declared in `ddl` by applying `func` to `inputs` as Arrow arrays.

    All other columns stay in the JVM.
    """
    schema = arrow_schema(ddl)
    tmp_col = unique_column_name(df, *schema.names)

    def compute_struct(*arrays: pa.Array) -> pa.Array:
        return pa.record_batch(list(func(*arrays)), schema).to_struct_array()

    # Use a generator to evaluate the UDF once; Spark inlines plain calls in filters and projections.
    result = F.explode_outer(
        F.array(F.arrow_udf(compute_struct, StructType.fromDDL(ddl))(*inputs))
    )
    fields = {field: F.col(tmp_col)[field] for field in schema.names}
    return df.withColumn(tmp_col, result).withColumns(fields).drop(tmp_col)
