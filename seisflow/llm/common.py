"""Shared pieces of the corpus operators: words, scratch tables, Arrow text access.

Operators keep the caller's columns in one struct while they work, so an
input column may carry any name; where an operator adds a column that the
input already has, the operator's value replaces it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow.session import stored  # shared with the operators of this package

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Text handled at once inside a task.
BATCH_BYTES = 1 << 20


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def pack(df: DataFrame, *columns: Column, keep: list[str] | None = None) -> DataFrame:
    """The input row (or its columns ``keep``) as the struct ``row`` beside computed columns."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in keep or df.columns]).alias("row"), *columns)


def unpack(df: DataFrame, names: list[str], **added: Column) -> DataFrame:
    """The packed input columns ``names`` with ``added`` columns, which replace equal names."""
    kept = [F.col("row").getField(c).alias(c) for c in names if c not in added]
    return df.select(*kept, *[v.alias(k) for k, v in added.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body).getItem(0)


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    space = "\\x20\\x09-\\x0D"
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), f"^[{space}]+|[{space}]+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{space}]+"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def map_text(docs: DataFrame, added: str, values: Callable[[pa.Array], list[pa.Array]],
             keep: list[str] | None = None) -> DataFrame:
    """Add columns that a function computes from the ``text`` column, as Arrow arrays.

    ``added`` is their schema in DDL form; ``values`` receives the texts of a few
    megabytes of rows at a time.  Other columns pass through unseen.
    """
    names = keep if keep is not None else docs.columns
    carried = [*names, *({"text"} - set(names))]
    packed = pack(docs, keep=carried)
    new = T.StructType.fromDDL(added)
    schema = T.StructType([*packed.schema.fields, *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, lambda b: pc.struct_field(b.column(0), "text")):
            arrays = values(pc.struct_field(batch.column(0), "text"))
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=schema.names)

    return unpack(packed.mapInArrow(run, schema), names, **{f.name: F.col(f.name) for f in new.fields})


def small_batches(batches: Iterator[pa.RecordBatch],
                  column: Callable[[pa.RecordBatch], pa.Array]) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``BATCH_BYTES`` of the given column."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = np.diff(text_bytes(column(batch))[1])
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            limit = (ends[start - 1] if start else 0) + BATCH_BYTES
            stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _plain(column: pa.Array) -> pa.Array:
    """A null-free string or binary array with 64-bit offsets."""
    kind = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) \
        else pa.large_string()
    return column.cast(kind).fill_null(b"" if kind == pa.large_binary() else "")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array in a row, and the offsets of its values."""
    array = _plain(column)
    if len(array) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]
