"""Run a function over a text column in Arrow batches, keeping the other columns.

Batches are cut into slices of bounded size before the function sees them, so
a run of very long documents never sits in a Python worker at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_ROWS = 1024
SLICE_BYTES = 8 << 20

# What Spark treats as white space in these operators: space and \t \n \v \f \r.
WHITE = b" \t\n\x0b\x0c\r"


def bytes_of(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null becomes the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` so that each part has few rows and few bytes of ``column``, texts or lists of integers (one row at least)."""
    values = batch.column(column)
    lists = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if lists else pc.binary_length(values.cast(pa.binary()))
    sizes = pc.fill_null(pc.multiply(lengths, 4 if lists else 1), 0).to_pylist()
    start = total = 0
    for i, n in enumerate(sizes):
        if i > start and (i - start >= SLICE_ROWS or total + n > most_bytes):
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if batch.num_rows > start:
        yield batch.slice(start)


def add_columns(
    df: DataFrame,
    column: str,
    added: str,
    function: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    most_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed from slices by ``function``.

    A column of ``df`` with the name of an added one is replaced, in its place.
    """
    new = T.StructType.fromDDL(added)
    fields = [new[f.name] if f.name in new.names else f for f in df.schema]
    fields += [f for f in new if f.name not in df.columns]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, most_bytes):
                made = function(part)
                yield pa.RecordBatch.from_arrays(
                    [made[n] if n in made else part.column(n) for n in names], names=names
                )

    return df.mapInArrow(run, T.StructType(fields))


def make_rows(
    df: DataFrame,
    column: str,
    schema: str,
    function: Callable[[pa.RecordBatch], dict[str, pa.Array]],
) -> DataFrame:
    """New rows, as many as ``function`` makes from each slice of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield pa.RecordBatch.from_pydict(function(part))

    return df.mapInArrow(run, schema)
