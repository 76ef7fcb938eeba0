"""Column expressions and Arrow helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_DIGITS = "^-?[0-9]+$"
#: Enough for the position of any word, as a text has at most 2 GB.
POSITION_BITS = 30


def crc32_remainder(column: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of an id written as decimal text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus


def row_key(id_column: str, text_column: str) -> Column:
    """The row's id, or for a null id a number from the upper quarter of the longs made from its text.

    Rows without an id stay distinguishable by their text, and never win a
    smallest-id choice against a row that has one.
    """
    surrogate = F.shiftrightunsigned(F.xxhash64(F.col(text_column)), 2) + F.lit(1 << 62)
    return F.coalesce(F.col(id_column).cast("long"), surrogate)


def new_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as it takes for no column of ``df`` to be called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def at_position(value: Column, position: Column) -> Column:
    """A hash's top 34 bits and a position in one long: sorting these is many times faster than sorting structs."""
    return value.bitwiseAND(F.lit(-1 << POSITION_BITS)).bitwiseOR(position.cast("long"))


def hash_of(item: Column) -> Column:
    return F.shiftright(item, POSITION_BITS)


def position_of(item: Column) -> Column:
    return item.bitwiseAND(F.lit((1 << POSITION_BITS) - 1))


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``; batches are bounded by Spark's batch settings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = fn(batch)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)


def as_bytes(column: pa.Array) -> list[bytes]:
    """Values of a binary Arrow column, null as empty."""
    return [v or b"" for v in column.to_pylist()]
