"""Casting many columns at once, and lenient parses of text fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cast_columns(df: DataFrame, mapping: list[tuple[str, str, T.DataType]]) -> DataFrame:
    """Select ``(output, input, type)`` triples as renamed casts, in order."""
    return df.select(*[F.col(src).cast(dtype).alias(out) for out, src, dtype in mapping])


def to_bigint_lenient(text: Column) -> Column:
    """Whole-number text to bigint; ``1.0`` is accepted, ``1.5`` or ``abc`` give NULL."""
    as_dec = text.try_cast(T.DecimalType(38, 9))
    return F.when(as_dec == F.floor(as_dec), as_dec.try_cast(T.LongType()))
