"""Splitting documents into overlapping word windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word separators: space, tab, line feed, carriage return, form feed, vertical tab.
WORD_SEPARATORS = r"[ \t\n\r\f\x0B]+"


def chunk_words(docs: DataFrame, id_col: str, text_col: str, size: int,
                overlap: int) -> DataFrame:
    """One row per window of up to ``size`` words, consecutive windows sharing ``overlap``.

    Window k starts at word k*(size-overlap); the last window is the first one
    reaching the final word.  Whole texts are split inside Spark's generated
    code; a document with no words gives no rows.
    """
    if not 0 <= overlap < size:
        raise ValueError("need 0 <= overlap < size")
    step = size - overlap
    words = F.filter(F.split(F.col(text_col), WORD_SEPARATORS, -1), lambda w: w != "")
    n = F.size("__words")
    n_chunks = F.when(n <= size, F.lit(1)).otherwise(
        F.ceil((n - F.lit(size)) / F.lit(step)).cast("int") + 1)
    with_words = docs.select(F.col(id_col), words.alias("__words")).filter(
        F.col("__words").isNotNull() & (n > 0))
    exploded = with_words.select(
        id_col, "__words",
        F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk_index"))
    chunk = F.slice("__words", F.col("chunk_index") * step + 1, F.lit(size))
    return exploded.select(
        id_col, F.col("chunk_index").cast("int").alias("chunk_index"),
        F.array_join(chunk, " ").alias("chunk_text"),
        F.size(chunk).cast("int").alias("n_words"))
