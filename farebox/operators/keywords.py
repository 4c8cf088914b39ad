"""Finding the passages that best match the words of questions.

Questions are taken in blocks of bounded size.  Each block is matched with all passages where they
are read, as one product of matrices per batch: passages by terms, times terms by questions.  Only
the best passages of each batch leave a task, so passages are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weights of the ranking function: how fast repeats of a term saturate, and how much length counts.
SATURATION = 1.2
LENGTH_SHARE = 0.75
DECIMALS = 6
# Bounds of a block of questions, and of a matrix of passages by terms.
BLOCK_TERMS = 20_000
BLOCK_QUESTIONS = 500
MATRIX_CELLS = 4_000_000


def terms(text: Column | str) -> Column:
    """The runs of letters and digits of a text, lower-cased; a null text has none."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.transform(found, F.lower)


def weigh_terms(asked: DataFrame, split: DataFrame, n_passages: int) -> DataFrame:
    """``question, term, rarity`` of the questions' terms that any passage holds."""
    n = F.col("n")
    held = (split.select(F.explode(F.array_distinct("terms")).alias("term"))
            .groupBy("term").agg(F.count("*").alias("n")))
    return asked.join(held, "term").select(
        "question", "term", F.log(1 + (n_passages - n + 0.5) / (n + 0.5)).alias("rarity"))


def question_blocks(weighed: DataFrame) -> Iterator[pa.Table]:
    """The weighed terms, whole questions together, in blocks of about the sizes above."""
    size = weighed.agg(F.count("*").alias("terms"), F.count_distinct("question").alias("questions")).first()
    n = max(-(-size.terms // BLOCK_TERMS), -(-size.questions // BLOCK_QUESTIONS))
    for k in range(n):
        yield weighed.filter(F.pmod(F.xxhash64("question"), F.lit(n)) == k).toArrow()


def _matcher(block, mean_length: float, k: int):
    """The ``k`` best passages of every batch for each question of a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = block.value
        vocabulary, questions = (asked[c].combine_chunks().unique() for c in ("term", "question"))
        weights = np.zeros((len(vocabulary), len(questions)))
        weights[pc.index_in(asked["term"], vocabulary).to_numpy(),
                pc.index_in(asked["question"], questions).to_numpy()] = asked["rarity"].to_numpy()
        rows = max(1, MATRIX_CELLS // len(vocabulary))
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                scores = np.round(_gains(batch["terms"], vocabulary, mean_length) @ weights, DECIMALS)
                place = np.argsort(pc.sort_indices(batch.select(batch.schema.names[:-1]), sort_keys=[
                    (c, "ascending") for c in batch.schema.names[:-1]]).to_numpy())
                best = [(q, i) for q in range(len(questions)) for i in _best(scores[:, q], place, k)]
                question, passage = np.array(best, np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [questions.take(pa.array(question)), *[c.take(pa.array(passage)) for c in batch.columns[:-1]],
                     pa.array(scores[passage, question])], ["question", *batch.schema.names[:-1], "score"])
    return run


def _gains(words: pa.Array, vocabulary: pa.Array, mean_length: float) -> np.ndarray:
    """What each term adds to a passage's score, before its rarity.

    It grows with the term's occurrences, up to ``SATURATION + 1``, and shrinks with length.
    """
    length = pc.list_value_length(words).to_numpy()
    term = pc.fill_null(pc.index_in(words.flatten(), vocabulary), -1).to_numpy()
    cell = (np.repeat(np.arange(len(words)), length) * len(vocabulary) + term)[term >= 0]
    n = np.bincount(cell, minlength=len(words) * len(vocabulary)).reshape(len(words), -1)
    room = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length / mean_length)
    return (SATURATION + 1) * n / np.maximum(n + room[:, None], 1e-9)


def _best(scores: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest positive scores; ties go to the smaller place."""
    floor = np.partition(scores, -k)[-k] if len(scores) > k else 0
    able = np.flatnonzero((scores >= floor) & (scores > 0))
    return able[np.lexsort((place[able], -scores[able]))][:k]


def top_k_by_words(questions: DataFrame, passages: DataFrame, key: list[str], text_col: str, k: int) -> DataFrame:
    """``question, key, score, rank`` of the ``k`` passages that match each question's words best.

    ``questions`` has ``question, text``; equal questions are pooled.  Ties go to the smaller key.
    A question whose words no passage holds has no rows.
    """
    context = passages.sparkSession.sparkContext
    split = passages.select(*key, terms(text_col).alias("terms"))
    known = split.agg(F.count("*").alias("n"), F.avg(F.size("terms")).alias("mean_length")).first()
    asked = questions.select("question", F.explode(terms("text")).alias("term")).distinct()
    weighed = weigh_terms(asked, split, known.n).checkpoint()
    types = dict(passages.dtypes) | {"question": dict(questions.dtypes)["question"], "score": "double"}
    schema = ", ".join(f"{c} {types[c]}" for c in ["question", *key, "score"])
    found = [split.mapInArrow(_matcher(context.broadcast(block), known.mean_length, k), schema)
             for block in question_blocks(weighed)]
    best = reduce(DataFrame.unionByName, found) if found else passages.sparkSession.createDataFrame([], schema)
    order = Window.partitionBy("question").orderBy(F.desc("score"), *key)
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
