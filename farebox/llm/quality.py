"""Document quality from compression: how much better does a text fit good text than bad?

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad.  A text is compressed with each, in short pieces so that the
dictionary counts up to its end.  The difference of the two sizes, divided by
their sum, says which kind it resembles; how far it shrinks at all tells apart
texts that only repeat themselves.  A logistic curve fitted on other labelled
texts turns both into a probability.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import id_and_text, read_table, text_job

# Labelled text used per class, at most: half of it builds the dictionary, half fits the curve.
SAMPLE_BYTES = 8_000_000
SAMPLE_DOCS = 4_000
DICTIONARY_BYTES = 112_640
PIECE_BYTES = 1024
LEVEL = 3
GOOD_FROM = 0.3


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries and the calibration curve; small enough to travel with a task."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is good."""
        x = np.array([measures(self.good, self.bad, t) for t in texts], float).reshape(-1, 2)
        return _probability(x, np.array(self.weights))


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=LEVEL, write_content_size=False, write_dict_id=False,
        dict_data=zstandard.ZstdCompressionDict(dictionary))


def pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def measures(good: bytes, bad: bytes, text: bytes) -> tuple[float, float]:
    """Normalised difference of a text's sizes under the two dictionaries, and log of how far
    it shrinks; an empty text gives two zeros."""
    if not text:
        return 0.0, 0.0
    with_good, with_bad = (sum(len(_compressor(d).compress(p)) for p in pieces(text))
                           for d in (good, bad))
    both = with_bad + with_good
    return (with_bad - with_good) / both, float(np.log(both / (2 * len(text))))


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, ...]:
    """Weights and offset of a logistic curve through (x, y), by Newton's method."""
    columns = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(columns.shape[1])
    for _ in range(steps):
        p = _probability(x, weights)
        gradient = columns.T @ (p - y) + 1e-3 * weights
        curvature = columns.T @ (columns * (p * (1 - p))[:, None]) + 1e-3 * np.eye(len(weights))
        weights = weights - np.linalg.solve(curvature, gradient)
    return tuple(weights.tolist())


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS,
                    sample_bytes: int = SAMPLE_BYTES) -> dict[int, list[bytes]]:
    """Whole labelled texts per class, in a fixed random order, within the two bounds.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, quality`` (1 good, 0 bad).
    """
    texts = {}
    for quality in (0, 1):
        chosen = labels.filter(F.col("quality") == quality).select("doc_id").distinct() \
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
        ids = [r.doc_id for r in chosen.collect()]
        rows = docs.filter(F.col("doc_id").isin(ids)) if ids else docs.limit(0)
        sized = rows.select("doc_id", F.octet_length("text").alias("size")).collect()
        size, within, used = {r.doc_id: r["size"] for r in sized}, [], 0
        for i in ids:
            if i in size and used + size[i] <= sample_bytes:
                within.append(i)
                used += size[i]
        rows = docs.filter(F.col("doc_id").isin(within)).collect() if within else []
        by_id = {r.doc_id: r.text.encode() for r in rows}
        texts[quality] = [by_id[i] for i in within]
    return texts


def build_dictionary(texts: list[bytes]) -> bytes:
    """A zstandard dictionary of the texts; of few or tiny texts, their plain content."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, [p for t in texts for p in pieces(t)]).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-DICTIONARY_BYTES:] or b"\n" * 8


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
          text_col: str = "text") -> QualityModel:
    """Build the dictionaries and the curve from a bounded sample of labelled documents.

    Without labels of both classes every text scores the share of good labels (one
    half if there are none).
    """
    texts = labelled_sample(id_and_text(docs, id_col, text_col), labels)
    bad, good = texts[0], texts[1]
    dictionaries = build_dictionary(good[::2]), build_dictionary(bad[::2])
    rest = [(t, y) for y in (0, 1) for t in texts[y][1::2]]
    if len({y for _, y in rest}) < 2:
        share = (len(good) + 1) / (len(good) + len(bad) + 2)
        return QualityModel(*dictionaries, (0.0, 0.0, float(np.log(share / (1 - share)))))
    x = np.array([measures(*dictionaries, t) for t, _ in rest])
    return QualityModel(*dictionaries, fit_curve(x, np.array([y for _, y in rest], float)))


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``doc_id, score``: the probability that each document is good."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(
                model.scores(batch["text"].cast(pa.binary()).to_pylist()))})

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text",
              good_from: float = GOOD_FROM) -> DataFrame:
    """The documents that score ``good_from`` or more, with all their columns.

    Only the text goes to Python and only the decision comes back.
    """
    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.cast(pa.binary()).to_pylist()) >= good_from)

    return docs.filter(good(F.coalesce(F.col(text_col), F.lit(""))))


def is_held_out(id_col: str = "doc_id"):
    """True for the fifth of documents whose labels the model never sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


@text_job
def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document, learnt from the labels not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return score(docs, train(docs, labels)).select(
        "doc_id", is_held_out().alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
