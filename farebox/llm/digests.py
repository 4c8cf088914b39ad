"""Document fingerprints from improbable features, compared by their overlap.

A feature is a window of 64 bytes.  Its entropy class is rare or common in the
corpus; within every 64 neighbouring windows the rarest wins, and windows that win
often enough are the text's features.  They go into Bloom filters of 2048 bits, a new
filter starting after 160 features.  Two fingerprints are compared filter by filter:
the shared bits, beyond those that chance would give, as a share of the possible ones.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import id_and_text, read_table, text_job

WINDOW = 64
CLASSES = 1001
# Windows below this entropy class are mostly one repeated character and tell nothing.
LEAST_CLASS = 100
LEAST_WINS = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
CHANCE_SHARE = 0.3
_NEVER = np.int64(CLASSES + 1)
_MAX_BUFFER = 262_144

# What one more occurrence of a byte adds to the sum of n*log2(n) over a window, as integers, so
# that sums are exact wherever a text stands in a buffer.
_N = np.arange(WINDOW + 2, dtype=float)
_TERMS = _N * np.log2(np.maximum(_N, 1))
_ADDED = np.concatenate(([0], np.round(np.diff(_TERMS) * (1 << 20)))).astype(np.int64)
_FULL = np.int64(round(_TERMS[WINDOW] * (1 << 20)))


def buffers(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into buffers, each text between 64 values that no byte has.

    Yields the buffer with the first and last position of each of its texts.
    """
    gap = np.arange(256, 256 + WINDOW, dtype=np.uint16)
    parts, starts, stops, size = [gap], [], [], WINDOW
    for text in texts:
        starts.append(size)
        parts += [np.frombuffer(text, np.uint8).astype(np.uint16), gap]
        stops.append(size + len(text))
        size += len(text) + WINDOW
        if size > _MAX_BUFFER:
            yield np.concatenate(parts), np.array(starts), np.array(stops)
            parts, starts, stops, size = [gap], [], [], WINDOW
    if starts:
        yield np.concatenate(parts), np.array(starts), np.array(stops)


def entropy_classes(x: np.ndarray) -> np.ndarray:
    """Entropy of the window starting at every position but the last 63, from 0 to 1000."""
    before = np.zeros(len(x), np.uint8)
    after = np.zeros(len(x), np.uint8)
    for d in range(1, WINDOW):
        same = (x[d:] == x[:-d]).view(np.uint8)
        before[d:] += same
        after[:-d] += same
    change = _ADDED[before[WINDOW:] + 1] - _ADDED[after[:-WINDOW] + 1]
    repeated = np.concatenate(([0], np.cumsum(change)))
    return ((_FULL - repeated) * (CLASSES - 1) // _FULL).astype(np.int64)


def class_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """How many windows of all texts fall into each entropy class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for x, starts, stops in buffers(batch["text"].cast(pa.binary()).to_pylist()):
                classes = entropy_classes(x)
                counts += np.bincount(classes[_inside(x, starts, stops)], minlength=CLASSES)
        yield pa.record_batch({"class": pa.array(range(CLASSES), pa.int32()), "n": pa.array(counts)})

    rows = id_and_text(docs, id_col, text_col).mapInArrow(run, "class int, n long") \
        .groupBy("class").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(CLASSES, np.int64)
    for r in rows:
        counts[r["class"]] = r["n"]
    return counts


def class_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank of each entropy class, the rarest first; classes that tell nothing never win."""
    ranks = np.empty(CLASSES, np.int64)
    ranks[np.lexsort((np.arange(CLASSES), counts))] = np.arange(CLASSES)
    ranks[:LEAST_CLASS] = _NEVER
    return ranks


def _inside(x: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which windows lie wholly in one text."""
    edge = np.zeros(len(x) + 1, np.int64)
    long = stops - starts >= WINDOW
    np.add.at(edge, starts[long], 1)
    np.add.at(edge, stops[long] - WINDOW + 1, -1)
    return np.cumsum(edge)[:len(x) - WINDOW + 1] > 0


def features(x: np.ndarray, starts: np.ndarray, stops: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Positions of the windows that are the rarest of their 64 neighbours often enough."""
    rank = np.where(_inside(x, starts, stops), ranks[entropy_classes(x)], _NEVER)
    best = np.concatenate((np.full(WINDOW, _NEVER), rank, np.full(WINDOW, _NEVER)))
    best = (best << 32) | np.arange(len(best))
    for step in (1, 2, 4, 8, 16, 32):
        best = np.minimum(best[:-step], best[step:])
    winners = (best & 0xFFFFFFFF)[best >> 32 < _NEVER] - WINDOW
    return np.flatnonzero(np.bincount(winners, minlength=1) >= LEAST_WINS)


def _hashes(windows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every row of 64 bytes."""
    h = np.full(len(windows), 0x9E3779B97F4A7C15, np.uint64)
    for word in np.ascontiguousarray(windows).view(np.uint64).T:
        h = (h ^ word) * np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
    return h


def _short_features(text: np.ndarray) -> np.ndarray:
    """A hash of every eight bytes in a row; a shorter text is filled up with zeros."""
    padded = np.pad(text, (0, max(0, 8 - len(text))))
    runs = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8))
    return _hashes(np.pad(runs, ((0, 0), (0, WINDOW - 8))))


def digests(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """The chained filters of each text, one row of 256 bytes per filter.

    A text too short for choosing among windows, or without a telling one, gives all its runs of
    eight bytes; an empty text has no filter.
    """
    found = []
    for x, starts, stops in buffers(texts):
        at = features(x, starts, stops, ranks)
        narrow = x.astype(np.uint8)
        hashes = _hashes(narrow[at[:, None] + np.arange(WINDOW)])
        for start, stop, a, b in zip(starts, stops, np.searchsorted(at, starts), np.searchsorted(at, stops)):
            own = hashes[a:b]
            if stop > start and (not len(own) or stop - start < 2 * WINDOW):
                own = _short_features(narrow[start:stop])
            own = own[np.sort(np.unique(own, return_index=True)[1])]
            bits = np.zeros((-(-len(own) // FILTER_FEATURES), FILTER_BITS), np.uint8)
            row = np.arange(len(own)) // FILTER_FEATURES
            for k in range(BITS_PER_FEATURE):
                bits[row, (own >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = 1
            found.append(np.packbits(bits, axis=1))
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Mean over the shorter chain's filters of the best normalised overlap with the other's."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    a, b = a.view(np.uint64), b.view(np.uint64)
    size_a, size_b = (np.bitwise_count(f).sum(1, dtype=np.int64) for f in (a, b))
    shared = np.array([np.bitwise_count(b & f).sum(1, dtype=np.int64) for f in a])
    most = np.minimum(size_a[:, None], size_b)
    chance = size_a[:, None] * size_b / FILTER_BITS
    floor = chance + CHANCE_SHARE * (most - chance)
    return float(np.clip((shared - floor) / np.maximum(most - floor, 1e-9), 0, 1).max(1).mean())


def with_successors(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` in partitions by ascending id, each ending with the next one's first row.

    Rows so repeated have ``own`` false.  The last partition ends with the very first row.
    The ids are split at sampled quantiles, and each text is shuffled once.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = docs.approxQuantile("doc_id", [k / n for k in range(1, n)], 0.25 / n)
    cuts = np.array(sorted(set(quantiles)))

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="right").astype(np.int32))

    firsts = {r.part: r.first for r in docs.select("doc_id", part_of("doc_id").alias("part"))
              .groupBy("part").agg(F.min("doc_id").alias("first")).collect()}
    parts = sorted(firsts)
    before = {firsts[p]: parts[i - 1] for i, p in enumerate(parts)}
    own = docs.select("doc_id", "text", part_of("doc_id").alias("part"), F.lit(True).alias("own"))
    ends = spark.createDataFrame([(i, int(p)) for i, p in before.items()], "doc_id long, part int")
    ends = docs.join(F.broadcast(ends), "doc_id").select("doc_id", "text", "part", F.lit(False))
    return own.union(ends).repartitionById(max(parts, default=0) + 1, "part") \
        .sortWithinPartitions(F.desc("own"), "doc_id").select("doc_id", "text", "own")


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as many first characters of the next."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def compare_with_successors(docs: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Fingerprint every text, its edited form, and compare it with that and the next text.

    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``.  The text after the last is the first.  Rows without an id are left out.
    """
    docs = id_and_text(docs, id_col, text_col).filter("doc_id is not null")
    ranks = class_ranks(class_counts(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[int, str, np.ndarray] | None = None
        for batch in batches:
            texts = batch["text"].to_pylist()
            rows = list(zip(batch["doc_id"].to_pylist(), texts,
                            digests([t.encode() for t in texts], ranks)))
            rows = [held, *rows] if held else rows
            held = rows[-1]
            changed = [edited(a[1], b[1]).encode() for a, b in zip(rows, rows[1:])]
            theirs = digests(changed, ranks)
            yield pa.record_batch({
                "doc_id": pa.array([r[0] for r in rows[:-1]], pa.int64()),
                "n_chars": pa.array([len(r[1]) for r in rows[:-1]], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(c).hexdigest() for c in changed], pa.string()),
                "fingerprint": pa.array([printed(r[2]) for r in rows[:-1]], pa.string()),
                "edited_fingerprint": pa.array(map(printed, theirs), pa.string()),
                "near_edited": pa.array([likeness(r[2], t) for r, t in zip(rows, theirs)], pa.float64()),
                "near_next": pa.array([likeness(a[2], b[2]) for a, b in zip(rows, rows[1:])],
                                      pa.float64())})

    return with_successors(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")


def printed(digest: np.ndarray) -> str:
    """The filters as text."""
    return base64.b64encode(digest.tobytes()).decode()


@text_job
def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, and their likeness to an edited copy and the next document."""
    return compare_with_successors(read_table(spark, data_dir, "documents"))
