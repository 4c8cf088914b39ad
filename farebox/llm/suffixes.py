"""Removing long byte strings that occur more than once, with a sampled suffix array.

A string of 400 bytes that starts at two places is found through its anchor: among its
first positions the one whose next eight bytes hash lowest.  Equal strings have their
anchors at the same offset, so only suffixes that start at anchors are sorted, about one
in 170.

1. Suffixes are dealt into ranges of their leading bytes, at splitters taken from a sample
   of the documents; equal suffixes may fall on both sides of a splitter, so a frequent
   passage spreads over several ranges.  Every range is sorted by multikey quicksort and
   neighbours are compared.  An anchor whose surroundings all occur again is settled here.
   One that shares only its suffix, or stands at the edge of a range, stays open.
2. For open anchors every 400-byte string around them is compared by its 64-bit hash.
3. The repeated stretches are cut out of each document.

Texts cross the network compressed, and no step gathers more than one range or document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import id_and_text, read_table, text_job, written

LENGTH = 400
LEADING = 64
SPLITTER_DOCS = 2000
SPLITTER_SUFFIXES = 50_000
# Strings around an open anchor travel in blocks of neighbours.
BLOCK = 32
_BUFFER = 1_000_000

SETTLED, OPEN, EXAMPLE = 0, 1, 2

_ODD = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(0).integers(0, 2**64, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class StretchHashes:
    """Hashes of any stretch of a buffer, equal for equal bytes."""

    def __init__(self, x: np.ndarray) -> None:
        powers = np.full(len(x) + 1, _ODD, np.uint64)
        inverses = np.full(len(x) + 1, pow(_ODD, -1, 2**64), np.uint64)
        powers[0] = inverses[0] = 1
        self.inverses = np.cumprod(inverses)
        terms = _BYTE_VALUES[x] * np.cumprod(powers)[:-1]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.inverses[start])


def lowest_in_window(x: np.ndarray, window: int) -> np.ndarray:
    """For every start, the first position in the next ``window`` whose eight bytes hash lowest."""
    padded = np.concatenate((x, np.zeros(7, np.uint8)))
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view(np.uint64)
    bits = np.uint64(len(x).bit_length())
    best = (mix(words.ravel()) >> bits << bits) | np.arange(len(x), dtype=np.uint64)
    step = 1
    while step * 2 <= window:
        best = np.minimum(best[:-step], best[step:])
        step *= 2
    if window > step:
        best = np.minimum(best[:step - window], best[window - step:])
    return (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def anchors(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors of buffers of texts: text number, position, first and last start of the strings
    that choose it, hash of all their bytes, and the leading bytes of its suffix."""
    number = 0
    while number < len(texts):
        first, size, starts = number, 0, []
        while number < len(texts) and (size < _BUFFER or not starts):
            starts.append(size)
            size += len(texts[number])
            number += 1
        begin = np.array(starts)
        x = np.frombuffer(b"".join(texts[first:number]), np.uint8)
        stops = np.append(begin[1:], size)
        long = stops - begin >= LENGTH
        if not long.any():
            continue
        edge = np.zeros(size + 1, np.int64)
        np.add.at(edge, begin[long], 1)
        np.add.at(edge, stops[long] - LENGTH + 1, -1)
        start = np.flatnonzero(np.cumsum(edge)[:-1] > 0)
        at = lowest_in_window(x, LENGTH - LEADING + 1)[start]
        new = np.flatnonzero((np.diff(at) != 0) | (np.diff(start) != 1)) + 1
        low = start[np.concatenate(([0], new))]
        high = start[np.concatenate((new - 1, [len(start) - 1]))]
        at = at[np.concatenate(([0], new))]
        around = StretchHashes(x).of(low, high + LENGTH) ^ mix((at - low).astype(np.uint64))
        text = np.searchsorted(begin, low, side="right") - 1
        base = begin[text]
        yield (first + text, at - base, low - base, high - base, around,
               x[at[:, None] + np.arange(LEADING)])


def multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows of big-endian words, and the number of each row's group of equal rows.

    Rows are sorted by their first word; only ties are sorted on by the next.
    """
    order, group = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    tied = np.arange(len(keys))
    for column in keys.T:
        word = column[order[tied]]
        by = np.lexsort((word, group[tied]))
        order[tied], word = order[tied[by]], word[by]
        same = (np.diff(word) == 0) & (np.diff(group[tied]) == 0) & (np.diff(tied) == 1)
        new = np.ones(len(keys), bool)
        new[1:] = np.diff(group) != 0
        new[tied[1:][~same]] = True
        group = np.cumsum(new) - 1
        tied = np.flatnonzero(np.bincount(group)[group] > 1)
        if not len(tied):
            break
    return order, group


def classify(suffixes: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of one range that matter, and whether each is settled, open, or an example.

    An example is settled itself and kept for comparison with open anchors of its suffix.
    """
    if not len(suffixes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order, group = multikey_quicksort(suffixes.view(">u8").astype(np.uint64))
    _, first, alike, count = np.unique(around[order], return_index=True, return_inverse=True,
                                       return_counts=True)
    repeated = count[alike] > 1
    size = np.bincount(group)
    at_edge = (group == 0) | (group == group[-1])
    is_open = ~repeated & ((size[group] > 1) | at_edge)
    compared = (np.bincount(group, weights=is_open) > 0)[group] | at_edge
    example = np.zeros(len(order), bool)
    example[first] = True
    state = np.where(is_open, OPEN, np.where(example & compared, EXAMPLE, SETTLED))
    matters = is_open | repeated
    return order[matters], state[matters]


_ANCHOR = "part int, suffix binary, around long, doc_id long, at int, low int, high int"


def _anchor_rows(splitters: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for text, at, low, high, around, suffix in anchors(
                    batch["text"].cast(pa.binary()).to_pylist()):
                tie = mix(ids[text].view(np.uint64) * np.uint64(_ODD) + low.astype(np.uint64))
                key = np.hstack((suffix, tie.view(np.uint8).reshape(-1, 8)))
                key = np.ascontiguousarray(key).view(f"S{LEADING + 8}").ravel()
                yield pa.record_batch({
                    "part": pa.array(np.searchsorted(splitters, key).astype(np.int32)),
                    "suffix": pa.array(list(map(bytes, suffix)), pa.binary()),
                    "around": pa.array(around.view(np.int64)), "doc_id": pa.array(ids[text]),
                    **{n: pa.array(v.astype(np.int32)) for n, v in
                       (("at", at), ("low", low), ("high", high))}})
    return run


def sampled_splitters(docs: DataFrame, parts: int) -> np.ndarray:
    """``parts - 1`` suffixes that cut a sample of all suffixes into equal ranges."""
    share = min(1.0, SPLITTER_DOCS / max(1, docs.count()))
    sample = docs.sample(share, seed=1).mapInArrow(_anchor_rows(np.zeros(0, f"S{LEADING + 8}")), _ANCHOR)
    rows = sample.select("suffix", "doc_id", "low").limit(SPLITTER_SUFFIXES).collect()
    keys = sorted(bytes(r.suffix) + int(mix(np.array(
        [r.doc_id * _ODD + r.low & 2**64 - 1], np.uint64))[0]).to_bytes(8, "little") for r in rows)
    cuts = [keys[len(keys) * k // parts] for k in range(1, parts)] if keys else []
    return np.array(cuts, f"S{LEADING + 8}")


def repeated_anchors(docs: DataFrame) -> DataFrame:
    """``doc_id, at, low, high, state`` of all anchors with a suffix that may occur again."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sort_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := list(batches)):
            return
        rows = pa.Table.from_batches(held)
        suffixes = np.frombuffer(b"".join(b for c in rows["suffix"].chunks for b in c.to_pylist()),
                                 np.uint8).reshape(-1, LEADING)
        index, state = classify(suffixes, rows["around"].to_numpy())
        found = rows.select(["doc_id", "at", "low", "high"]).take(pa.array(index)) \
            .append_column("state", pa.array(state.astype(np.int32)))
        yield from found.combine_chunks().to_batches()

    return docs.mapInArrow(_anchor_rows(sampled_splitters(docs, parts)), _ANCHOR) \
        .repartitionById(parts, "part") \
        .mapInArrow(sort_range, "doc_id long, at int, low int, high int, state int")


def _packed(docs: DataFrame) -> DataFrame:
    """Texts compressed for the way over the network."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "packed": pa.array(
                [pack(t) for t in batch["text"].cast(pa.binary()).to_pylist()], pa.binary())})
    return docs.mapInArrow(run, "doc_id long, packed binary")


def _string_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the strings around open anchors and examples, in blocks at fixed offsets.

    Of equal blocks in one task a single example goes on; the others are settled.
    """
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        rows: dict[tuple[int, bytes], list[tuple[int, int, bool]]] = {}
        for doc, packed, runs in zip(*(batch[c].to_pylist() for c in ("doc_id", "packed", "runs"))):
            x = np.frombuffer(unpack(packed), np.uint8)
            hashes = StretchHashes(x)
            for run in runs:
                start = np.arange(run["low"], run["high"] + 1)
                found = hashes.of(start, start + LENGTH)
                suffix = int(hashes.of(np.array([run["at"]]), np.array([run["at"] + LEADING]))[0])
                block = (run["at"] - start) // BLOCK
                cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(start)]
                for a, b in zip(cuts, cuts[1:]):
                    key = (suffix + int(block[a]) * _ODD) & (2**64 - 1)
                    rows.setdefault((key, found[a:b].tobytes()), []).append(
                        (doc, int(start[a]), run["state"] == EXAMPLE))
        out = []
        for (key, strings), places in rows.items():
            again = len(places) > 1 or places[0][2]
            own = [(d, s) for d, s, example in places if not example]
            key = key - 2**64 if key >= 2**63 else key
            out.append((key, strings, again, own[0][0] if own else None, own[0][1] if own else 0))
            out += [(d * 7919 + s, b"\0" * len(strings), None, d, s) for d, s in own[1:]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], t) for i, t in enumerate(
                (pa.int64(), pa.binary(), pa.bool_(), pa.int64(), pa.int32()))],
            ["key", "strings", "again", "doc_id", "start"])


def _repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of starts whose strings occur again, from all blocks with the same keys."""
    if not (held := list(batches)):
        return
    rows = pa.Table.from_batches(held)
    strings = rows["strings"].to_pylist()
    again = np.array([2 if a is None else int(a) for a in rows["again"].to_pylist()])
    size = np.array([len(s) // 8 for s in strings])
    row = np.repeat(np.arange(len(size)), size)
    _, alike = np.unique(np.frombuffer(b"".join(strings), np.uint64), return_inverse=True)
    settled = again[row] == 2
    count = np.bincount(alike, weights=np.where(settled, 0, 1 + again[row]))
    hit = settled | (count[alike] > 1)
    place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    at = np.flatnonzero(hit)
    new = (np.diff(at) != 1) | (np.diff(row[at]) != 0)
    first, last = at[np.concatenate(([True], new))[:len(at)]], at[np.concatenate((new, [True]))[:len(at)]]
    start = rows["start"].to_numpy()
    found = pa.table({
        "doc_id": rows["doc_id"].take(pa.array(row[first])),
        "low": pa.array((start[row[first]] + place[first]).astype(np.int32)),
        "high": pa.array((start[row[last]] + place[last]).astype(np.int32))})
    yield from found.filter(found["doc_id"].is_valid()).combine_chunks().to_batches()


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every document.

    ``kept`` holds the UTF-8 bytes that no repeated 400-byte string covers.  Strings are judged
    on the input and never cross documents.  A null text is empty.  Ids must be distinct; rows
    without one are left out.
    """
    docs = id_and_text(docs, id_col, text_col).filter("doc_id is not null")
    found = written(repeated_anchors(docs), "repeated-suffixes")
    packed = _packed(docs)
    runs = found.filter(F.col("state") != SETTLED).groupBy("doc_id") \
        .agg(F.collect_list(F.struct("at", "low", "high", "state")).alias("runs"))
    blocks = packed.join(runs, "doc_id").mapInArrow(
        _string_blocks, "key long, strings binary, again boolean, doc_id long, start int")
    strings = blocks.repartition("key").mapInArrow(_repeated_strings, "doc_id long, low int, high int")
    cuts = found.filter(F.col("state") != OPEN).select("doc_id", "low", "high").union(strings) \
        .groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for packed, cuts in zip(batch["packed"].to_pylist(), batch["cuts"].to_pylist()):
                text = unpack(packed)
                kept, done, removed, spans = [], 0, 0, 0
                last = -1
                for low, high in sorted((c["low"], c["high"] + LENGTH) for c in cuts or ()):
                    if low > last:
                        kept.append(text[done:low])
                        spans += 1
                        removed += high - low
                    elif high > last:
                        removed += high - last
                    done = last = max(last, high)
                rows.append((len(text), removed, spans, b"".join([*kept, text[done:]])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([r[i] for r in rows], t) for i, t in enumerate(
                    (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return packed.join(cuts, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


@text_job
def repeated_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document as repeated strings, with a digest of the rest."""
    return remove_repeated(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
