"""SimHash near-duplicates: fingerprints, links at few differing bits, and their groups.

The search maps a fingerprint to the number of set bits in each of its 32
two-bit segments.  Two fingerprints that differ in d bits have counts at a
Manhattan distance of at most d, so that distance is a lower bound which sorts
out most pairs before the exact comparison.  The segments are dealt into d + 3
strips; at most d strips can change, so linked fingerprints share the counts of
at least three strips and meet in the grid cell of those three.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import smallest_reachable
from farebox.llm.tables import id_and_text, read_table, text_job, written

SHINGLE_WORDS = 4
MAX_BITS = 4
SHARED_STRIPS = 3
_EVEN_BITS = np.uint64(0x5555555555555555)
_ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text.

    A bit is set if more than half of the word shingles' XXH64 values (seed 42) have
    it.  A text shorter than one shingle counts as one; a text without words is zero.
    """
    words = text.translate(_ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    if n == 1:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:n - 1].tolist()]
    stops = (ends[shingle_words - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    total = np.zeros(64, np.int64)
    for i in range(0, n, 8192):
        values = np.array([digest(joined[a:b], 42)
                           for a, b in zip(starts[i:i + 8192], stops[i:i + 8192])], ">u8")
        total += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp``: the fingerprint of every text, as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            fps = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fp": pa.array(fps.view(np.int64))})

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, fp long")


def segment_counts(fps: np.ndarray) -> np.ndarray:
    """Bit counts of the 32 two-bit segments, each written as 00, 01 or 11.

    In this unary form the Manhattan distance of two count vectors is the number
    of differing bits.
    """
    low, high = fps & _EVEN_BITS, (fps >> np.uint64(1)) & _EVEN_BITS
    return (low | high) | ((low & high) << np.uint64(1))


def cell_masks(max_bits: int) -> list[int]:
    """Bit masks of every choice of three strips among ``max_bits + 3``."""
    strips = [sum(3 << (2 * s) for s in part.tolist())
              for part in np.array_split(np.arange(32), max_bits + SHARED_STRIPS)]
    return [sum(c) for c in combinations(strips, SHARED_STRIPS)]


def _links_in_cell(fps: np.ndarray, counts: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all members of a cell which are reachable within it.

    Every member is compared once with those not reached yet, so a dense group
    costs one comparison per member and gives one link per member.
    """
    left = np.arange(len(fps))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            near = np.bitwise_count(counts[left] ^ counts[i]) <= max_bits
            near[near] = np.bitwise_count(fps[left[near]] ^ fps[i]) <= max_bits
            found = left[near]
            left = left[~near]
            queue.extend(found)
            yield from ((i, j) for j in found)


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links that connect all fingerprints at ``max_bits`` or fewer differing bits.

    ``nodes`` has one row ``node, fp`` per distinct fingerprint.
    """
    masks = np.array(cell_masks(max_bits), np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch["fp"].to_numpy().view(np.uint64)
            counts = segment_counts(fps)
            for k, mask in enumerate(masks):
                yield pa.record_batch({
                    "strips": pa.array(np.full(len(fps), k, np.int32)),
                    "cell": pa.array((counts & mask).view(np.int64)),
                    "node": batch["node"], "fp": batch["fp"]})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or table.num_rows < 2:
            return
        strips, cell, node, fps = (table[c].to_numpy() for c in ("strips", "cell", "node", "fp"))
        order = np.lexsort((cell, strips))
        strips, cell, node, fps = strips[order], cell[order], node[order], fps[order].view(np.uint64)
        counts = segment_counts(fps)
        new = np.flatnonzero((np.diff(cell) != 0) | (np.diff(strips) != 0)) + 1
        starts, stops = np.concatenate(([0], new)), np.concatenate((new, [len(cell)]))
        pairs = starts[stops - starts == 2]
        close = (np.bitwise_count(counts[pairs] ^ counts[pairs + 1]) <= max_bits) & \
            (np.bitwise_count(fps[pairs] ^ fps[pairs + 1]) <= max_bits)
        a, b = [pairs[close]], [pairs[close] + 1]
        more = stops - starts > 2
        for s, e in zip(starts[more].tolist(), stops[more].tolist()):
            if found := list(_links_in_cell(fps[s:e], counts[s:e], max_bits)):
                both = np.array(found) + s
                a.append(both[:, 0])
                b.append(both[:, 1])
        a, b = node[np.concatenate(a)], node[np.concatenate(b)]
        yield pa.record_batch({"a": pa.array(np.minimum(a, b)), "b": pa.array(np.maximum(a, b))})

    return nodes.select("node", "fp").mapInArrow(deal, "strips int, cell long, node long, fp long") \
        .repartition("strips", "cell").mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fp, component_id``: every document with the smallest id it is linked to.

    Documents link when their fingerprints differ in ``max_bits`` bits or fewer;
    a document that links to none is its own group.  Equal fingerprints are
    reduced to one before the search.  Rows without an id are left out.
    """
    fps = written(fingerprints(docs.filter(F.col(id_col).isNotNull()), id_col, text_col,
                               shingle_words), "fingerprints")
    nodes = written(fps.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = smallest_reachable(near_links(nodes, max_bits))
    named = nodes.join(groups, nodes.node == groups.a, "left") \
        .select("fp", F.coalesce("b", "node").alias("component_id"))
    return fps.join(named, "fp").select("doc_id", "fp", "component_id")


@text_job
def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
