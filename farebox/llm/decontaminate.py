"""Finding benchmark passages in documents, by a prefix-filtered containment join.

Every benchmark item gives windows of ten consecutive words (a shorter item is
one window).  A document holds a window only if it holds the window's rarest
word, so that single word is the window's prefix in the join: documents meet a
window only where the rare word stands, the window must fit into the document
around that position, and the words are then compared exactly.

The benchmark is taken in blocks of bounded size, and each block is matched with
all documents where they are read; documents are never shuffled.
"""

from __future__ import annotations

import functools
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import id_and_text, read_table, text_job

WINDOW_WORDS = 10
# Benchmark text matched in one pass over the documents.
BLOCK_BYTES = 32_000_000

# Lower-cases A-Z and blanks out every ASCII character that is no letter or digit.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split()


class PassageIndex:
    """The windows of a block of benchmark items, reached through their rarest word."""

    def __init__(self, items: tuple[tuple[str | None, bytes], ...], window: int) -> None:
        texts = [(item, words_of(text)) for item, text in items]
        frequency = Counter(w for _, words in texts for w in words)
        self.items_of: dict[tuple[bytes, ...], set[str | None]] = defaultdict(set)
        self.places: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
        for item, words in texts:
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if size else 0):
                passage = tuple(words[start:start + size])
                self.items_of[passage].add(item)
        for passage in self.items_of:
            rare = min(passage, key=lambda w: (frequency[w], -len(w), w))
            self.places[rare].add((passage.index(rare), len(passage)))

    def search(self, words: list[bytes], hit: bytearray, items: set[str]) -> None:
        """Mark the words inside any window, and add the items these windows come from."""
        places, items_of, n = self.places, self.items_of, len(words)
        for i in [i for i, w in enumerate(words) if w in places]:
            for offset, size in places[words[i]]:
                start = i - offset
                if start >= 0 and start + size <= n and \
                        (found := items_of.get(tuple(words[start:start + size]))):
                    hit[start:start + size] = b"\1" * size
                    items.update(x for x in found if x is not None)


@functools.lru_cache(maxsize=1)
def _index(items: tuple[tuple[str | None, bytes], ...], window: int) -> PassageIndex:
    return PassageIndex(items, window)


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str,
                     block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[tuple[str | None, bytes], ...]]:
    """The benchmark's items in blocks of about ``block_bytes``, fetched one at a time."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.col(text_col).cast("binary").alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.length("text") + 32)).first()[0] or 0
    n = -(-size // block_bytes)
    for k in range(n):
        block = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k)
        yield tuple((r.item, bytes(r.text)) for r in block.collect())


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, items``: words inside benchmark windows, and their items.

    A null text has no words; an empty benchmark hits nothing.  Windows of an item
    without an id count as hits but name no item.
    """
    spark = docs.sparkSession
    found = id_and_text(docs, id_col, text_col) \
        .selectExpr("doc_id", "text", "cast(null as binary) as hit", "array() as items")
    blocks = list(map(spark.sparkContext.broadcast,
                      benchmark_blocks(benchmark, item_col, item_text_col))) \
        or [spark.sparkContext.broadcast(())]
    for k, block in enumerate(blocks):
        found = found.mapInArrow(_searcher(block, window, last=k == len(blocks) - 1),
                                 "doc_id long, text string, hit binary, n_words long, n_hit long, "
                                 "items array<string>")
    return found.select("doc_id", "n_words", "n_hit", "items")


def _searcher(block, window: int, last: bool):
    """One pass of a block over documents; the last pass drops the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(block.value, window)
        for batch in batches:
            counts, hits, items = [], [], []
            for text, hit, known in zip(batch["text"].cast(pa.binary()).to_pylist(),
                                        batch["hit"].to_pylist(), batch["items"].to_pylist()):
                words = words_of(text)
                marks, names = bytearray(hit or len(words)), set(known)
                index.search(words, marks, names)
                counts.append(len(words))
                hits.append(marks)
                items.append(sorted(names))
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "text": pa.nulls(len(counts), pa.string()) if last else batch["text"],
                "hit": pa.nulls(len(counts), pa.binary()) if last else
                       pa.array(map(bytes, hits), pa.binary()),
                "n_words": pa.array(counts, pa.int64()),
                "n_hit": pa.array(map(sum, hits), pa.int64()),
                "items": pa.array(items, pa.list_(pa.string()))})
    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text",
                      window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    kept, context = docs, docs.sparkSession.sparkContext
    for items in benchmark_blocks(benchmark, item_col, item_text_col):
        kept = kept.filter(_clean(context.broadcast(items), window)(F.coalesce(F.col(text_col), F.lit(""))))
    return kept


def _clean(block, window: int):
    """Whether a text holds no window of the block; only this decision leaves Python."""
    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        index, found = _index(block.value, window), []
        for text in texts.cast(pa.binary()).to_pylist():
            words = words_of(text)
            marks = bytearray(len(words))
            index.search(words, marks, set())
            found.append(1 not in marks)
        return pa.array(found, pa.bool_())
    return clean


@text_job
def benchmark_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words inside benchmark passages, with a digest of the items' ids."""
    found = find_passages(read_table(spark, data_dir, "documents"),
                          read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
