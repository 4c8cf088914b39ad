"""A Katz backoff language model, trained on and applied to a document table.

Sequences of up to ``order`` words are counted, and counts discounted by Good and Turing's
estimate.  What the words seen after a context leave over goes to the words not seen after it, in
proportion to their probability after the context without its first word, and so on down to
single words.  The weight of each such step makes a context's distribution sum to one.  All words
that training never saw count as one event.

Neither texts nor the model are gathered anywhere.  Documents are stored once as blocks of
word numbers; a block asks for the totals of its distinct sequences, and the answers are
stored in a table partitioned by block, where the next pass over the same block finds them:

1. counts of words, then of ever longer sequences;
2. the weights of backing off from contexts, where a text outside the training holds the context;
3. the scores.

A frequent word is one entry per block, however often it occurs.  A sequence can only recur in
another block if its parts do, so blocks ask for no sequence with a part that is theirs alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import read_table, text_job, written
from farebox.session import new_run_dir

# Words in one block.
BLOCK_WORDS = 1_000_000
# Words in the longest counted sequence.
ORDER = 3
# Blocks whose questions one task answers.
BLOCKS_PER_PART = 4
# Counts up to this one are discounted.
DISCOUNTED = 5
_ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_TOTALS = "totals"


@dataclass
class Block:
    """The words of some documents as numbers, each text followed by one end (number 0)."""

    name: str
    doc_ids: list[int]
    trains: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    hashes: np.ndarray

    def starts(self) -> np.ndarray:
        """The place of each text's first word."""
        return np.cumsum(self.sizes) - self.sizes

    def codes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the ``length - 1`` words before each word, and of those and the word itself.

        The words before a text are ends of text.
        """
        word, end = self.hashes[self.words], self.hashes[:1]
        contexts, codes, edge = word[:0], word, end
        for _ in range(length - 1):
            contexts = np.roll(codes, 1)
            contexts[self.starts()] = edge
            codes, edge = _joined(contexts, word), _joined(edge, end)
        return contexts, codes

    def in_training(self) -> np.ndarray:
        return np.repeat(self.trains, self.sizes)

    def to_row(self) -> pa.RecordBatch:
        return pa.record_batch({
            "block": pa.array([self.name], pa.string()), "doc_ids": pa.array([self.doc_ids], pa.list_(pa.int64())),
            **{c: pa.array([_bytes(v)], pa.binary()) for c, v in (
                ("trains", self.trains), ("sizes", self.sizes), ("words", self.words), ("hashes", self.hashes))}})

    @classmethod
    def from_row(cls, row: dict) -> Block:
        return cls(row["block"], row["doc_ids"], _numbers(row["trains"], np.bool_), _numbers(row["sizes"], np.int64),
                   _numbers(row["words"], np.int32), _numbers(row["hashes"], np.uint64))


_BLOCK = "block string, doc_ids array<long>, trains binary, sizes binary, words binary, hashes binary"


def _joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A hash of a context and the word after it, from theirs."""
    code = (context * _ODD) ^ (word + (context >> np.uint64(29)))
    return (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes in ascending order, a place where each stands, and which one stands at each place."""
    order = np.argsort(codes)
    ascending = codes[order]
    new = np.concatenate(([True], ascending[1:] != ascending[:-1]))[:len(codes)]
    which = np.empty(len(codes), np.int64)
    which[order] = np.cumsum(new) - 1
    return ascending[new], order[new], which


class Sequences:
    """The distinct sequences of ``length`` words in a block, in ascending order of their hashes.

    ``place`` says which of them ends at each word.  ``asked`` marks those that other blocks may
    hold too; ``here`` is twice the block's own count, plus one if a text outside the training
    holds the sequence.  ``settle`` adds what all blocks say: ``total`` counts, ``own`` marks what
    this block adds up for all, ``shared`` what others hold, ``held_out`` what stands outside the
    training.
    """

    def __init__(self, block: Block, length: int, shorter: Sequences | None) -> None:
        trains = block.in_training()
        if shorter is None:
            self.keys, _, which = _distinct(block.hashes)
            self.place = which[block.words]
            self.asked = np.ones(len(self.keys), bool)
        else:
            contexts, codes = block.codes(length)
            self.keys, at, self.place = _distinct(codes)
            begins = np.zeros(len(codes), bool)
            begins[block.starts()] = True
            begins, before = begins[at], shorter.place[at - 1]
            self.contexts = contexts[at]
            self.context_total = np.where(begins, shorter.texts, shorter.total[before])
            self.context_shared = begins | shorter.shared[before]
            self.weighed = (begins | shorter.held_out[before]) & (self.context_total > 0)
            self.without_first = shorter.place[at]
            self.asked = self.context_shared & shorter.shared[self.without_first]
        self.shorter = shorter
        self.here = np.bincount(self.place[trains], minlength=len(self.keys)) * 2
        self.here[self.place[~trains]] |= 1

    def settle(self, answer: np.ndarray) -> Sequences:
        found = self.here * 4 + 1
        found[self.asked] = answer
        self.total, self.held_out, self.shared, self.own = found >> 3, found & 4 > 0, found & 2 > 0, found & 1 > 0
        self.texts = self.shorter.texts if self.shorter else self.total[self.place[-1]]
        return self


def blocks(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[Block]:
    """Cut the documents of one task into blocks, named after the task."""
    number, held, words, sizes, ids, trains = 0, 0, [], [], [], []
    index: dict[bytes, int] = defaultdict()
    index.default_factory = index.__len__
    end = index[b""]

    def block() -> Block:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, index), np.uint64, len(index))
        return Block(f"{TaskContext.get().partitionId()}-{number}", ids, np.array(trains, bool),
                     np.array(sizes, np.int64), np.concatenate(words), hashes)

    for batch in batches:
        for doc, train, text in zip(batch["doc_id"].to_pylist(), batch["trains"].to_pylist(),
                                    batch["text"].cast(pa.binary()).to_pylist()):
            found = [index[w] for w in text.translate(_ASCII_LOWER).split()]
            found.append(end)
            words.append(np.array(found, np.int32))
            sizes.append(len(found))
            ids.append(doc)
            trains.append(train)
            held += len(found)
            if held >= block_words:
                yield block()
                number, held, words, sizes, ids, trains = number + 1, 0, [], [], [], []
                index.clear()
                end = index[b""]
    if ids:
        yield block()


def _bytes(values: np.ndarray) -> bytes:
    """Numbers compressed with all their first bytes first, since those are alike."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def _numbers(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


_ASKED = "part int, block string, keys binary, first binary, second binary, wanted binary"
_ANSWERED = "block string, part int, answer binary"


def _questions(name: str, keys: np.ndarray, numbers: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """A block's ascending keys with up to three numbers each, dealt into ranges of keys."""
    bounds = [(k << 64) // parts for k in range(1, parts)]
    cuts = [0, *np.searchsorted(keys, np.array(bounds, np.uint64)).tolist(), len(keys)]
    spans = [(p, a, b) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return _asked([(p, name, _bytes(np.diff(keys[a:b], prepend=np.uint64(0))), *(_bytes(n[a:b]) for n in numbers))
                   for p, a, b in spans])


def _asked(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"part": pa.int32(), "block": pa.string(), "keys": pa.binary(), "first": pa.binary(), "second": pa.binary(),
             "wanted": pa.binary()}
    return pa.record_batch({c: pa.array([r[i] if i < len(r) else None for r in rows], t)
                            for i, (c, t) in enumerate(kinds.items())})


def _totals_of(counts: np.ndarray) -> np.ndarray:
    """How many counts have each small value, how many are not zero, and their sum."""
    small = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
    return np.array([*small[1:DISCOUNTED + 2], (counts > 0).sum(), counts.sum()], np.int64)


def _count_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Eight times the total count of every asked key, plus three marks.

    They say whether a text outside the training holds it (4), whether several blocks ask (2),
    and whether this is the first of them (1).  One more row adds up the totals of the part's keys and
    those of the keys that blocks kept.
    """
    rows = [r for b in batches for r in b.to_pylist()]
    if not rows:
        return
    part, totals = rows[0]["part"], sum(_numbers(r["first"], np.int64) for r in rows if r["block"] == _TOTALS)
    rows = [r for r in rows if r["block"] != _TOTALS]
    keys = [np.cumsum(_numbers(r["keys"], np.uint64), dtype=np.uint64) for r in rows]
    _, first, place, askers = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_index=True,
                                        return_inverse=True, return_counts=True)
    counts = np.concatenate([np.zeros(0, np.int64), *(_numbers(r["first"], np.int64) for r in rows)])
    total = np.bincount(place, weights=counts >> 1, minlength=len(first)).astype(np.int64)
    held_out = np.bincount(place, weights=counts & 1, minlength=len(first)) > 0
    answer = (total * 8 + 4 * held_out + 2 * (askers > 1))[place]
    answer[first] += 1
    yield _answers(rows, keys, answer, [(_TOTALS, part, _bytes(totals + _totals_of(total)))])


def _sum_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weight that follows from the two sums of every asked key, for those who want it."""
    rows = [r for b in batches for r in b.to_pylist()]
    if not rows:
        return
    keys = [np.cumsum(_numbers(r["keys"], np.uint64), dtype=np.uint64) for r in rows]
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    mass, known = (np.bincount(place, weights=np.concatenate([_numbers(r[c], np.float64) for r in rows]))
                   for c in ("first", "second"))
    wanted = [_numbers(r["wanted"], np.bool_) for r in rows]
    yield _answers(rows, [k[w] for k, w in zip(keys, wanted)], _weight(mass, known)[place[np.concatenate(wanted)]], [])


def _weight(mass: np.ndarray, known: np.ndarray) -> np.ndarray:
    """What a context's seen words leave over, by what they leave over without its first word."""
    return np.maximum(1 - mass, 1e-12) / np.maximum(1 - known, 1e-12)


def _answers(rows: list[dict], keys: list[np.ndarray], answer: np.ndarray, more: list) -> pa.RecordBatch:
    parts = np.split(answer, np.cumsum([len(k) for k in keys])[:-1])
    out = [(r["block"], r["part"], _bytes(a)) for r, a in zip(rows, parts)] + more
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
        zip(*out), (pa.string(), pa.int32(), pa.binary()))], ["block", "part", "answer"])


def _stored(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (Block.from_row(row) for batch in batches for i in range(batch.num_rows)
            for row in batch.slice(i, 1).to_pylist())


def _ask(stored: DataFrame, question: Callable[[Block], tuple], reduce: Callable, parts: int, step: str) -> str:
    """Put a question about every block's keys and store the answers by block.

    A question has ascending keys, up to three numbers for each, and the totals of the keys it leaves out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _stored(batches):
            keys, *numbers, left_out = question(block)
            yield _questions(block.name, keys, numbers, parts)
            if left_out is not None:
                yield _asked([(int(block.hashes[-1] % np.uint64(parts)), _TOTALS, b"", _bytes(left_out))])

    folder = new_run_dir(stored.sparkSession, step)
    stored.mapInArrow(run, _ASKED).repartitionById(parts, "part").mapInArrow(reduce, _ANSWERED) \
        .repartition("block").write.partitionBy("block").parquet(folder)
    return folder


def _answer(folder: str, name: str, kind: type) -> np.ndarray:
    """The stored answers to a block's question, in the order of its keys."""
    store, root = fs.FileSystem.from_uri(folder)
    files = [f.path for f in store.get_file_info(fs.FileSelector(f"{root}/block={name}", allow_not_found=True))
             if f.path.endswith(".parquet")]
    rows = [r for f in files for r in pq.ParquetFile(store.open_input_file(f)).read().to_pylist()]
    return np.concatenate([np.zeros(0, kind), *(_numbers(r["answer"], kind) for r in sorted(rows, key=lambda r: r["part"]))])


@dataclass(frozen=True)
class Discounts:
    """What Good and Turing's estimate leaves of each count.

    ``distinct`` and ``total`` count before discounting; ``mass`` is the total after it.
    """

    factors: np.ndarray
    distinct: int
    total: int
    mass: float

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Discounts:
        rows = spark.read.schema("answer binary, block string").parquet(folder).filter(F.col("block") == _TOTALS).select("answer").collect()
        sums = sum((_numbers(bytes(r.answer), np.int64) for r in rows), np.zeros(DISCOUNTED + 3, np.int64))
        factors = discount_factors(sums[:DISCOUNTED + 1])
        lost = sums[:DISCOUNTED] * np.arange(1, DISCOUNTED + 1) * (1 - factors[1:-1])
        return cls(factors, int(sums[-2]), int(sums[-1]), float(sums[-1] - lost.sum()))

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.factors[np.minimum(counts, DISCOUNTED + 1)]


def discount_factors(seen: np.ndarray) -> np.ndarray:
    """Factor for each count up to ``DISCOUNTED``, then 1; ``seen[r - 1]`` items have count r.

    Where the estimate is not between 0 and 1, as in small corpora, half an occurrence is taken.
    """
    factors = np.ones(DISCOUNTED + 2)
    rest = (DISCOUNTED + 1) * seen[DISCOUNTED] / max(1, seen[0])
    for r in range(1, DISCOUNTED + 1):
        estimate = (r + 1) * seen[r] / (r * max(1, seen[r - 1]))
        factor = (estimate - rest) / (1 - rest) if rest < 1 else 0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


@dataclass
class Model:
    """The stored answers so far: counts by length of sequence, and the weights of contexts."""

    counts: list[str]
    discounts: list[Discounts]
    weights: str = ""

    def sequences(self, block: Block, longest: int) -> list[Sequences]:
        """A block's sequences of one to ``longest`` words, settled as far as they are counted."""
        found: list[Sequences] = []
        for length in range(1, longest + 1):
            found.append(Sequences(block, length, found[-1] if found else None))
            if length <= len(self.counts):
                found[-1].settle(_answer(self.counts[length - 1], block.name, np.int64))
        return found

    def seen_chances(self, found: list[Sequences]) -> list[np.ndarray]:
        """By length, the probability of each sequence's last word after the others; 0 if never seen.

        One occurrence of ``total + 1`` of each context is kept for words not seen there.
        """
        return [d.kept(s.total) / ((s.context_total if s.shorter else d.total) + 1)
                for s, d in zip(found, self.discounts)]

    def left_over(self, found: list[Sequences]) -> tuple[np.ndarray, ...]:
        """The contexts of all lengths that need a weight, in ascending order of their hashes.

        Then which of them other blocks hold, and, added up over the words this block counts after
        each, their probabilities after it and after it without its first word.  Those words
        were seen after the shorter context too, so no other weight is needed.  Last, which of the
        contexts stand before a word never seen there: only for these will the block use a weight.
        """
        chances, rows = self.seen_chances(found), []
        for seen, chance, lower in zip(found[1:], chances[1:], chances):
            contexts, at, place = _distinct(seen.contexts[seen.weighed])
            own = (seen.own & (seen.total > 0))[seen.weighed]
            sums = [np.bincount(place[own], c[seen.weighed][own], len(contexts))
                    for c in (chance, lower[seen.without_first])]
            unseen = np.bincount(place[seen.total[seen.weighed] == 0], minlength=len(contexts)) > 0
            rows.append((contexts, seen.context_shared[seen.weighed][at], *sums, unseen))
        columns = [np.concatenate(c) for c in zip(*rows)]
        order = np.argsort(columns[0])
        return tuple(c[order] for c in columns)

    def chances(self, block: Block, found: list[Sequences]) -> np.ndarray:
        """The probability of the last word of each of the longest sequences after the words before it."""
        chance, *longer = self.seen_chances(found)
        single = self.discounts[0]
        chance = np.where(found[0].total > 0, chance, 1 - single.mass / (single.total + 1))
        if longer:
            contexts, shared, mass, known, used = self.left_over(found)
            weight = _weight(mass, known)
            weight[shared & used] = _answer(self.weights, block.name, np.float64)
        for seen, direct in zip(found[1:], longer):
            lower, unseen = chance[seen.without_first], seen.weighed & (seen.total == 0)
            lower[unseen] *= weight[np.searchsorted(contexts, seen.contexts[unseen])]
            chance = np.where(seen.total > 0, direct, lower)
        return chance


def score(docs: DataFrame, trains: F.Column, id_col: str = "doc_id", text_col: str = "text",
          order: int = ORDER, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Train on the documents where ``trains`` holds and score all of them.

    ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: the last is the model's log10
    probability of the text with its end, from sequences of up to ``order`` words; ``base_score``
    is that of single words with one added to each count.  A null text is empty.
    """
    if order < 1:
        raise ValueError("the order is at least one word")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(trains, F.lit(False)).alias("trains"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (block.to_row() for block in blocks(batches, block_words))

    stored = written(texts.mapInArrow(cut, _BLOCK), "word-blocks", {"compression": "zstd"})
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), stored.count() // BLOCKS_PER_PART)
    model = Model([], [])
    for length in range(1, order + 1):
        def count(block: Block, length: int = length, model: Model = model):
            found = model.sequences(block, length)[-1]
            return found.keys[found.asked], found.here[found.asked], _totals_of(found.here[~found.asked] >> 1)

        table = _ask(stored, count, _count_answers, parts, f"counts-of-{length}-words")
        model = Model([*model.counts, table], [*model.discounts, Discounts.read(spark, table)])
    if order > 1:
        def weigh(block: Block, model: Model = model):
            contexts, shared, mass, known, used = model.left_over(model.sequences(block, order))
            asked = shared & (used | (mass > 0))
            return contexts[asked], mass[asked], known[asked], used[asked], None

        model = Model(model.counts, model.discounts, _ask(stored, weigh, _sum_answers, parts, "backoff-weights"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _stored(batches):
            found = model.sequences(block, order)
            words, starts, single = found[0], block.starts(), model.discounts[0]
            base = np.log10((words.total + 1) / (single.total + (single.distinct + 1)))
            chance = np.log10(model.chances(block, found))
            yield pa.record_batch({
                "doc_id": pa.array(block.doc_ids, pa.int64()), "n_tokens": pa.array(block.sizes),
                "n_known": pa.array(np.add.reduceat((words.total > 0).astype(np.int64)[words.place], starts)),
                "train_tokens": pa.array(np.full(len(starts), single.total)),
                "base_score": pa.array(np.add.reduceat(base[words.place], starts)),
                "score": pa.array(np.add.reduceat(chance[found[-1].place], starts))})

    return stored.mapInArrow(run, "doc_id long, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double")


@text_job
def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model trained on six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                         "train_tokens", "base_score", "score")
