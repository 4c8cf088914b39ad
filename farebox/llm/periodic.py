"""Find stretches of a text that repeat themselves: a list pasted over and over, a stuck generator.

A run is a stretch of words with a smallest period q, at least 12 words and two periods long,
that cannot be extended.  Its first q words hold a block of any length up to about q / 2 that
starts at a multiple of that length, and the block occurs again q words later.  So for every
length, doubled from step to step, each such block is compared with the words that follow at
distances from two to four times its length: the sums of squared differences for all these
distances come from one convolution, by a number-theoretic transform in exact integers.  A sum
of zero gives a distance, and the stretch on which words so far apart are equal is extended
from there.  Blocks with a word that does not occur again soon enough are left out first; in
ordinary text that is nearly all of them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.tables import id_and_text

SHORTEST_RUN = 12
# A prime with roots of unity for every transform up to 2**23 words, and a generator of them.
PRIME = 998_244_353
GENERATOR = 3
# Numbers transformed at once.
AT_ONCE = 1 << 18
_SMALLEST_BLOCK = 2


@functools.lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first ``size / 2`` powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % np.uint64(PRIME)])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of every row, in bit-reversed order."""
    count, size = rows.shape
    prime, half = np.uint64(PRIME), size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % prime, (a + prime - b) * _roots(2 * half, False) % prime], axis=2)
        half //= 2
    return rows.reshape(count, size)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms these are."""
    count, size = rows.shape
    prime, half = np.uint64(PRIME), 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _roots(2 * half, True) % prime
        rows = np.stack([(a + b) % prime, (a + prime - b) % prime], axis=2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % prime


def equal_blocks(values: np.ndarray, starts: np.ndarray, length: int, first: int,
                 last: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and distances, from ``first`` up to ``last``, at which a block's values occur again.

    The squares of a block's values must sum up to less than ``PRIME``, so that a sum of squared
    differences is zero only for equal values.  ``values`` goes on for ``last + length`` beyond
    the last start.
    """
    size = 1 << (last - first + length).bit_length()
    found = []
    for at in range(0, len(starts), max(1, AT_ONCE // size)):
        some = starts[at:at + max(1, AT_ONCE // size)]
        blocks = values[some[:, None] + np.arange(length)]
        windows = values[some[:, None] + np.arange(first, last + length)]
        # The block is turned round, so that the product's entry length - 1 + k compares it at k.
        padded = np.zeros((2, len(some), size), np.uint64)
        padded[0, :, :length] = blocks[:, ::-1]
        padded[1, :, :windows.shape[1]] = windows
        spectra = transform(padded.reshape(-1, size)).reshape(padded.shape)
        products = transform_back(spectra[0] * spectra[1] % np.uint64(PRIME))
        sums = np.cumsum(windows * windows, axis=1)
        squares = sums[:, length - 1:].copy()
        squares[:, 1:] -= sums[:, :-length]
        squares += (blocks * blocks).sum(axis=1, keepdims=True)
        equal = squares % np.uint64(PRIME) == 2 * products[:, length - 1:length + last - first] % np.uint64(PRIME)
        row, distance = np.nonzero(equal)
        found.append((some[row], distance + first))
    return tuple(np.concatenate(part) for part in zip(*found))


class Stretches:
    """Tells how far two places of one sequence go on alike, in either direction.

    Level k numbers the different stretches of 2**k words, so that two are compared at once.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.size, self.levels = len(words), [words.astype(np.int32)]
        while 2 << len(self.levels) - 1 <= self.size:
            low, step = self.levels[-1].astype(np.int64), 1 << len(self.levels) - 1
            _, numbers = np.unique(low[:-step] * self.size + low[step:], return_inverse=True)
            self.levels.append(numbers.astype(np.int32))

    def alike_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from ``a`` and from the later ``b`` on."""
        return self._alike(a, b, 1)

    def alike_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words that end just before ``a`` and ``b``."""
        return self._alike(a, b, -1)

    def _alike(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            step, numbers = 1 << k, self.levels[k]
            x, y = (a + length, b + length) if way > 0 else (a - length - step, b - length - step)
            inside = (x >= 0) & (y + step <= self.size)
            same = numbers[np.where(inside, x, 0)] == numbers[np.where(inside, y, 0)]
            length += step * (inside & same)
        return length


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence of word numbers below its length, as rows ``start, length, period``
    in order of start and period."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(n, n, np.int64)
    repeated = words[order[1:]] == words[order[:-1]]
    again[order[:-1][repeated]] = np.diff(order)[repeated]
    # For each block, how far away the next occurrence of one of its words is at most.
    furthest = np.maximum(again[:n // 2 * 2:2], again[1::2])
    runs, stretches, length = np.empty((0, 3), np.int64), None, _SMALLEST_BLOCK
    while True:
        first, last = (2 * length if length > _SMALLEST_BLOCK else 1), min(4 * length, n // 2 + 1)
        if first >= last or not len(furthest):
            break
        starts = np.flatnonzero(furthest < last) * length
        starts = starts[starts + length + first <= n]
        for start, size, period in runs[(runs[:, 2] <= length) & (runs[:, 1] >= 5 * length)]:
            # Deep inside a known run, a block occurs again only at multiples of the period.
            starts = starts[(starts < start) | (starts + length + last > start + size)]
        if len(starts):
            # Different words may share a value; the extension compares the words themselves.
            spread = np.uint64(int((PRIME / (4 * length)) ** 0.5))
            values = np.concatenate([words.astype(np.uint64) * np.uint64(0x9E3779B1) % spread,
                                     np.zeros(last + length, np.uint64)])
            at, distance = equal_blocks(values, starts, length, first, last)
            inside = at + distance + length <= n
            at, distance = at[inside], distance[inside]
            if len(at):
                stretches = stretches or Stretches(words)
                after = stretches.alike_after(at, at + distance)
                before = stretches.alike_before(at, at + distance)
                whole = before + after + distance
                good = (after >= length) & (whole >= np.maximum(2 * distance, SHORTEST_RUN))
                found = np.column_stack([at - before, whole, distance])[good]
                runs = _smallest_periods(np.concatenate([runs, found]))
        length *= 2
        furthest = np.maximum(furthest[:len(furthest) // 2 * 2:2], furthest[1::2])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once; its other periods are multiples of the smallest."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def kept_words(n: int, runs: np.ndarray) -> np.ndarray:
    """True for the words that no run repeats: all but those after a run's first period."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:-1]) == 0


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(pa.struct([
    ("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("collapsed", pa.string())])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every document.

    ``runs`` lists start, length and period in words, by start and period.  ``collapsed`` is the
    text without the words that a run repeats, joined by single blanks.  A null text is empty and
    has no runs; every row is treated by itself, so ids may repeat or be null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = text.split()
                numbers: dict[bytes, int] = {}
                coded = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
                runs = find_runs(coded) if len(words) >= SHORTEST_RUN else np.empty((0, 3), np.int64)
                if len(runs):
                    words = [words[i] for i in np.flatnonzero(kept_words(len(words), runs))]
                rows.append({"n_words": len(coded), "collapsed": b" ".join(words).decode(), "runs": [
                    dict(zip(("start", "length", "period"), r)) for r in runs.tolist()]})
            table = pa.Table.from_pylist(rows, schema=pa.schema(list(_RESULT)[1:])).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(table[c].chunk(0) for c in table.column_names)], schema=_RESULT)

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarise(collapsed: DataFrame) -> DataFrame:
    """The number of runs of each document, its longest run, and digests of all runs and of the rest.

    Of equally long runs the first counts, then the one with the smallest period.  Without a run
    its columns are null.
    """
    return collapsed.selectExpr(
        "doc_id", "cast(size(runs) as long) as n_runs",
        "array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period))) as longest",
        "sha2(cast(array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')"
        " as binary), 256) as runs_sha256",
        "sha2(cast(collapsed as binary), 256) as collapsed_sha256",
    ).selectExpr(
        "doc_id", "n_runs", "-longest.start as start", "longest.length as length", "-longest.period as period",
        "1000 * longest.length div -longest.period as exponent_milli", "runs_sha256", "collapsed_sha256")
