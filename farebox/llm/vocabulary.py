"""A vocabulary of millions of terms as minimal acyclic transducers.

A transducer reads a term byte by byte and adds up the number of terms that come before it, so
that each term gets its ordinal in the order of all terms.  Terms with equal endings share their
states, which keeps it small.  The sorted terms are cut into ranges, each with a transducer of
bounded size; a task that looks terms up holds one range at a time.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import new_run_dir

# Terms in one transducer.
RANGE_TERMS = 200_000
# Each sorted partition numbers its terms from a multiple of this.
PARTITION_ORDINALS = 1 << 40
_STORED = "first string, last string, transducer binary"


class Transducer:
    """Maps a set of byte strings to 0, 1, 2, ... in their order.

    Transitions are sorted by state and byte; ``skips`` holds how many terms come before those
    that take a transition, counted from its state.
    """

    def __init__(self, keys: np.ndarray, targets: np.ndarray, skips: np.ndarray, ends: np.ndarray) -> None:
        self.keys, self.targets, self.skips, self.ends = keys, targets, skips, ends

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From different terms in ascending order.

        Only the last term's states can still change.  When the next term leaves that path, the
        states below are finished, and one that equals an earlier state is replaced by it.
        """
        known: dict[tuple, int] = {}
        finished: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
        path: list[list] = [[False, []]]
        last = b""

        def finish(depth: int) -> None:
            while len(path) > depth + 1:
                ends, arcs = path.pop()
                state = (ends, tuple(arcs))
                if state not in known:
                    known[state] = len(finished)
                    finished.append(state)
                path[-1][1].append((last[len(path) - 1], known[state]))

        for term in terms:
            shared = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
            finish(shared)
            path.extend([False, []] for _ in term[shared:])
            path[-1][0] = True
            last = term
        finish(0)
        finished.append((path[0][0], tuple(path[0][1])))
        return cls._from_states(finished)

    @classmethod
    def _from_states(cls, states: list[tuple[bool, tuple[tuple[int, int], ...]]]) -> Transducer:
        """States refer to earlier ones only; the last is the start and becomes state 0."""
        sizes, keys, targets, skips = [], [], [], []
        start = len(states) - 1
        for number, (ends, arcs) in enumerate(states):
            before = int(ends)
            for byte, target in arcs:
                keys.append((start - number) << 8 | byte)
                targets.append(start - target)
                skips.append(before)
                before += sizes[target]
            sizes.append(before)
        order = np.argsort(np.array(keys, np.int64))
        return cls(np.array(keys, np.int64)[order], np.array(targets, np.int32)[order],
                   np.array(skips, np.int32)[order], np.array([e for e, _ in reversed(states)], bool))

    def ordinals(self, terms: list[bytes]) -> np.ndarray:
        """Each term's ordinal, or -1 if the set lacks it.  All terms go forward byte by byte at once."""
        lengths = np.fromiter(map(len, terms), np.int64, len(terms))
        data = np.frombuffer(b"".join(terms) + b"\0", np.uint8)
        starts = np.cumsum(lengths) - lengths
        state, total = np.zeros(len(terms), np.int64), np.zeros(len(terms), np.int64)
        going = np.flatnonzero(lengths > 0)
        for at in range(int(lengths.max(initial=0))):
            going = going[lengths[going] > at]
            wanted = state[going] << 8 | data[starts[going] + at]
            arc = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1) if len(self.keys) else wanted * 0
            found = self.keys[arc] == wanted if len(self.keys) else np.zeros(len(wanted), bool)
            state[going[~found]] = -1
            going, arc = going[found], arc[found]
            state[going] = self.targets[arc]
            total[going] += self.skips[arc]
        return np.where((state >= 0) & self.ends[state], total, -1)

    def to_bytes(self) -> bytes:
        counts = np.array([len(self.keys), len(self.ends)], np.int64)
        return b"".join(a.tobytes() for a in (counts, self.keys, self.targets, self.skips, self.ends))

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        arcs, states = np.frombuffer(data, np.int64, 2).tolist()
        return cls(np.frombuffer(data, np.int64, arcs, 16), np.frombuffer(data, np.int32, arcs, 16 + 8 * arcs),
                   np.frombuffer(data, np.int32, arcs, 16 + 12 * arcs), np.frombuffer(data, bool, states, 16 + 16 * arcs))


def number_terms(terms: DataFrame, range_terms: int = RANGE_TERMS) -> DataFrame:
    """Give different, non-null ``term``s an ``ordinal`` that grows with their UTF-8 order.

    Each sorted range also comes with its transducer, on the row of its first term; the numbers
    have gaps between partitions.  Write the result before use: a second run may cut elsewhere.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        first = TaskContext.get().partitionId() * PARTITION_ORDINALS

        def numbered() -> pa.RecordBatch:
            n = len(held)
            return pa.record_batch({
                "term": pa.array([t.decode() for t in held], pa.string()),
                "ordinal": pa.array(range(first, first + n), pa.int64()),
                "last": pa.array([held[-1].decode()] + [None] * (n - 1), pa.string()),
                "transducer": pa.array([Transducer.build(held).to_bytes()] + [None] * (n - 1), pa.binary())})

        for batch in batches:
            held.extend(batch["term"].cast(pa.binary()).to_pylist())
            if len(held) >= range_terms:
                yield numbered()
                first += len(held)
                held.clear()
        if held:
            yield numbered()

    return terms.select("term").repartitionByRange("term").sortWithinPartitions("term") \
        .mapInArrow(run, "term string, ordinal long, last string, transducer binary")


def store_ranges(numbered: DataFrame) -> str:
    """Write the transducers of numbered terms to a new shared folder and return it."""
    folder = new_run_dir(numbered.sparkSession, "vocabulary")
    numbered.filter("transducer is not null").select(F.col("term").alias("first"), "last", "ordinal", "transducer") \
        .write.parquet(folder)
    return folder


@functools.lru_cache(maxsize=2)
def _ranges(folder: str) -> list[tuple[bytes, bytes, int, str, int]]:
    """First and last term, first ordinal, file and row of every transducer, in order."""
    store, root = fs.FileSystem.from_uri(folder)
    rows = []
    for file in store.get_file_info(fs.FileSelector(root)):
        if file.path.endswith(".parquet"):
            table = pq.ParquetFile(store.open_input_file(file.path)).read(columns=["first", "last", "ordinal"])
            rows += [(r["first"].encode(), r["last"].encode(), r["ordinal"], file.path, i)
                     for i, r in enumerate(table.to_pylist())]
    return sorted(rows)


@functools.lru_cache(maxsize=4)
def _transducer(folder: str, path: str, row: int) -> Transducer:
    store, _ = fs.FileSystem.from_uri(folder)
    column = pq.ParquetFile(store.open_input_file(path)).read(columns=["transducer"])["transducer"]
    return Transducer.from_bytes(column[row].as_py())


def look_up(folder: str, terms: list[bytes]) -> np.ndarray:
    """The ordinals of ascending terms, -1 for those the stored vocabulary lacks."""
    found, at = np.full(len(terms), -1, np.int64), 0
    if not terms:
        return found
    as_array = np.array(terms, object)
    for first, last, ordinal, path, row in _ranges(folder):
        at = int(np.searchsorted(as_array, first))
        end = int(np.searchsorted(as_array, last, side="right"))
        if end > at:
            own = _transducer(folder, path, row).ordinals(terms[at:end])
            found[at:end] = np.where(own >= 0, own + ordinal, -1)
    return found
