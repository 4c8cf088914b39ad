"""Token sequences written in a fixed random order, for reading from start to end.

Documents are encoded and packed into sequences of equal length.  Every sequence has a
number, and a keyed permutation of all numbers gives it its slot in the training order:
a Feistel network over the next power of four, applied again while the result is not a
number in use.  Slots are dealt in ranges to tasks, which write shards of equal size.  A
reader that stopped at slot k goes on at a byte position that follows from k alone.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from farebox.llm.byte_bpe import SPLIT_PATTERN
from farebox.llm.tables import id_and_text, read_table, text_job, written
from farebox.session import new_run_dir

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 2048
SEQUENCES_AT_ONCE = 200
ZSTD_LEVEL = 6
ROUNDS = 4


def _scramble(x: np.ndarray, key: int) -> np.ndarray:
    x = (x ^ np.uint64(key)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)


def slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot of each number below ``total``: a permutation that ``key`` selects."""
    half = np.uint64(max(1, -(-(total - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(numbers).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for r in range(ROUNDS):
            left, right = right, left ^ (_scramble(right, key * ROUNDS + r & 2**64 - 1) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


@functools.lru_cache(maxsize=1)
def _encoding(ranks: str) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def pack(batches: Iterator[pa.RecordBatch], ranks: str,
         length: int) -> Iterator[tuple[np.ndarray, int, list[int]]]:
    """Sequences of ``length`` token ids, their number of real tokens, and their documents.

    Every text ends with the first id the vocabulary leaves free; it also fills up the last
    sequence.
    """
    encoding = _encoding(ranks)
    end = encoding.n_vocab
    held, size, documents = [], 0, []
    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids = np.append(encoding.encode_to_numpy(text, disallowed_special=()), end).astype(np.uint16)
            held.append(ids)
            documents.append(doc)
            size += len(ids)
            if size >= length:
                joined = np.concatenate(held)
                for at in range(0, size - length + 1, length):
                    yield joined[at:at + length], length, documents
                    documents = [doc]
                held, size = [joined[size - size % length:]], size % length
                documents = [doc] if size else []
    if size:
        yield np.pad(np.concatenate(held), (0, length - size), constant_values=end), size, documents


def write_training_order(docs: DataFrame, ranks: str, folder: str, key: int,
                         id_col: str = "doc_id", text_col: str = "text",
                         length: int = SEQUENCE_TOKENS,
                         shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write all sequences to shards in ``folder`` and return where each one lies.

    ``slot, shard, position, n_tokens, doc_ids``: ``position`` is the sequence's first byte in
    ``shard-<shard>.bin``; ids are unsigned 16-bit little-endian numbers.  The packed sequences
    are stored once, since their slots depend on how many there are; a task that runs again
    reads them there and writes the same shards again.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, number = TaskContext.get().partitionId(), 0
        packed = pack(batches, shared.value, length)
        while some := list(islice(packed, SEQUENCES_AT_ONCE)):
            ids, sizes, documents = zip(*some)
            yield pa.record_batch({
                "split": pa.array([split] * len(some), pa.int32()),
                "number": pa.array(range(number, number + len(some)), pa.int64()),
                "n_tokens": pa.array(sizes, pa.int64()),
                "doc_ids": pa.array(documents, pa.list_(pa.int64())),
                "ids": pa.array([i.tobytes() for i in ids], pa.binary())})
            number += len(some)

    sequences = written(
        id_and_text(docs, id_col, text_col).mapInArrow(
            encode, "split int, number long, n_tokens long, doc_ids array<long>, ids binary"),
        "token-sequences", {"compression": "zstd", "parquet.compression.codec.zstd.level": str(ZSTD_LEVEL)})
    first, total = {}, 0
    for split, n in sorted(sequences.groupBy("split").count().collect()):
        first[split] = total
        total += n
    shards = -(-total // shard_sequences)
    parts = max(1, min(shards, int(spark.conf.get("spark.sql.shuffle.partitions"))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=ZSTD_LEVEL)
        for batch in batches:
            before = np.array([first[s] for s in batch["split"].to_pylist()], np.int64)
            slot = slots(before + batch["number"].to_numpy(), total, key)
            yield pa.record_batch({
                "part": pa.array((slot // shard_sequences * parts // shards).astype(np.int32)),
                "slot": pa.array(slot), "n_tokens": batch["n_tokens"], "doc_ids": batch["doc_ids"],
                "ids": pa.array([codec.compress(i, asbytes=True) for i in batch["ids"].to_pylist()],
                                pa.binary())})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        codec = pa.Codec("zstd")
        attempt = TaskContext.get().taskAttemptId()
        out, shard, due = None, -1, None
        for batch in batches:
            slot = batch["slot"].to_numpy()
            for s, ids in zip(slot.tolist(), batch["ids"].to_pylist()):
                if s // shard_sequences != shard:
                    if out:
                        _finish(store, out, root, shard, attempt)
                    shard, due = s // shard_sequences, s // shard_sequences * shard_sequences
                    out = store.open_output_stream(f"{root}/.shard-{shard:08d}-{attempt}")
                if s != due:
                    raise RuntimeError(f"slot {due} is missing")
                out.write(codec.decompress(ids, length * 2))
                due += 1
            yield pa.record_batch({
                "slot": batch["slot"], "shard": pa.array(slot // shard_sequences),
                "position": pa.array(slot % shard_sequences * length * 2),
                "n_tokens": batch["n_tokens"], "doc_ids": batch["doc_ids"]})
        if out:
            _finish(store, out, root, shard, attempt)

    return sequences.mapInArrow(
        deal, "part int, slot long, n_tokens long, doc_ids array<long>, ids binary") \
        .repartitionById(parts, "part").sortWithinPartitions("slot") \
        .mapInArrow(write, "slot long, shard long, position long, n_tokens long, doc_ids array<long>")


def _finish(store: fs.FileSystem, out, root: str, shard: int, attempt: int) -> None:
    """Close a shard and give it its name; until then readers do not see it."""
    out.close()
    store.move(f"{root}/.shard-{shard:08d}-{attempt}", f"{root}/shard-{shard:08d}.bin")


def read_sequences(folder: str, slot: int, length: int = SEQUENCE_TOKENS,
                   shard_sequences: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """The sequences from ``slot`` on, in training order."""
    store, root = fs.FileSystem.from_uri(folder)
    shard, skipped = divmod(slot, shard_sequences)
    while store.get_file_info(path := f"{root}/shard-{shard:08d}.bin").type == fs.FileType.File:
        with store.open_input_file(path) as f:
            f.seek(skipped * length * 2)
            while data := f.read(length * 2):
                yield np.frombuffer(data, "<u2")
        shard, skipped = shard + 1, 0


def read_ranks(folder: str | None = None) -> str:
    """The byte-level vocabulary's ranks in ``folder``, by default the one TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, encoding="ascii") as f:
        return f.read()


@text_job
def training_order_job(spark: SparkSession, data_dir: str, key: int = 20_240_501) -> DataFrame:
    """Write all documents as shuffled token sequences; one row per sequence with its place."""
    return write_training_order(read_table(spark, data_dir, "documents"), read_ranks(),
                                new_run_dir(spark, "training-order"), key)
