"""Byte-level BPE: encoding texts to token ids with character offsets, and decoding them.

A text is cut by the vocabulary's split pattern; each distinct piece of a batch
is encoded once by the ``tokenizers`` library and the ids are put together per
text.  Decoding maps every id to its token's characters and each character back
to the byte it stands for, so tokens that hold only part of a character join up
to the exact input bytes.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from farebox.llm.tables import id_and_text, read_table, text_job

# The split pattern published with the vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Pieces whose ids a Python worker remembers; beyond it, the memory starts afresh.
PIECES_REMEMBERED = 120_000
# Pieces handed to the library in one call; its result objects are large.
PIECES_AT_ONCE = 1000
# Texts whose ids are held as Python numbers at a time.
TEXTS_AT_ONCE = 50


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """One loaded vocabulary with its piece memory."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.split = regex.compile(SPLIT_PATTERN).findall
        to_byte = byte_characters()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if all(c in to_byte for c in token):
                self.token_bytes[i] = bytes(to_byte[c] for c in token)
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text, in order."""
        pieces = [self.split(t) for t in texts]
        new = list(set().union(*pieces).difference(self.known)) if pieces else []
        if len(self.known) + len(new) > PIECES_REMEMBERED:
            new = list(set().union(*pieces))
            self.known.clear()
        for i in range(0, len(new), PIECES_AT_ONCE):
            some = new[i:i + PIECES_AT_ONCE]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update((p, tuple(e.ids)) for p, e in zip(some, encoded))
        ids_of = self.known.__getitem__
        for found in pieces:
            yield list(chain.from_iterable(map(ids_of, found)))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes the ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def offsets(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token and the one after its last.

        A character split over several tokens belongs to each of them.
        """
        raw = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        ends = np.cumsum([len(self.token_bytes[i]) for i in ids], dtype=np.int64)
        starts = np.concatenate(([0], ends[:-1])).astype(np.int64) if len(ends) else ends
        return character[starts].astype(np.int32), (character[ends - 1] + 1).astype(np.int32)


@functools.lru_cache(maxsize=2)
def _loaded(definition: str) -> ByteBpe:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteBpe(definition)


def read_vocabulary(path: str) -> str:
    """The tokenizer definition as text; it travels to the executors with the job."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``doc_id, ids, starts, ends``: token ids and character offsets of every text.

    ``vocabulary`` is a tokenizer definition from ``read_vocabulary``.  A null or
    empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(shared.value)
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            texts = batch["text"].to_pylist()
            ids = list(bpe.encode(texts))
            spans = [bpe.offsets(t, i) for t, i in zip(texts, ids)]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "ids": pa.array(ids, pa.list_(pa.int32())),
                "starts": pa.array([s for s, _ in spans], pa.list_(pa.int32())),
                "ends": pa.array([e for _, e in spans], pa.list_(pa.int32()))})

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id",
           ids_col: str = "ids") -> DataFrame:
    """``doc_id, data``: the bytes each list of token ids stands for; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(shared.value)
        for batch in batches:
            data = [bpe.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "data": pa.array(data, pa.binary())})

    return encoded.selectExpr(f"cast(`{id_col}` as long) as doc_id", f"`{ids_col}` as ids") \
        .mapInArrow(run, "doc_id long, data binary")


def round_trip(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Encode every text and decode its ids again, keeping only counts and digests.

    ``doc_id, n_tokens, ids_sha256`` (decimal ids joined by blanks) and
    ``decoded_sha256`` (the decoded bytes).  Both directions run in one pass, so
    no token list is stored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(shared.value)
        decimal = [str(i) for i in range(len(bpe.token_bytes))]
        for batch in batches:
            counts, digests, decoded = [], [], []
            for ids in bpe.encode(batch["text"].to_pylist()):
                counts.append(len(ids))
                listed = " ".join(map(decimal.__getitem__, ids))
                digests.append(hashlib.sha256(listed.encode()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(digests, pa.string()),
                "decoded_sha256": pa.array(decoded, pa.string())})

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@text_job
def token_round_trip_job(spark: SparkSession, data_dir: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, with the digest of its decoded ids."""
    return round_trip(read_table(spark, data_dir, "documents"),
                      read_vocabulary(vocabulary_path(tokenizer_dir)))
