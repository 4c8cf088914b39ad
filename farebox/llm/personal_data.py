"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

Patterns find well-formed mail addresses, IP addresses, card numbers and phone
numbers.  The random field scores whole candidate spans (digits in the span,
grouping, checksum, neighbours) instead of single tokens; a dynamic program over
spans of bounded length chooses boundaries and kinds together.  It learns from the
patterns' finds in a bounded sample and adds spans that the patterns miss, such as
phone numbers without a country code and access tokens.

Only the surroundings of digits and at-signs are looked at, so plain prose costs one
search per text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import id_and_text, read_table, text_job

KINDS = ("email", "ip", "card", "phone", "secret")
PATTERN_KINDS = KINDS[:4]
# Different text stretches the random field learns from, at most.
SAMPLE_ZONES = 400
MAX_TOKENS = 24
MAX_DIGITS = 24

Span = tuple[str, int, int]

_MAIL_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Access tokens and key ids that the random field learns the kind "secret" from.
_SECRET = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|AKIA[0-9A-Z]{16})(?![0-9A-Za-z])")
_MARK = re.compile(r"[0-9@]+")
_TOKEN = re.compile(r"[0-9A-Za-z]+|.", re.S)
# Characters that can belong to a span around a digit or at-sign.
_AROUND = _MAIL_LOCAL + "()@"
_REACH = 80


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _mails(text: str) -> Iterator[tuple[int, int]]:
    """Address spans, left to right: each at-sign with the name before and the host after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _MAIL_LOCAL:
            start -= 1
        if start < at and (host := _MAIL_HOST.match(text, at)):
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed addresses and numbers, by kind and then position.

    Of each kind the leftmost matches that do not overlap are taken; one that fails its
    check (parts up to 255, checksum, number of digits) is dropped.
    """
    spans: list[Span] = [("email", s, e) for s, e in _mails(text)] if "@" in text else []
    if not re.search("[0-9]", text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = digits_of(m[0]) if m.end() - m.start() < 40 else ""
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text)
              if 8 <= len(digits_of(m[0])) <= 15]
    return spans


def zones(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits and at-signs, in which spans can lie."""
    start = end = -1
    for m in _MARK.finditer(text):
        if m.start() < end:
            end = max(end, m.end())
            continue
        before = text[max(0, end, m.start() - _REACH):m.start()]
        s = m.start() - len(before) + len(before.rstrip(_AROUND))
        after = text[m.end():m.end() + _REACH]
        e = m.end() + len(after) - len(after.lstrip(_AROUND))
        if start >= 0 and s - end <= 1:
            end = e
            continue
        if start >= 0:
            yield start, end
        start, end = s, e
    if start >= 0:
        yield start, end


N_FEATURES = 19


def span_features(text: str, start: int, end: int) -> list[int]:
    """Which of the whole-span features hold for ``text[start:end]``."""
    span = text[start:end]
    digits = digits_of(span)
    n, blank = len(digits), " " in span
    before, after = text[max(0, start - 1):start], text[end:end + 2]
    parts = span.split(".")
    letters = any(c.isalpha() for c in span)
    held = (
        True, "@" in span, "@" in span and "." in span[span.index("@"):],
        16 <= n <= 19 and not letters, 16 <= n <= 19 and not letters and passes_luhn(digits),
        8 <= n <= 15 and not letters, n < 8 and "@" not in span, span[0] == "+",
        len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts),
        letters, blank, "(" in span, len(span) >= 32 and not set(span) - set("0123456789abcdef"),
        before != "" and before in "\"'=:", before != "" and before in _AROUND,
        after != "" and (after[0].isalnum() or after[0] in "@-" or
                         after[0] == "." and after[1:].isalnum()),
        after[:1] == " " and after[1:].isdecimal(),
        not letters and not blank and "-" not in span and "." not in span,
        len(span) == 20 and n > 0 and span.isalnum() and span.isupper(),
    )
    return [i for i, x in enumerate(held) if x]


def candidates(text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, list[int]]]:
    """Spans of up to ``MAX_TOKENS`` tokens that could be personal data, with their features."""
    found = []
    for i, (start, _) in enumerate(tokens):
        if not (text[start].isalnum() or text[start] in "+(._%-"):
            continue
        digits, at = 0, False
        for j in range(i, min(len(tokens), i + MAX_TOKENS)):
            s, e = tokens[j]
            digits += len(digits_of(text[s:e])) if not at else 0
            at |= text[s] == "@"
            long_token = i == j and e - s >= 20
            if digits > MAX_DIGITS and not at and not long_token:
                break
            whole = text[e - 1].isalnum() or text[e - 1] == "-"
            if whole and (at or digits >= 7 or long_token or
                          digits >= 4 and "." in text[start:e]):
                found.append((i, j + 1, span_features(text, start, e)))
    return found


def _tokens(text: str, start: int, end: int) -> list[tuple[int, int]]:
    return [m.span() for m in _TOKEN.finditer(text, start, end)]


def best_spans(text: str, start: int, end: int, weights: np.ndarray) -> list[Span]:
    """The highest-scoring division of a stretch into spans of personal data and other tokens."""
    tokens = _tokens(text, start, end)
    options: list[list[tuple[int, float, int]]] = [[] for _ in range(len(tokens) + 1)]
    for i, j, features in candidates(text, tokens):
        scores = weights[features].sum(0)
        kind = int(scores.argmax())
        if scores[kind] > 0:
            options[j].append((i, float(scores[kind]), kind))
    best, back = [0.0], [None]
    for j in range(1, len(tokens) + 1):
        score, step = best[j - 1], None
        for i, gain, kind in options[j]:
            if best[i] + gain > score:
                score, step = best[i] + gain, (i, kind)
        best.append(score)
        back.append(step)
    spans, j = [], len(tokens)
    while j:
        if back[j] is None:
            j -= 1
        else:
            i, kind = back[j]
            spans.append((KINDS[kind], tokens[i][0], tokens[j - 1][1]))
            j = i
    return spans[::-1]


def _expected(n: int, spans: list[tuple[int, int, list[int]]], scores: np.ndarray) -> np.ndarray:
    """Probability of every candidate span and kind, over all divisions of ``n`` tokens."""
    starts: list[list[int]] = [[] for _ in range(n + 1)]
    ends: list[list[int]] = [[] for _ in range(n + 1)]
    for k, (i, j, _) in enumerate(spans):
        starts[i].append(k)
        ends[j].append(k)
    total = np.logaddexp.reduce(scores, axis=1) if len(spans) else np.zeros(0)
    left, right = np.zeros(n + 1), np.zeros(n + 1)
    for j in range(1, n + 1):
        left[j] = np.logaddexp.reduce([left[j - 1], *(left[spans[k][0]] + total[k] for k in ends[j])])
    for i in range(n - 1, -1, -1):
        right[i] = np.logaddexp.reduce([right[i + 1], *(right[spans[k][1]] + total[k] for k in starts[i])])
    around = np.array([left[i] + right[j] for i, j, _ in spans]) - left[n]
    return np.exp(scores + around[:, None])


def fit(stretches: list[str], epochs: int = 12, rate: float = 0.5) -> np.ndarray:
    """Span weights that make the patterns' finds in ``stretches`` likely (gradient ascent)."""
    examples = []
    for text in stretches:
        tokens = _tokens(text, 0, len(text))
        spans = candidates(text, tokens)
        if not spans:
            continue
        gold, done = np.zeros((len(spans), len(KINDS))), -1
        at = {(tokens[i][0], tokens[j - 1][1]): k for k, (i, j, _) in enumerate(spans)}
        known = pattern_spans(text) + [("secret", *m.span()) for m in _SECRET.finditer(text)]
        for kind, s, e in sorted(known, key=lambda x: (x[1], -x[2])):
            if s >= done and (s, e) in at:
                gold[at[s, e], KINDS.index(kind)], done = 1, e
        features = np.zeros((len(spans), N_FEATURES))
        for k, (_, _, held) in enumerate(spans):
            features[k, held] = 1
        examples.append((len(tokens), spans, features, gold))
    weights = np.zeros((N_FEATURES, len(KINDS)))
    weights[0] = -2.0
    squares = np.full_like(weights, 1e-2)
    for _ in range(epochs):
        for n, spans, features, gold in examples:
            step = features.T @ (gold - _expected(n, spans, features @ weights)) - 1e-3 * weights
            squares += step ** 2
            weights += rate * step / np.sqrt(squares)
    return weights


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          sample: int = SAMPLE_ZONES) -> np.ndarray:
    """Learn the span weights from ``sample`` different stretches, in a fixed random order of all.

    A stretch counts once however often it occurs, so frequent ones cannot fill the sample.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text[max(0, s - 2):e + 2] for text in batch["text"].to_pylist()
                     for s, e in zones(text) if e - s <= 200]
            yield pa.record_batch({"stretch": pa.array(found, pa.string())})

    stretches = id_and_text(docs, id_col, text_col).mapInArrow(run, "stretch string")
    chosen = stretches.distinct().orderBy(F.xxhash64("stretch"), "stretch").limit(sample)
    return fit([r.stretch for r in chosen.collect()])


def all_spans(text: str, base: list[Span], weights: np.ndarray) -> list[Span]:
    """The patterns' spans and those the random field adds beside them, by kind and position."""
    added = []
    for start, end in zones(text):
        added += [s for s in best_spans(text, start, end, weights)
                  if all(s[2] <= b or e <= s[1] for _, b, e in base)]
    return sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def find(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """``doc_id``, counts per pattern kind, ``base_sha256`` and ``spans`` of every text.

    Spans read ``kind:start:end`` in characters, the end exclusive; ``base_sha256`` is the
    digest of those that the patterns find.
    """
    counts = [f"n_{k}" for k in PATTERN_KINDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            base = [pattern_spans(t) for t in texts]
            columns = {"doc_id": batch["doc_id"]}
            for name, kind in zip(counts, PATTERN_KINDS):
                columns[name] = pa.array([sum(s[0] == kind for s in b) for b in base], pa.int64())
            columns["base_sha256"] = pa.array(
                [hashlib.sha256(listed(b).encode()).hexdigest() for b in base], pa.string())
            columns["spans"] = pa.array(
                [listed(all_spans(t, b, weights)) for t, b in zip(texts, base)], pa.string())
            yield pa.record_batch(columns)

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, f"doc_id long, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlaps become one."""
    kept, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            kept += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*kept, text[done:]])


def mask(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """The documents with personal data masked in their texts; all other columns stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if t is None else masked(t, all_spans(t, pattern_spans(t), weights))
                     for t in batch[text_col].to_pylist()]
            at = batch.schema.get_field_index(text_col)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


@text_job
def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and spans of personal data in every document."""
    docs = read_table(spark, data_dir, "documents")
    return find(docs, train(docs))
