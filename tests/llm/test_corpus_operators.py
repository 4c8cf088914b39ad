"""Each corpus operator against a brute-force version, a round trip or held-out labels.

The small tables are made up for the tests: they hold null, empty and repeated texts, ties,
and columns that clash with names the operators use inside.
"""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from farebox.llm import (
    byte_bpe,
    decontaminate,
    digests,
    language_model,
    personal_data,
    quality,
    quotations,
    simhash,
    suffixes,
    training_order,
)
from farebox.llm.components import smallest_reachable
from farebox.session import new_run_dir

WORDS = ["under", "the", "old", "bridge", "water", "runs", "Ünder", "slow", "7", "and", "deep"]


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    long = [" ".join(rng.choices(WORDS, k=n)) for n in (900, 300, 150, 150, 40, 12, 3)]
    shared = " ".join(rng.choices(WORDS, k=120))
    return [None, "", "a", " \n\t", *long, long[1], long[1] + " end", "x " + shared + " y", shared,
            "Ja Ja " * 400, "Ja Ja " * 400, "é" * 500, "It's 日本語 🎉  ok\r\n<|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, i, "p") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, fp int, part string")


@pytest.fixture(scope="module")
def stored(spark, docs):
    path = new_run_dir(spark, "test-documents")
    docs.repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_byte_bpe_round_trip_equals_the_rank_encoder(docs):
    definition = byte_bpe.read_vocabulary(byte_bpe.vocabulary_path())
    encoding = training_order._encoding(training_order.read_ranks())
    assert isinstance(encoding, tiktoken.Encoding)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    encoded = byte_bpe.encode(docs, definition)
    for r in encoded.collect():
        text = texts[r.doc_id]
        assert r.ids == encoding.encode_ordinary(text)
        assert len(r.starts) == len(r.ids) and (not r.ids or (r.starts[0], r.ends[-1]) == (0, len(text)))
    assert {r.doc_id: bytes(r.data).decode() for r in byte_bpe.decode(encoded, definition).collect()} == texts


def test_benchmark_passages_against_every_window(spark, docs):
    texts = made_up_texts()
    items = [(1, " ".join(texts[5].split()[20:45])), (2, "Runs, SLOW"), (3, None), (4, "?!"), (2, texts[10])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+",
                          re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for block in (32_000_000, 200):
        blocks = list(decontaminate.benchmark_blocks(benchmark, "item_id", "text", block))
        assert sum(map(len, blocks)) == 4
    found = {r.doc_id: (r.n_words, r.n_hit, r.items)
             for r in decontaminate.find_passages(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        own, hit, names = words(text), set(), set()
        for item, passage in items:
            theirs = words(passage)
            size = min(10, len(theirs))
            windows = {tuple(theirs[k:k + size]) for k in range(len(theirs) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    names.add(str(item))
        assert found[i * 3] == (len(own), len(hit), sorted(names))
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, (_, n, _) in found.items() if not n}


def test_simhash_groups_against_all_pairs(docs):
    def slow(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    fps = {i * 3: slow(t) for i, t in enumerate(made_up_texts())}
    group = {d: d for d in fps}
    for _ in fps:
        group = {a: min(group[b] for b in fps if (fps[a] ^ fps[b]).bit_count() <= 4) for a in fps}
    found = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {d: (fps[d], group[d]) for d in fps}


def test_near_links_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 60)
    flips = [np.bitwise_xor.reduce(1 << rng.choice(62, k, replace=False)) for k in rng.integers(0, 7, 600)]
    fps = sorted({int(x) for x in np.repeat(base, 10) ^ np.array(flips)})
    nodes = spark.createDataFrame(list(enumerate(fps)), "node long, fp long")
    found = {r.a: r.b for r in smallest_reachable(simhash.near_links(nodes)).collect()}
    group = list(range(len(fps)))
    near = [[j for j, b in enumerate(fps) if (a ^ b).bit_count() <= 4] for a in fps]
    while (now := [min(group[j] for j in near[i]) for i in range(len(fps))]) != group:
        group = now
    assert [found.get(i, i) for i in range(len(fps))] == group


def test_repeated_strings_against_every_string(docs):
    texts = {i * 3: (t or "").encode() for i, t in enumerate(made_up_texts())}
    seen = Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    for r in suffixes.remove_repeated(docs).collect():
        text = texts[r.doc_id]
        cut = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                cut[i:i + 400] = True
        assert bytes(r.kept) == bytes(b for b, c in zip(text, cut) if not c)
        assert (r.n_bytes, r.n_removed) == (len(text), cut.sum())
        assert r.n_spans == (np.diff(cut.astype(int), prepend=0) == 1).sum()


def test_fingerprints_of_equal_edited_and_other_texts(docs):
    rows = digests.compare_with_successors(docs).orderBy("doc_id").collect()
    texts = [t or "" for t in made_up_texts()]
    by_text: dict[str, set[str]] = {}
    for i, r in enumerate(rows):
        changed = digests.edited(texts[i], texts[(i + 1) % len(texts)])
        assert r.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        by_text.setdefault(texts[i], set()).add(r.fingerprint)
    assert len(rows) == len(texts) and all(len(f) == 1 for f in by_text.values())
    assert rows[4].near_edited > 0.3


def test_personal_data_patterns_and_what_the_random_field_adds(spark):
    text = "Mail jo.li@mail.example.com or +1 (212) 555-0100, host 10.0.0.255 and 300.1.1.1, " \
           "card 4111 1111 1111 1111 or 4111111111111112."  # all made up for the test
    base = [(k, text[s:e]) for k, s, e in personal_data.pattern_spans(text)]
    assert base == [("email", "jo.li@mail.example.com"), ("ip", "10.0.0.255"),
                    ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]
    key = hashlib.sha1(b"made up").hexdigest()
    sample = [f"token = \"{hashlib.sha1(str(i).encode()).hexdigest()}\"" for i in range(30)] + [text] * 20
    weights = personal_data.fit(sample)
    mine = f'{text} token = "{key}"'
    docs = spark.createDataFrame([(1, mine, 0), (2, None, 0), (3, "plain 3.5", 0)], "doc_id long, text string, n int")
    found = {r.doc_id: r.spans for r in personal_data.find(docs, weights).collect()}
    assert found[2] == found[3] == "" and f"secret:{mine.index(key)}" in found[1]
    masked = {r.doc_id: r.text for r in personal_data.mask(docs, weights).collect()}
    assert masked[2] is None and "<EMAIL>" in masked[1] and key not in masked[1]


def test_personal_data_learns_the_same_from_repeated_documents(spark):
    texts = [f"call +1 212 555 {i:04} now" for i in range(20)] + ["version 2.0"]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = personal_data.train(docs)
    repeated = docs.crossJoin(spark.range(1000)).select("doc_id", "text")
    assert np.array_equal(personal_data.train(repeated), weights)


def test_quality_separates_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality.quality_job(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    good = [r.predicted for r in rows if r.quality == 1]
    bad = [r.predicted for r in rows if r.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.4


def test_quality_without_labels_scores_every_text(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.score(docs, quality.train(docs, none)).collect()} == {0.5}


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model_sums_to_one_and_counts_exactly(spark, stored, order):
    rows = language_model.score(stored, F.col("doc_id") % 2 == 0, order=order, block_words=300).collect()
    texts = {i * 3: (t or "").encode().lower().split() + [b""] for i, t in enumerate(made_up_texts())}
    count = Counter(w for d, t in texts.items() if d % 2 == 0 for w in t)
    total = sum(count.values())
    for r in rows:
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in texts[r.doc_id])
        assert (r.n_tokens, r.train_tokens) == (len(texts[r.doc_id]), total)
        assert r.n_known == sum(count[w] > 0 for w in texts[r.doc_id]) and math.isclose(r.base_score, base)

    def sequences(text, length):
        padded = [b""] * (length - 1) + text
        return [tuple(padded[i:i + length]) for i in range(len(text))]

    kept, seen_after = {}, {}
    for length in range(1, order + 1):
        counts = Counter(s for d, t in texts.items() if d % 2 == 0 for s in sequences(t, length))
        sizes = Counter(counts.values())
        factors = language_model.discount_factors(np.array([sizes[r] for r in range(1, 7)]))
        for s, c in counts.items():
            kept[s] = c * factors[min(c, 6)]
            seen_after.setdefault(s[:-1], Counter())[s[-1]] = c
    unknown = 1 - sum(kept[w,] for w in count) / (total + 1)

    @functools.cache
    def chance(context, word):
        seen = seen_after.get(context, Counter())
        if word in seen:
            return kept[*context, word] / (seen.total() + 1)
        if not context:
            return unknown
        return share(context) * chance(context[1:], word)

    @functools.cache
    def share(context):
        seen = seen_after.get(context, ())
        left, lower = (1 - sum(chance(c, w) for w in seen) for c in (context, context[1:]))
        return left / lower if seen else 1

    for context in [c for c in seen_after if len(c) == order - 1][:200]:
        assert math.isclose(sum(chance(context, w) for w in [*count, "never seen"]), 1)
    for r in rows:
        expected = sum(math.log10(chance(s[:-1], s[-1])) for s in sequences(texts[r.doc_id], order))
        assert math.isclose(r.score, expected, rel_tol=1e-9)


def test_language_model_stores_only_the_weights_it_uses(spark, monkeypatch):
    """A text that training holds word for word never backs off, whatever contexts it shares with others."""
    folders, ask = {}, language_model._ask
    monkeypatch.setattr(language_model, "_ask", lambda *args: folders.setdefault(args[-1], ask(*args)))
    words = [f"w{i * i % 37}" for i in range(400)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i in range(6)], "doc_id long, text string").repartition(3)
    scores = {r.score for r in language_model.score(docs, F.col("doc_id") % 2 == 0, block_words=300).collect()}
    stored = spark.read.parquet(folders["backoff-weights"]).collect()
    assert len(scores) == 1
    assert sum(len(language_model._numbers(bytes(r.answer), np.float64)) for r in stored) == 0


def test_training_order_is_a_permutation_and_reads_back(spark, stored):
    for total in (1, 2, 5, 1000):
        assert sorted(training_order.slots(np.arange(total), total, 9)) == list(range(total))
    folder = new_run_dir(spark, "test-order")
    written = training_order.write_training_order(
        stored, training_order.read_ranks(), folder, 9, length=64, shard_sequences=5).collect()
    assert sorted(r.slot for r in written) == list(range(len(written)))
    read = list(training_order.read_sequences(folder, 0, 64, 5))
    again = list(training_order.read_sequences(folder, 7, 64, 5))
    assert len(read) == len(written) and all((a == b).all() for a, b in zip(read[7:], again))
    encoding = training_order._encoding(training_order.read_ranks())
    ids = Counter(int(i) for s in read for i in s)
    ids.pop(encoding.n_vocab)
    assert ids == Counter(i for t in made_up_texts() for i in encoding.encode_ordinary(t or ""))


def test_quotations_rebuild_the_reply_order(spark):
    mails = [  # made up for the test
        (1, 10, 1, "Shall we meet?"), (1, 11, 2, "> Shall we  MEET?\nYes, at noon."),
        (1, 12, 3, ">> Shall we meet?\n> Yes, at noon.\nFine."), (1, 13, 4, "> Shall we meet?\nNo."),
        (1, 13, 4, "> Shall we meet?\nNo."), (2, 20, 1, "Shall we meet?"), (2, 21, None, None), (None, 5, 1, "x")]
    rows = quotations.link_quotations(spark.createDataFrame(
        mails, "list_id long, message_id long, sent long, text string")).collect()
    assert {r.message_id: (r.answers, r.thread_id, r.depth, r.text) for r in rows} == {
        10: (None, 10, 0, "Shall we meet?"), 11: (10, 10, 1, "Yes, at noon."), 12: (11, 10, 2, "Fine."),
        13: (10, 10, 1, "No."), 20: (None, 20, 0, "Shall we meet?"), 21: (None, 21, 0, "")}


@pytest.mark.parametrize("few_writers", [0, 2, 10])
def test_quotations_tell_writers_of_the_same_words_apart(spark, few_writers):
    mails = [  # made up for the test
        (1, "Paint it red?"), (2, "Or blue?"), (3, "> Paint it red?\nI agree"), (4, "> Or blue?\nI agree"),
        (5, ">> Paint it red?\n> I agree\nGood."), (6, ">> Or blue?\n> I agree\nFine."),
        (7, "> I agree\nWith whom?"), (8, "Who paints?\nJo Li, Painters' Guild"),
        (9, "At noon.\nBring it.\nJo Li, Painters' Guild"), (10, "Later.\nJo Li, Painters' Guild"),
        (11, "> At noon.\n> Jo Li, Painters' Guild\nYes.")]
    many = [(i, "I agree") for i in range(100, 400)] + [(i, "> I agree\nSo do I") for i in range(1000, 1300)]
    rows = [(1, i, i, t) for i, t in mails] + [(2, i, i % 900, t) for i, t in many]
    messages = spark.createDataFrame(rows, "list_id long, message_id long, sent long, text string")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # so that one passage's writers lie in several parts
    try:
        found = {r.message_id: r.answers for r in quotations.link_quotations(messages, few_writers).collect()}
    finally:
        spark.conf.set(coalesce, before)
    expected = {3: 1, 4: 2, 5: 3, 6: 4, 7: 4, 11: 9} | {i: i - 900 for i in range(1000, 1300)}
    assert {i: answers for i, answers in found.items() if answers} == expected


@pytest.mark.parametrize("few_writers", [0, 3, 1000])
def test_quotations_find_an_old_writer_of_several_frequent_lines(spark, few_writers):
    rng = random.Random(5)
    lines = ["Bring a brush.", "At noon.", "Wear old clothes.", "No dogs.", "Call me"]  # made up for the test
    texts = [rng.sample(lines, rng.choice([1, 1, 2, 3])) for _ in range(150)]
    held = [[t[0], f"number {i}", *t[1:]] for i, t in enumerate(texts)]  # no quote holds a whole message
    asked = [rng.sample(lines, rng.choice([2, 3])) for _ in range(60)]
    mails = [(1, i, i, "\n".join(t)) for i, t in enumerate(held)] + [
        (1, 1000 + i, 2 * i + 20, "\n".join(f"> {line}" for line in t)) for i, t in enumerate(asked)]
    messages = spark.createDataFrame(mails, "list_id long, message_id long, sent long, text string")
    found = {r.message_id: r.answers for r in quotations.link_quotations(messages, few_writers).collect()}
    for i, t in enumerate(asked):
        def in_common(writer, t=t):
            both = set(t) & set(texts[writer])
            return sum(map(len, both)), len(both), writer
        assert found[1000 + i] == max(range(min(150, 2 * i + 21)), key=in_common)


def test_pipeline_keeps_one_row_of_near_duplicates_whatever_their_ids(spark):
    one, two, three = (" ".join(random.Random(i).choices(WORDS, k=80)) for i in range(3))
    rows = [(1, one), (1, one), (2, one), (1, two), (None, two), (None, three), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, one), (1, two), (None, three)])


def test_pipeline_returns_token_ids(spark, docs):
    encoded = corpus_pipeline.encode_documents(spark, docs, "")
    definition = byte_bpe.read_vocabulary(byte_bpe.vocabulary_path())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id: bytes(r.data).decode() for r in byte_bpe.decode(encoded, definition).collect()} == texts


def test_every_operator_takes_an_empty_table(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    definition = byte_bpe.read_vocabulary(byte_bpe.vocabulary_path())
    path = new_run_dir(spark, "test-empty")
    none.write.parquet(path)
    stored = spark.read.parquet(path)
    results = [
        byte_bpe.round_trip(none, definition), decontaminate.find_passages(none, benchmark),
        simhash.near_duplicates(none), suffixes.remove_repeated(none),
        digests.compare_with_successors(none), personal_data.find(none, personal_data.train(none)),
        quality.score(none, quality.train(none, spark.createDataFrame([], "doc_id long, quality int"))),
        language_model.score(stored, F.lit(True)),
        training_order.write_training_order(stored, training_order.read_ranks(), f"{path}-order", 1)]
    assert [r.count() for r in results] == [0] * len(results)
