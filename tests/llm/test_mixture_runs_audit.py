"""Source mixing, periodic runs and the source audit against plain Python versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farebox.llm import mixture, periodic, source_audit
from farebox.llm.vocabulary import Transducer, look_up, number_terms, store_ranges
from farebox.llm.tables import written

SCHEMA = "doc_id long, text string, lang string, source string, size int, shard string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    words = ["Sea", "sea", "über", "stone,", "42", "the", "ox\x0bcart", "ay-ay", "日本語"]
    rows = [(i, " ".join(rng.choices(words[i % 4:], k=rng.choice([0, 3, 8, 20]))), rng.choice(["en", "de", None]),
             rng.choice(["a", "a", "a", "b", "Z", "", None]), i, "x") for i in range(90)]
    return [*rows, rows[0], (3, None, None, None, None, None), (None, "no id here", "en", "b", 1, "y"),
            (500, "long " * 3000, "en", "big", 1, "y"), (501, " \n ", "en", "void", 1, "y")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


def n_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_mixture_meets_every_target(docs):
    sizes = Counter()
    for row in made_up_rows():
        sizes[row[3]] += n_words(row[1])
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    targets, free = {}, set(names)
    while True:  # share out by weight, fix those above three times their size, and share the rest again
        left = sum(sizes.values()) - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        above = {s for s in free if share[s] > 3 * sizes[s]}
        if not above:
            break
        targets.update({s: 3 * sizes[s] for s in above})
        free -= above
    targets.update(share)

    measured = mixture.measure(docs)
    table = written(mixture.source_targets(measured), "test-targets")
    assert {r.source: pytest.approx(r.target) for r in table.collect()} == targets
    uses = mixture.mix(measured, table, block_words=50, shard_blocks=8).collect()
    taken, by_row, by_shard = Counter(), Counter(), Counter()
    sources = {r.row_key: r.source for r in measured.collect()}
    for r in uses:
        taken[sources[r.row_key]] += r.words
        by_row[r.row_key] += r.words
        by_shard[r.shard] += 1
    assert all(taken[s] == round(t) for s, t in targets.items())
    assert all(by_row[r.row_key] <= 3 * r["size"] for r in measured.collect())
    again = mixture.mix(mixture.measure(docs.repartition(5)), table, block_words=50, shard_blocks=8)
    assert sorted((r.shard, r.place, r.words) for r in again.collect()) == sorted((r.shard, r.place, r.words) for r in uses)

    texts = mixture.mixed_texts(docs, mixture.mix(measured, table))
    assert sum(n_words(r.text) for r in texts.collect()) == sum(taken.values())


def test_every_block_is_dealt_once_to_shards_of_equal_size(spark):
    quotas = {0: 700, 1: 41, 2: 1}
    table = spark.createDataFrame(list(quotas.items()), "source_no int, n_blocks long")
    dealt = mixture.deal_blocks(table, shard_blocks=20).collect()
    assert sorted((r.source_no, r.drawn) for r in dealt) == [(s, b) for s, n in quotas.items() for b in range(n)]
    sizes = Counter(r.shard for r in dealt)
    assert len(sizes) == 38 and max(sizes.values()) <= 20


def test_drawn_blocks_follow_the_hypergeometric_distribution(spark):
    deck, marked, drawn, tries = 40, 9, 20, 20_000
    chances = spark.range(tries).select(((F.col("id") + 0.5) / tries).alias("chance"))
    got = Counter(r.n for r in chances.select(mixture.hypergeometric(
        F.lit(deck), F.lit(marked), F.lit(drawn), F.col("chance")).alias("n")).collect())
    for n in range(marked + 1):
        assert abs(got[n] - tries * comb(marked, n) * comb(deck - marked, drawn - n) / comb(deck, drawn)) <= 1


def all_runs(words: list) -> list[tuple[int, int, int]]:
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        equal = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + q >= max(12, 2 * q):
                    runs.setdefault((start, i - start + q), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


def test_runs_against_all_periods():
    rng = random.Random(1)
    for _ in range(600):
        n = rng.choice([12, 13, 20, 40, 70, 150, 300])
        words = rng.choices(range(rng.choice([1, 2, 3, 5, 30])), k=n)
        start = rng.randrange(n)
        period = rng.randint(1, max(1, (n - start) // 2))
        words = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
        numbers = {}
        coded = np.array([numbers.setdefault(w, len(numbers)) for w in words])
        assert [tuple(r) for r in periodic.find_runs(coded).tolist()] == all_runs(words)


def test_transform_multiplies_exactly():
    rng = np.random.default_rng(4)
    a, b = rng.integers(0, periodic.PRIME, (2, 3, 8)).astype(np.uint64)
    product = periodic.transform_back(periodic.transform(a) * periodic.transform(b) % np.uint64(periodic.PRIME))
    for x, y, z in zip(a.tolist(), b.tolist(), product.tolist()):
        assert z == [sum(x[i] * y[(k - i) % 8] for i in range(8)) % periodic.PRIME for k in range(8)]


def test_collapsed_texts(spark, docs):
    more = [(1000, "so " + "a b c " * 5 + "end", None, None, None, None), (1001, "", None, None, None, None)]
    table = docs.union(spark.createDataFrame(more, SCHEMA))
    rows = periodic.summarise(periodic.collapse_runs(table)).collect()
    assert len(rows) == table.count()
    found = {r.doc_id: r for r in periodic.collapse_runs(table).collect()}
    assert found[1000].collapsed == "so a b c end" and [tuple(r) for r in found[1000].runs] == [(1, 15, 3)]
    assert found[500].collapsed == "long" and found[1001].collapsed == "" and found[1001].runs == []
    assert {r.doc_id: (r.start, r.length, r.period, r.exponent_milli) for r in rows}[1000] == (1, 15, 3, 5000)
    assert {r.doc_id: (r.n_runs, r.start, r.exponent_milli) for r in rows}[1001] == (0, None, None)


def test_transducers_number_terms_in_order(spark):
    rng = random.Random(2)
    terms = sorted({"".join(rng.choices("abü", k=rng.randint(1, 6))).encode() for _ in range(400)})
    one = Transducer.from_bytes(Transducer.build(terms).to_bytes())
    others = [b"", b"zz", terms[3] + b"q", terms[5][:-1] + b"\xff"]
    assert one.ordinals(terms + others).tolist() == [*range(len(terms)), -1, -1, -1, -1]
    table = spark.createDataFrame([(t.decode(),) for t in terms], "term string").repartition(4)
    numbered = written(number_terms(table, range_terms=30), "test-terms")
    ordinals = {r.term.encode(): r.ordinal for r in numbered.collect()}
    assert sorted(ordinals, key=ordinals.get) == terms
    asked = sorted([*terms, *others])
    assert look_up(store_ranges(numbered), asked).tolist() == [ordinals.get(t, -1) for t in asked]


def test_sources_compared_term_by_term(docs):
    seen, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _, _ in made_up_rows():
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        seen[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
        groups[lang or ""].add(source or "")
    expected = []
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= 6]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources - {s})
            terms = sorted((whole[t] - own[s][t], t.encode()) for t in kept
                           if counts[lang, s][t] and own[s][t] > whole[t])[:3]
            expected += [(lang, s, part, item.decode(), -value, rank) for part, ranked in (("pair", pairs), ("term", terms))
                         for rank, (value, item) in enumerate(ranked, 1)]
    got = source_audit.compare_sources(docs, min_documents=6, top_terms=3)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert any(e[2] == "term" for e in expected)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    measured = mixture.measure(empty)
    assert mixture.mix(measured, mixture.source_targets(measured)).count() == 0
    assert periodic.summarise(periodic.collapse_runs(empty)).count() == 0
    assert source_audit.compare_sources(empty).count() == 0


def test_pipeline_stages_keep_clashing_columns_and_miss_no_length(spark):
    text = "the river bends past seven old mills before it meets the sea near a quiet harbour town"
    rows = [(1, text, "mine"), (2, text, "other"), (None, text, "no id"), (3, "mail me at a.person@example.org now", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, row_key_0 string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, table, "")
    assert kept.columns == table.columns
    assert sorted((r.doc_id, r.row_key_0) for r in kept.collect()) == [(1, "mine"), (3, None)]
    masked = corpus_pipeline.mask_personal_data(spark, table, "")
    assert masked.columns == table.columns
    assert {r.doc_id: r.text for r in masked.collect()}[3] == "mail me at <EMAIL> now"
