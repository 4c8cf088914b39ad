"""Which sources of a corpus use other words than the rest, and which words set them apart.

For every language the terms that enough of its documents use are kept.  They are numbered by a
transducer vocabulary, through which all texts are then counted again, source by source, so that
only small numbers are shuffled and rare terms cost nothing.  A source's share of each term is a
whole number of billionths, so all sums are exact and the same on every run.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tables import read_table, text_job, written
from farebox.llm.vocabulary import look_up, number_terms, store_ranges

MIN_DOCUMENTS = 30
TOP_TERMS = 50
BILLION = 1_000_000_000
# Added to every count.
SMOOTHING = 5
# Different terms a task counts before it passes the counts on.
TERMS_AT_ONCE = 300_000
# Letters A-Z become small, other ASCII signs than letters become blanks.
_TO_TERMS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters and of all signs beyond ASCII."""
    return text.translate(_TO_TERMS).split()


def document_counts(texts: DataFrame, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """``term, documents``: how many documents hold each term, as ``language NUL term``.

    ``texts`` has ``lang, source, text`` without nulls.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch({"term": pa.array([t.decode() for t in seen], pa.string()),
                                    "documents": pa.array(list(seen.values()), pa.int64())})

        for batch in batches:
            for lang, text in zip(*(batch[c].cast(pa.binary()).to_pylist() for c in ("lang", "text"))):
                prefix = lang + b"\0"
                seen.update([prefix + t for t in set(terms_of(text))])
                if len(seen) >= terms_at_once:
                    yield counted()
                    seen.clear()
        yield counted()

    return texts.mapInArrow(run, "term string, documents long").groupBy("term") \
        .agg(F.sum("documents").alias("documents"))


def count_terms(texts: DataFrame, vocabulary: str, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """``lang, source, ordinal, n``: occurrences of every vocabulary term in each source's texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: defaultdict[tuple[bytes, bytes], Counter[bytes]] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            keys = sorted({lang + b"\0" + t for (lang, _), counts in seen.items() for t in counts})
            ordinals = dict(zip(keys, look_up(vocabulary, keys).tolist()))
            for (lang, source), counts in seen.items():
                rows = [(o, n) for t, n in counts.items() if (o := ordinals[lang + b"\0" + t]) >= 0]
                yield pa.record_batch({
                    "lang": pa.array([lang.decode()] * len(rows), pa.string()),
                    "source": pa.array([source.decode()] * len(rows), pa.string()),
                    "ordinal": pa.array([o for o, _ in rows], pa.int64()), "n": pa.array([n for _, n in rows], pa.int64())})
            seen.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c].cast(pa.binary()).to_pylist()
                                            for c in ("lang", "source", "text"))):
                counts = seen[lang, source]
                held -= len(counts)
                counts.update(terms_of(text))
                held += len(counts)
                if held >= terms_at_once:
                    yield from counted()
                    held = 0
        yield from counted()

    return texts.mapInArrow(run, "lang string, source string, ordinal long, n long") \
        .groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def _billionths(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of ``n`` in ``total``, in billionths and at least one."""
    wide = [c.cast("decimal(20,0)") for c in (n + SMOOTHING, total + SMOOTHING * terms)]
    return F.call_function("div", wide[0] * F.lit(BILLION), wide[1]) + 1


def _pair_sums(shares: DataFrame) -> DataFrame:
    """``lang, a, b, value``: summed differences of the shares of every two sources of a language.

    ``shares`` has one row per term: ``lang``, the numbers of the sources that use it, their shares,
    and ``unused``, the share of an unused term for every source.  A task adds up its terms and
    holds one sum for each two sources of a language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            sizes = np.diff(batch["numbers"].offsets.to_numpy())
            term = np.repeat(np.arange(len(langs)), sizes)
            numbers, used = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("numbers", "shares"))
            for lang in set(langs):
                rows = np.flatnonzero(langs == lang)
                unused = np.array(batch["unused"][int(rows[0])].as_py(), np.int64)
                dense = np.tile(unused, (len(langs), 1))
                own = langs[term] == lang
                dense[term[own], numbers[own]] = used[own]
                dense = dense[rows]
                total = sums.setdefault(lang, np.zeros((len(unused), len(unused)), np.int64))
                for a in range(len(unused)):
                    total[a] += np.abs(dense - dense[:, a:a + 1]).sum(axis=0)
        for lang, total in sums.items():
            for a, row in enumerate(total):
                yield pa.record_batch({
                    "lang": pa.array([lang] * len(row), pa.string()), "a": pa.array([a] * len(row), pa.int32()),
                    "b": pa.array(range(len(row)), pa.int32()), "value": pa.array(row, pa.int64())})

    return shares.mapInArrow(run, "lang string, a int, b int, value long") \
        .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
                    text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank``: how every source of a language differs.

    Part ``pair`` ranks the language's other sources by the summed difference of their term shares.
    Part ``term`` ranks the terms that the source uses more than its language does, up to
    ``top_terms``.  Equal values are ranked by item.  Null texts, languages and sources count as
    empty ones; a language without kept terms gives pairs of value 0.  Each row is a document.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in
                          ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    kept = document_counts(texts).filter(F.col("documents") >= min_documents)
    terms = written(number_terms(kept), "numbered-terms")
    counts = written(count_terms(texts, store_ranges(terms)), "term-counts")

    item = F.substring_index("term", "\0", -1)
    terms = terms.select("ordinal", item.alias("item"),
                         F.expr("left(term, length(term) - length(substring_index(term, '\\0', -1)) - 1)").alias("lang"))
    in_lang = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("lang_n"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms")).join(
        in_lang.groupBy("lang").agg(F.sum("lang_n").alias("lang_total")), "lang", "left")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = written(
        texts.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]).withColumn("number", number), "sources")

    shares = counts.join(groups, ["lang", "source"]).withColumn(
        "share", _billionths(F.col("n"), F.col("total"), F.col("terms")))

    others = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"))
    unused = groups.filter("terms > 0").groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct(
        "number", _billionths(F.lit(0), F.col("total"), F.col("terms")).alias("share")))),
        lambda s: s["share"]).alias("unused"))
    by_term = shares.groupBy("lang", "ordinal").agg(F.collect_list(F.struct("number", "share")).alias("used")) \
        .select("lang", F.col("used.number").alias("numbers"), F.col("used.share").alias("shares")).join(unused, "lang")
    pairs = groups.select("lang", "source", F.col("number").alias("a")).join(others, "lang").filter("a <> b") \
        .join(_pair_sums(by_term), ["lang", "a", "b"], "left") \
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(ranked))

    more = shares.join(in_lang, ["lang", "ordinal"]).withColumn(
        "value", F.col("share") - _billionths(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).filter("value > 0")
    by_ordinal = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    top = more.withColumn("rank", F.row_number().over(by_ordinal)).filter(F.col("rank") <= top_terms)
    return pairs.union(top.join(terms.drop("lang"), "ordinal").select(
        "lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))


@text_job
def source_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of every language differ in their words, over all documents."""
    return compare_sources(read_table(spark, data_dir, "documents"))
