"""Mix the sources of a corpus so that each gives a target share of the words.

A source's documents are laid out in a random order, repeated as often as its target needs,
and the stretch up to the target is cut into blocks of equally many words.  The training
shards share these blocks: a tree splits the number of blocks that every source must give in
two, again and again, until each part is one shard.  How many blocks of a source fall into
the first half of a split is drawn from the multivariate hypergeometric distribution, as if
all blocks had been shuffled as one deck, so every shard is a fair sample of the whole mix
and the sources still give exactly what they must.  Each shard then takes its own blocks of a
permuted list and orders their documents at random.

Only the word counts travel; texts are joined to the finished mix.  All random choices follow
from the seed and the documents, so a second run gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tables import read_table, text_job, written

# A source gives each of its words at most so many times.
MOST_COPIES = 3
BLOCK_WORDS = 32_768
SHARD_BLOCKS = 128
# From here on the tree is split by many tasks at once.
SPREAD_FROM_LEVEL = 8
_WORD = r"[^\x20\x09-\x0D]+"
# A prime above any number of blocks: stepping by it visits every block once.
_STEP = 2_147_483_647


def repeating_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """``source, weight``: the distinct sources in code-point order, null last, weigh 1 to ``cycle``
    and again from 1."""
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source").distinct().select(
        "source", ((F.row_number().over(ordered) - 1) % cycle + 1).cast("double").alias("weight"))


def share_out(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target``: the words each source gives, so that together they give all words once.

    ``sources`` has one row per source with ``source_size, weight`` (above 0).  A source whose
    share is more than ``most_copies`` times its size stops there; the others share the excess by
    weight, until none is above.  With the sources ordered by how soon they are full, every place
    in this order gives a rate per weight as if just the sources before it were full; the greatest
    of these rates is the one that shares out all words.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.col("source_size") * most_copies
    by_fullness = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    rate = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum(full).over(by_fullness.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        / F.sum("weight").over(by_fullness.rowsBetween(0, Window.unboundedFollowing))
    return sources.withColumn("rate", rate).withColumn("target", F.least(
        full.cast("double"), F.max("rate").over(everything) * F.col("weight"))).drop("rate")


def _bind(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def hypergeometric(deck: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` cards are marked when a deck holds ``marked`` such cards.

    ``chance``, between 0 and 1, picks the number by the distribution's cumulated weights.  They
    follow from one another by their ratio, and those over 12 standard deviations from the mean
    are too small to be picked.
    """
    def pick(span: Column) -> Column:
        def ratio(x):
            return (marked - x).cast("double") * (drawn - x) / ((x + 1) * (deck - marked - drawn + x + 1))

        numbers = F.sequence(span["first"], span["last"])
        total = F.aggregate(
            numbers, F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum")),
            lambda s, x: F.struct((s["weight"] * F.when(x < span["last"], ratio(x)).otherwise(0.0)).alias("weight"),
                                  (s["sum"] + s["weight"]).alias("sum")))["sum"]
        return F.aggregate(
            numbers, F.struct(F.lit(1.0).alias("weight"), (chance * total).alias("left"), span["first"].alias("at")),
            lambda s, x: F.struct((s["weight"] * F.when(x < span["last"], ratio(x)).otherwise(0.0)).alias("weight"),
                                  (s["left"] - s["weight"]).alias("left"),
                                  F.when(s["left"] > 0, x).otherwise(s["at"]).alias("at")))["at"]

    mean = drawn.cast("double") * marked / F.greatest(deck, F.lit(1))
    reach = 12 * F.sqrt(mean * (deck - marked) / F.greatest(deck, F.lit(1))) + 12
    return _bind(F.struct(
        F.greatest(F.lit(0), drawn + marked - deck, F.floor(mean - reach)).cast("long").alias("first"),
        F.least(drawn, marked, F.ceil(mean + reach)).cast("long").alias("last")), pick)


def _draw_from_each(quotas: Column, drawn: Column, seed: Column) -> Column:
    """How many of ``drawn`` blocks come from each source: one source after the other, each from
    what the earlier ones left."""
    def next_source(state, quota):
        chance = (F.pmod(F.xxhash64(seed, F.size(state["taken"])), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return _bind(hypergeometric(state["deck"], quota, state["drawn"], chance), lambda n: F.struct(
            (state["deck"] - quota).alias("deck"), (state["drawn"] - n).alias("drawn"),
            F.concat(state["taken"], F.array(n)).alias("taken")))

    deck = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, b: a + b)
    start = F.struct(deck.alias("deck"), drawn.cast("long").alias("drawn"),
                     F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate(quotas, start, next_source)["taken"]


def deal_blocks(quotas: DataFrame, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """``source_no, drawn, shard``: the shard of every block, dealt down a splitting tree.

    ``quotas`` has ``source_no, n_blocks``; a source's blocks are numbered from 0.  Shards differ
    by at most one block in size.
    """
    listed = F.array_sort(F.collect_list(F.struct("source_no", F.col("n_blocks").cast("long").alias("n"))))
    root = quotas.agg(listed.alias("all"), F.sum("n_blocks").alias("blocks"))
    shards = max(1, -(-(root.first()["blocks"] or 0) // shard_blocks))
    nodes = root.select(
        F.lit(0).cast("long").alias("shard"), F.lit(shards).cast("long").alias("shards"),
        F.transform("all", lambda s: s["source_no"]).alias("source_nos"),
        F.transform("all", lambda s: F.lit(0).cast("long")).alias("starts"),
        F.transform("all", lambda s: s["n"]).alias("quotas"))
    for level in range((shards - 1).bit_length()):
        if level == SPREAD_FROM_LEVEL:
            nodes = nodes.repartition("shard")
        half = F.floor(F.col("shards") / 2)
        blocks = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, b: a + b)
        drawn = F.floor(blocks * half / F.col("shards"))
        seeded = F.xxhash64(F.lit(seed), F.lit(level), "shard")
        nodes = nodes.withColumn("taken", _draw_from_each(F.col("quotas"), drawn, seeded)).select(
            "source_nos", F.explode(F.filter(F.array(
                F.struct("shard", half.alias("shards"), "starts", F.col("taken").alias("quotas")),
                F.struct((F.col("shard") + half).alias("shard"), (F.col("shards") - half).alias("shards"),
                         F.zip_with("starts", "taken", lambda a, b: a + b).alias("starts"),
                         F.zip_with("quotas", "taken", lambda a, b: a - b).alias("quotas"))),
                lambda node: node["shards"] > 0)).alias("node")).select("source_nos", "node.*")
    spans = nodes.select("shard", F.explode(F.arrays_zip("source_nos", "starts", "quotas")).alias("s")) \
        .filter("s.quotas > 0")
    return spans.select(F.col("s.source_nos").alias("source_no"), "shard", F.explode(
        F.sequence(F.col("s.starts"), F.col("s.starts") + F.col("s.quotas") - 1)).alias("drawn"))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            source_col: str = "source") -> DataFrame:
    """``row_key, doc_id, source, size, digest`` of every row: its words counted once and stored.

    A null text has no words; rows are told apart by ``row_key``, so ids may repeat or be null.
    """
    return written(docs.select(
        F.monotonically_increasing_id().alias("row_key"), F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(text_col).alias("digest")), "measured-documents")


def source_targets(measured: DataFrame, weights: DataFrame | None = None,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_no, source_rows, source_size, weight, target`` of every source.

    ``weights`` has ``source, weight``, and a row for every source; by default they repeat 1, 2, 3.
    This table has one small row per source, so its windows run in one task.
    """
    sources = measured.groupBy("source").agg(F.count("*").alias("source_rows"), F.sum("size").alias("source_size"))
    weights = repeating_weights(sources) if weights is None else weights
    weighted = sources.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))) \
        .select("s.*", "w.weight")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return share_out(weighted, most_copies).withColumn("source_no", number)


def mix(measured: DataFrame, targets: DataFrame, most_copies: int = MOST_COPIES,
        block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """``shard, place, row_key, doc_id, digest, size, words``: the mix, one row for each use of a document.

    ``place`` orders a shard's rows.  ``words`` is the document's size, except for the last document
    of a source, of which only the first words are used so that the target is met exactly.  A
    source is laid out in about as many cells as a cell has rows, so neither the documents of a
    cell nor the sums of all cells grow faster than the root of a source's documents.
    """
    places = targets.select(
        F.col("source").alias("target_source"), "source_no", "source_size", F.round("target").cast("long").alias("quota"),
        F.ceil(F.sqrt("source_rows")).cast("long").alias("cells"))
    random = F.xxhash64(F.lit(seed), "doc_id", "digest")
    rows = measured.filter("size > 0").join(places, F.col("source").eqNullSafe(F.col("target_source"))) \
        .withColumn("random", random).withColumn("cell", F.pmod("random", "cells"))
    ordered = Window.partitionBy("source_no", "cell").orderBy("random", "doc_id", "digest", "row_key")
    in_cell = F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    cells = rows.groupBy("source_no", "cell").agg(F.sum("size").alias("cell_size"))
    cells = cells.select("source_no", "cell", (F.sum("cell_size").over(
        Window.partitionBy("source_no").orderBy("cell")) - F.col("cell_size")).alias("before"))
    laid_out = rows.withColumn("in_cell", in_cell).join(cells, ["source_no", "cell"])
    used = laid_out.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(most_copies - 1)))) \
        .withColumn("start", F.col("before") + F.col("in_cell") + F.col("copy") * F.col("source_size")) \
        .filter("start < quota")
    n_blocks = F.ceil(F.col("quota") / block_words)
    drawn = F.pmod(F.floor(F.col("start") / block_words) * _STEP + F.hash(F.lit(seed), "source_no"), n_blocks)
    quotas = places.select("source_no", n_blocks.alias("n_blocks")).filter("n_blocks > 0")
    return used.withColumn("drawn", drawn).join(deal_blocks(quotas, shard_blocks, seed), ["source_no", "drawn"]) \
        .select("shard", F.xxhash64(F.lit(seed), "shard", "copy", "random").alias("place"), "row_key", "doc_id",
                "digest", "size", F.least(F.col("size"), F.col("quota") - F.col("start")).alias("words"))


def mixed_texts(docs: DataFrame, mixture: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``shard, place, doc_id, text`` of a mix, in order inside each shard and ready to be written.

    Rows equal in id and text are one document here.
    """
    texts = docs.select(F.col(id_col).alias("text_id"), F.xxhash64(text_col).alias("text_digest"), F.col(text_col).alias("text")) \
        .groupBy("text_id", "text_digest").agg(F.first("text").alias("text"))
    # Each piece is a word with the blanks after it; blanks before the first word stay with it.
    pieces = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    blank_first = F.col("text").rlike(r"^[\x20\x09-\x0D]").cast("int")
    cut = F.rtrim(F.array_join(F.slice(pieces, F.lit(1), F.col("words").cast("int") + blank_first), ""))
    same = F.col("doc_id").eqNullSafe(F.col("text_id")) & (F.col("digest") == F.col("text_digest"))
    return mixture.join(texts, same).select(
        "shard", "place", "doc_id", F.when(F.col("words") < F.col("size"), cut).otherwise(F.col("text")).alias("text")) \
        .repartition("shard").sortWithinPartitions("shard", "place")


@text_job
def mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, and in which shards they stand."""
    measured = measure(read_table(spark, data_dir, "documents"))
    targets = written(source_targets(measured), "source-targets")
    uses = mix(measured, targets).groupBy("row_key").agg(
        F.sum("words").alias("taken"), F.array_sort(F.collect_list("shard")).alias("shards"))
    sources = targets.select(F.col("source").alias("target_source"), "source_size", "target")
    return measured.join(sources, F.col("source").eqNullSafe(F.col("target_source"))).join(uses, "row_key", "left") \
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                F.coalesce("shards", F.array().cast("array<bigint>")).alias("shards"))
