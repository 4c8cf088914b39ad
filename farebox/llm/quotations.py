"""Linking replies to the messages they quote, and laying out threads without quotes.

A quoted line starts with one ``>`` per level.  The passages a message quotes at the first
level are the words of the message it answers, and those at the next level are what that
message quoted itself.  Passages are normalised and hashed, whole and line by line.  The
earlier message with most quoted text in common is the one answered.  All earlier writers of
a rare passage and the latest earlier writer of a frequent one are compared first.  Where
another writer of frequent passages could still share as much, all of them are searched, those
with the same frequent passages together.  Following the answers up gives each message's thread
and depth.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.tables import written

# A passage with more writers in its list is frequent.
FEW_WRITERS = 10
_PASSAGE = ["list_id", "passage"]
_QUOTE = re.compile(r"[ \t]*((?:>[ \t]?)+)")


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Each line's quote level and its words without the quote marks."""
    lines = []
    for line in text.split("\n"):
        mark = _QUOTE.match(line)
        lines.append((mark[1].count(">"), line[mark.end():]) if mark else (0, line))
    return lines


def own_text(text: str) -> str:
    """A message without the lines it quotes."""
    return "\n".join(line for level, line in quote_levels(text) if level == 0).strip()


def passages(lines: list[tuple[int, str]], first: int = 0) -> list[tuple[int, int, int]]:
    """``passage, own, deeper``: hashes of the normalised lines from quote level ``first`` on.

    Levels are counted from ``first``, so a message and a quote of it give the same hashes.
    Each level's lines count alone and all together, with their length as ``own`` at the first
    level and as ``deeper`` below it.  The words of all levels down to each deeper one make one
    more passage without a length.  Without words at the first level there are no passages.
    """
    words: dict[int, list[str]] = {}
    for level, line in lines:
        if level >= first and (w := " ".join(line.lower().split())):
            words.setdefault(level - first, []).append(w)
    if 0 not in words:
        return []
    found, down_to_here = {}, 2**64 - 1
    for level in sorted(words):
        whole = " ".join(words[level])
        for p in [*words[level], whole]:
            found[xxhash.xxh64_intdigest(p.encode(), level)] = (0, len(p)) if level else (len(p), 0)
        down_to_here = xxhash.xxh64_intdigest(whole.encode(), down_to_here)
        if level:
            found[down_to_here] = (0, 0)
    return [(p - 2**63, own, deeper) for p, (own, deeper) in found.items()]


def _parsed(messages: DataFrame) -> DataFrame:
    """Every message's own text, and the passages it holds and quotes."""
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("passage", "own", "deeper")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = [quote_levels(t) for t in batch["text"].to_pylist()]
            columns = {c: batch[c] for c in ("list_id", "message_id", "sent")}
            columns["text"] = pa.array(["\n".join(x for n, x in lines if n == 0).strip()
                                        for lines in levels], pa.string())
            for name, first in (("held", 0), ("quoted", 1)):
                found = [[dict(zip(("passage", "own", "deeper"), p)) for p in passages(lines, first)]
                         for lines in levels]
                columns[name] = pa.array(found, kind)
            yield pa.record_batch(columns)

    found = "array<struct<passage:long,own:long,deeper:long>>"
    return messages.mapInArrow(run, "list_id long, message_id long, sent long, text string, "
                                    f"held {found}, quoted {found}")


def link_quotations(messages: DataFrame, few_writers: int = FEW_WRITERS) -> DataFrame:
    """``list_id, message_id, answers, thread_id, depth, text``: threads in reply order.

    ``messages`` has ``list_id, message_id, sent, text``: the mailing list, an id, a number that
    grows with the time of sending, and the text with its quotes.  A message answers the earlier
    one of its list that wrote most of what it quotes; of equals, the one that itself quoted most
    of the deeper quotes, then the one with most passages in common, then the latest.  Passages with
    more than ``few_writers`` writers are searched in another way, with the same answers.  A message
    that quotes nothing known starts a thread.  Sorting by ``thread_id, depth, message_id`` gives the reading
    order.  Repeated ids are reduced to one row; rows without an id or list are left out, a null
    text is empty, and a null ``sent`` counts as zero.
    """
    clean = messages.filter("list_id is not null and message_id is not null").groupBy("message_id").agg(
        F.min(F.struct("list_id", F.coalesce("sent", F.lit(0)).alias("sent"),
                       F.coalesce("text", F.lit("")).alias("text"))).alias("m")) \
        .selectExpr("m.list_id as list_id", "message_id", "cast(m.sent as long) as sent", "m.text as text")
    parsed = written(_parsed(clean), "messages")
    held = parsed.select("list_id", "message_id", "sent", F.inline("held"))
    quoted = parsed.select("list_id", "message_id", "sent", F.inline("quoted"))
    answers = _answers(held, quoted, few_writers).select("message_id", "best.answers")
    linked = written(parsed.select("list_id", "message_id", "text").join(answers, "message_id", "left"),
                     "answers")
    return linked.join(_threads(linked), "message_id") \
        .select("list_id", "message_id", "answers", "thread_id", "depth", "text")


def _answers(held: DataFrame, quoted: DataFrame, few_writers: int) -> DataFrame:
    """``message_id, best``: the earlier message with most in common, after what they have in common."""
    frequent = written(held.groupBy(_PASSAGE).count().filter(F.col("count") > few_writers)
                       .select(_PASSAGE), "frequent-passages")
    writers = held.join(frequent, _PASSAGE, "left_anti") \
        .select(*_PASSAGE, F.struct("sent", "message_id").alias("writer"))
    rare = quoted.join(writers, _PASSAGE).filter(F.col("writer") < F.struct("sent", "message_id")) \
        .select("message_id", F.col("writer.message_id").alias("answers"))
    if frequent.isEmpty():
        return _best(rare.distinct(), held, quoted)
    held_often = held.join(frequent, _PASSAGE, "left_semi")
    latest = written(_latest_writers(held_often, quoted.join(frequent, _PASSAGE, "left_semi")), "latest-writers")
    best = written(_best(rare.union(latest.select("message_id", "answers")).distinct(), held, quoted), "best-answers")
    others = _best(_other_writers(held_often, quoted, latest, best), held, quoted)
    return best.union(others).groupBy("message_id").agg(F.max("best").alias("best"))


def _in_common() -> list[Column]:
    return [F.sum("own").alias("own"), F.sum("deeper").alias("deeper"), F.count("*").alias("passages")]


def _best(compared: DataFrame, held: DataFrame, quoted: DataFrame) -> DataFrame:
    """The best of the ``answers`` that each ``message_id`` is compared with."""
    return compared.join(quoted.select("message_id", "passage", "own", "deeper"), "message_id") \
        .join(held.select(F.col("message_id").alias("answers"), "passage", "sent"), ["answers", "passage"]) \
        .groupBy("message_id", "answers").agg(*_in_common(), F.max("sent").alias("sent")) \
        .filter("own > 0").groupBy("message_id").agg(
            F.max(F.struct("own", "deeper", "passages", "sent", "answers")).alias("best"))


def _other_writers(held: DataFrame, quoted: DataFrame, latest: DataFrame, best: DataFrame) -> DataFrame:
    """``message_id, answers``: writers of frequent passages only that may be better than ``best``.

    None can have more in common than all frequent passages with an earlier writer.  One that has
    them all is no later than the latest writer of each.  Quotes that this does not settle are
    compared with every different set of frequent passages that messages hold (``held``); of the
    messages with one set, the latest earlier one stands for all.
    """
    score = F.struct("own", "deeper", "passages")
    known = F.struct("best.own", "best.deeper", "best.passages")
    shared = quoted.join(latest, [*_PASSAGE, "message_id"])
    unsettled = shared.groupBy("message_id").agg(*_in_common(), F.collect_set("answers").alias("latest")) \
        .join(best, "message_id") \
        .filter((score > known) | (score == known) & ~F.array_contains("latest", F.col("best.answers"))) \
        .select("message_id", "best")
    writers = written(held.groupBy("list_id", "message_id", "sent").agg(
        F.xxhash64(F.array_sort(F.collect_set("passage"))).alias("set")), "passage-sets")
    sets = writers.groupBy("list_id", "set").agg(F.min("message_id").alias("message_id")) \
        .join(held.select("message_id", "passage"), "message_id").drop("message_id")
    near = shared.join(unsettled, "message_id").join(sets, _PASSAGE) \
        .groupBy("list_id", "message_id", "sent", "set", "best").agg(*_in_common()).filter(score >= known)
    return _latest_writers(writers.withColumnRenamed("set", "passage"), near.withColumnRenamed("set", "passage")) \
        .select("message_id", "answers").distinct()


def _latest_writers(held: DataFrame, quoted: DataFrame) -> DataFrame:
    """``list_id, passage, message_id, answers``: the latest earlier writer of each passage a message quotes.

    The rows are dealt out in order of passage and time, so those of one passage can lie in many
    parts; each part is searched alone, and the latest writer of the parts before it is carried in.
    """
    order = ["sent", "message_id", "writes"]
    row = [*_PASSAGE, "sent", "message_id"]
    rows = held.select(*row, F.lit(True).alias("writes")).union(quoted.select(*row, F.lit(False)))
    dealt = written(rows.repartitionByRange(*_PASSAGE, *order)
                    .withColumn("part", F.spark_partition_id()), "passages-in-order")
    writer = F.when(F.col("writes"), F.struct("sent", "message_id"))
    before = (Window.unboundedPreceding, -1)
    parts = Window.partitionBy(_PASSAGE).orderBy("part").rowsBetween(*before)
    inside = Window.partitionBy(*_PASSAGE, "part").orderBy(order).rowsBetween(*before)
    carried = dealt.groupBy(*_PASSAGE, "part").agg(F.max(writer).alias("latest")) \
        .withColumn("carried", F.max("latest").over(parts)).drop("latest").filter("carried is not null")
    return dealt.withColumn("latest", F.max(writer).over(inside)).filter("not writes") \
        .join(carried, [*_PASSAGE, "part"], "left") \
        .select(*_PASSAGE, "message_id", F.coalesce("latest", "carried")["message_id"].alias("answers")) \
        .filter("answers is not null")


def _threads(linked: DataFrame) -> DataFrame:
    """Each message's first ancestor and its distance.

    Every round doubles how far up a message looks, so a thread of n answers takes log n rounds;
    messages that have reached their first ancestor take no further part.
    """
    now = written(linked.select("message_id", F.coalesce("answers", "message_id").alias("thread_id"),
                                F.col("answers").isNotNull().cast("long").alias("depth"),
                                F.col("answers").isNotNull().alias("climbing")), "threads")
    while now.filter("climbing").limit(1).count():
        above = now.filter("depth > 0").select(
            F.col("message_id").alias("thread_id"), F.col("thread_id").alias("upper"),
            F.col("depth").alias("more"), F.col("climbing").alias("on"))
        moved = now.filter("climbing").join(above, "thread_id", "left").select(
            "message_id", F.coalesce("upper", "thread_id").alias("thread_id"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("on", F.lit(False)).alias("climbing"))
        now = written(now.filter("not climbing").union(moved), "threads")
    return now.drop("climbing")
