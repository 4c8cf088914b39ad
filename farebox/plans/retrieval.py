"""Retrieval: document chunks, nearest stored vectors, and the passages that answer questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import new_run_dir, spark_job
from farebox.operators.keywords import top_k_by_words
from farebox.operators.text import chunk_words
from farebox.operators.vectors import top_k_similar
from farebox.sources.tables import read_table
from farebox.sources.writers import write_table

CHUNK_WORDS = 200     # words per chunk
CHUNK_OVERLAP = 50    # words shared by consecutive chunks
NEIGHBOURS = 5        # matches per stored vector
CONTEXT_PASSAGES = 5  # passages per question


@spark_job
def chunk_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents split into 200-word windows overlapping by 50 words."""
    docs = read_table(spark, data_dir, "documents")
    return chunk_words(docs, "doc_id", "text", CHUNK_WORDS, CHUNK_OVERLAP)


@spark_job
def retrieve_similar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar other vectors of every stored vector."""
    return top_k_similar(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding",
                         NEIGHBOURS)


def question_contexts(questions: DataFrame, passages: DataFrame, folder: str,
                      k: int = CONTEXT_PASSAGES) -> DataFrame:
    """``item_id, passages``: for each question its ``k`` best passages in rank order.

    ``questions`` has ``item_id, text``; ``passages`` has ``doc_id, chunk_index, chunk_text``.
    The passages and the contexts are written to ``folder``.  A question whose words no passage
    holds has no context.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{folder}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")

    key = ["doc_id", "chunk_index"]
    passages = stored(passages.select(*key, "chunk_text"), "passages")
    asked = questions.select(F.col("item_id").alias("question"), "text")
    best = stored(top_k_by_words(asked, passages, key, "chunk_text", k), "best").join(passages, key)
    passage = F.struct("rank", *key, "score", "chunk_text")
    return stored(best.groupBy(F.col("question").alias("item_id"))
                  .agg(F.array_sort(F.collect_list(passage)).alias("passages")), "contexts")


@spark_job
def retrieve_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document passages that best match the words of each benchmark question."""
    contexts = question_contexts(read_table(spark, data_dir, "benchmark"), chunk_documents_job(spark, data_dir),
                                 new_run_dir(spark, "retrieve_context"))
    return contexts.select("item_id", F.inline("passages"))


# Scores every passage that shares a term with a question.
BEST_PASSAGES_SQL = r"""
WITH words AS (
  SELECT doc_id, list_filter(regexp_split_to_array(text, '[ \t\n\r\f\x0B]+'), lambda x: x <> '') AS w FROM documents),
starts AS (
  SELECT doc_id, w, unnest(range(0, greatest(1, 1 + CAST(ceil((len(w) - 200) / 150) AS BIGINT)))) AS chunk_index
  FROM words WHERE len(w) > 0),
passages AS MATERIALIZED (
  SELECT doc_id, CAST(chunk_index AS INTEGER) AS chunk_index,
         array_to_string(w[150 * chunk_index + 1 : 150 * chunk_index + 200], ' ') AS chunk_text FROM starts),
split AS MATERIALIZED (
  SELECT doc_id, chunk_index, regexp_extract_all(chunk_text, '[\p{L}\p{Nd}]+') AS t FROM passages),
sizes AS (SELECT count(*) AS n_all, avg(len(t)) AS mean FROM split),
counts AS MATERIALIZED (
  SELECT doc_id, chunk_index, len, term, count(*) AS f
  FROM (SELECT doc_id, chunk_index, len(t) AS len, lower(unnest(t)) AS term FROM split) GROUP BY ALL),
held AS (SELECT term, count(*) AS n FROM counts GROUP BY term),
asked AS (SELECT DISTINCT item_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))) AS term FROM benchmark),
scored AS (
  SELECT item_id, doc_id, chunk_index,
         round(sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len / mean)), 6) AS score
  FROM asked JOIN counts USING (term) JOIN held USING (term), sizes GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id, chunk_index) AS INTEGER) AS rank
  FROM scored WHERE score > 0)
SELECT item_id, rank, doc_id, chunk_index, score, chunk_text
FROM ranked JOIN passages USING (doc_id, chunk_index) WHERE rank <= 5"""
