"""Clean a document table for training a language model, stage by stage.

Each stage takes (spark, documents so far, data folder) and returns the documents it
keeps; the last returns the token ids of the finished texts.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import byte_bpe, decontaminate, personal_data, quality, simhash
from farebox.llm.tables import prepare_session, read_table, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text compresses like good text; the model learns from the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~quality.is_held_out())
    return quality.keep_good(docs, quality.train(docs, labels))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest id.

    Rows are compared one by one, so repeated ids do not matter.  A row without an id stays
    only if its group has none with an id; of rows with equal ids any one stays.
    """
    key = next(name for name in map("row_key_{}".format, count()) if name not in docs.columns)
    rows = written(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    groups = simhash.near_duplicates(rows, key).select(F.col("doc_id").alias(key), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(key).alias("row"))
    members = written(rows.select(key, place.alias("place")).join(groups, key), "near-duplicates")
    kept = written(members.groupBy("component_id").agg(F.min("place").alias("kept"), F.count("*").alias("n"))
                   .filter("n > 1"), "kept-of-groups")
    others = written(members.join(kept, "component_id").filter("place.row <> kept.row").select(key),
                     "other-near-duplicates")
    return rows.join(others, key, "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data masked and their length, if given, counted anew."""
    masked = personal_data.mask(docs, personal_data.train(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids and character offsets of every remaining document."""
    return byte_bpe.encode(docs, byte_bpe.read_vocabulary(byte_bpe.vocabulary_path()))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontaminate", drop_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("encode", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents; each stage's result is written before the next reads it."""
    prepare_session(spark)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
