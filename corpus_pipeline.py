"""From raw documents to tokens: five stages, each written to shared storage before the next one reads it.

``run`` applies them to a folder's ``documents`` table. Every stage but the last returns rows with the
columns of that table; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.llm import mixing, quality, shingle_join, toxicity, word_pieces
from railpulse.session import materialize
from railpulse.sources.readers import read_table, table_path

TOXIC_SCORE = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC_SCORE``."""
    labels = read_table(spark, table_path(sf_dir, "labels"))
    model = toxicity.fit_toxicity(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return docs.where(toxicity.toxicity(F.col("text"), model) < TOXIC_SCORE)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    forest = quality.fit_quality(docs, read_table(spark, table_path(sf_dir, "labels")))
    return docs.where(quality.judge(F.col("text"), forest)["kept"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word sequences.

    The row with the smallest id stays, rows without one come last. Rows are told apart by id and text,
    so different texts with the same id both stay; of rows that share both, one stays.
    """
    key = F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    groups = shingle_join.join_similar(keyed.select("key", "row.text"), key="key", words_each=5, percent=80)
    order = F.struct(F.col("row.doc_id").isNull().alias("without"), F.col("row.doc_id").alias("doc_id"), "key")
    stay = (keyed.select("key", order.alias("order")).join(groups.select("key", "component_id").distinct(), "key")
            .groupBy("component_id").agg(F.min("order").alias("first")).select(F.col("first.key").alias("key")))
    same = Window.partitionBy("key").orderBy(F.xxhash64("row"))
    first = keyed.join(stay, "key", "left_semi").withColumn("place", F.row_number().over(same))
    return first.where("place = 1").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less, in random order."""
    return mixing.mix(docs, mixing.tempered_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return word_pieces.encode_texts(docs, vocabulary).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the folder's documents after all stages."""
    docs = read_table(spark, table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
