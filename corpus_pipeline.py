"""From raw documents to an encoded training corpus.

Each stage takes the documents that the stage before has kept, as a table, and
returns those that it keeps; the last one returns their encoding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewlake.llm import exact_dedup, mixing, near_dedup, pieces, quality
from reviewlake.session import run_folder


def reject_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules reject; they are learnt from the labelled documents."""
    return quality.keep_good(docs, quality.learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take whole documents until each source has its share of words, repeating
    those of small sources."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn each text into vocabulary pieces and check that they decode to it."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(docs, pieces.PieceTable.from_model(model))


STAGES = [
    ("quality", reject_poor_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; what a stage returns is written as Parquet for the next."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
