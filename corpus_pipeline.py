"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus, one stored stage after another."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.llm.byte_bpe import encode_texts, read_ranks
from parcelhouse.llm.isolation_rules import keep_good_documents
from parcelhouse.llm.jaccard_join import without_near_duplicates
from parcelhouse.llm.source_mixing import mixed_documents, rotating_weights
from parcelhouse.llm.substring_dedup import without_repeated_passages
from parcelhouse.llm.tables import shared_folder


def reject_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, unchanged."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that a document of smaller id has too."""
    return without_repeated_passages(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of their sources takes them."""
    return mixed_documents(docs, rotating_weights(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document in the mix with its token ids; a column `ids` that it had gives way to them."""
    return encode_texts(docs.drop("ids"), read_ranks()).select("document.*", "ids")


STAGES = [
    ("quality rules", reject_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; each is written to the session's checkpoint folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
