"""From raw documents to token ids: filter, remove copies, mix the sources, tokenise.

Each stage is a function of ``(spark, docs, sf_dir)`` that works on what the stage before it kept.  All
stages count a null text as empty, accept repeated rows and repeated or missing ids, keep further
columns as they are (the last returns its own) and give an empty table for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabflow.llm import bpe, exact_dedup, mixing, quality, simhash
from tabflow.llm.queries import read, tokenizer_file
from tabflow.session import discard, materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality rules reject, empty texts included; their cutoffs are certified on the labelled documents."""
    return quality.drop_poor(docs, read(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: that with the smallest id, the first of several."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, the first of several."""
    return simhash.drop_near_copies(docs, shingle=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to reach its target; those without a source form one."""
    return mixing.mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (little-endian 32-bit integers) of each document in the mix, and the text they decode to."""
    return bpe.encode(docs, tokenizer_file(), decoded=True).withColumnRenamed("id", "doc_id")


STAGES = [("quality rules", keep_good), ("exact copies", drop_exact_copies), ("near copies", drop_near_copies),
          ("source mix", mix_sources), ("token ids", tokenise)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored until the next one's is."""
    docs, last = read(spark, sf_dir, "documents"), None
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "stage")
        if last is not None:
            discard(last)
        last = docs
    return docs
