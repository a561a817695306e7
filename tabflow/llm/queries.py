"""The corpus operators applied to a folder of tables, each with its production parameters.

Every function takes ``(spark, root)`` and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import bpe, exact_dedup, language, mixing, pii, quality, repeats, shards, simhash, url_trust, warc

SHARDS = 40

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]

#: The copy of each document that stays, as ``exact_copies`` returns it.
EXACT_COPIES_SQL = """
with texts as (
  select doc_id, sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g')) as text_sha256
  from documents)
select doc_id, min(doc_id) over w as keep_id, count(*) over w as group_size,
       doc_id = min(doc_id) over w as kept, text_sha256
from texts window w as (partition by text_sha256)
"""


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in a folder of tokenizers, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without strings of 200 bytes that occur more than once."""
    found = repeats.remove_repeats(read(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    found = exact_dedup.find_copies(read(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page, by the rules or by how trust and distrust reach its host."""
    found = url_trust.judge(read(spark, root, "pages"), URL_RULES)
    return found.withColumnRenamed("id", "page_id")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document among 40 shards, and its shard if there were 41."""
    return shards.assign_shards(read(spark, root, "documents"), SHARDS).withColumnRenamed("id", "doc_id")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document: 3-word shingles, fingerprints 2 bits apart at most."""
    found = simhash.near_groups(read(spark, root, "documents"), shingle=3, radius=2)
    return found.select(F.col("id").alias("doc_id"), "fingerprint", "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, learned from three quarters of the labelled ones."""
    documents = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(documents.where(~held_out))
    found = language.label_spans(documents, model)
    return found.select(F.col("id").alias("doc_id"), (F.crc32(F.col("id").cast("string")) % 4 == 2).alias("held_out"),
                        F.col("lang").alias("lang_pred"), "score", "spans")


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = bpe.encode(read(spark, root, "documents"), tokenizer_file(tokenizers), decoded=True)
    return coded.select(F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Size, digest and kind of every page's record after a round trip through web archives."""
    pages = read(spark, root, "pages")
    kind = dict(pages.dtypes)["page_id"]
    found = warc.archive_round_trip(pages).where("last")
    return found.select(F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast(kind).alias("refers_to"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into the mix of sources."""
    plan = mixing.plan_copies(read(spark, root, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, with cutoffs certified on ``labels``."""
    found = quality.judge(read(spark, root, "documents"), read(spark, root, "labels"))
    return found.drop("_row").withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the certain kinds, places of all kinds."""
    found = pii.find_personal_data(read(spark, root, "documents"))
    counts = [pii.number_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in pii.CERTAIN]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(pii.spelled(F.col("spans"), pii.CERTAIN), 256).alias("base_sha256"),
                        pii.spelled(F.col("spans")).alias("spans"))
