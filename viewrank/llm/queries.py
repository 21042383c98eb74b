"""The corpus operators applied to the tables of a warehouse folder.

Each function takes ``(spark, base)`` and returns the result for every row of
its table.  Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm import (
    byte_bpe,
    decontamination,
    licenses,
    perspectives,
    repetition,
    sentence_pieces,
    simhash,
    site_quality,
    token_counts,
    url_lists,
)
from viewrank.sources.tables import read_table

# Tokens beyond this many do not fit the training context.
CONTEXT_TOKENS = 4096

# The crawl's list: host, beginning of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain passages of the benchmark."""
    return decontamination.contaminated(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def dialogue_perspectives(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation rendered from each participant's side."""
    return perspectives.rotate_perspectives(read_table(spark, base, "conversations"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in the documents."""
    return licenses.find_notices(read_table(spark, base, "documents"))


def quality_model(spark: SparkSession, base: str):
    """The text classifier, fitted on labelled documents: good is of quality and not toxic."""
    labels = read_table(spark, base, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")
    )
    labelled = read_table(spark, base, "documents").select("doc_id", "text").join(labels, "doc_id")
    return site_quality.fit_text_classifier(labelled)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality by its text and its source."""
    docs = read_table(spark, base, "documents")
    return site_quality.classify(docs, quality_model(spark, base), keep=["doc_id", "source", "lang"])


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Size and repetition of every document, and whether the rules keep it."""
    return repetition.apply_quality_rules(read_table(spark, base, "documents"), keep=["doc_id"])


def token_totals(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and sentence-piece tokens of every document, and whether they exceed the context."""
    docs = read_table(spark, base, "documents").select(
        "doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    )
    counted = token_counts.with_token_count(docs, tokenizer_file("piece_bpe_32k.model"), keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's byte-level BPE tokens and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.round_trip(read_table(spark, base, "documents"), ranks, keep=["doc_id"])
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def piece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's sentence-pieces and of the text decoded from them."""
    docs = read_table(spark, base, "documents")
    decoded = sentence_pieces.round_trip(docs, tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"])
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, base: str, listed: DataFrame | None = None) -> DataFrame:
    """Every page's URL judged by the crawl's rules and, where none fits, by the ``listed`` URLs."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_lists.judge_urls(read_table(spark, base, "pages"), rules, listed)
