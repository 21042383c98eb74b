"""From raw documents to training tokens, stage by stage.

``run(spark, base)`` filters the documents of a warehouse folder by quality,
keeps one of each group of near-duplicates, removes benchmark passages and
returns the tokens.  Each stage takes ``(spark, docs, base)``; its result is
written to the shared folder and read again as the next one's ``docs``, so a
lost executor or a stopped run costs one stage at most.

Rows are told apart by a number of their own, so documents without ``doc_id``
or with a repeated one are judged one by one.  An empty table gives no tokens,
and further columns of the documents pass unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm import byte_bpe, decontamination, queries, repetition, simhash, site_quality
from viewrank.llm.texts import column
from viewrank.sources.tables import read_table, stored

# Tells rows apart where ids are missing or repeated; the last stage drops it.
ROW = "corpus_row"
# A shorter answer, such as "yes", occurs in any text.
PASSAGE_WORDS = 5


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number for each row that stays the same whenever they are read."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus")


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``document``, so that verdicts beside it cannot clash with columns of its own."""
    inputs = [c for c in ("text", "source", "lang") if c in docs.columns]
    return docs.select(F.struct(*[column(c) for c in docs.columns]).alias("document"), *inputs)


def follow_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the rules on size and repetition; those without text do not."""
    kept = repetition.apply_quality_rules(judged(docs), keep=["document"]).filter("kept").select("document.*")
    return kept.withColumn(ROW, F.monotonically_increasing_id())


def good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the classifier keeps by their text and source; without any labels, all."""
    model = queries.quality_model(spark, base)
    return site_quality.classify(judged(docs), model, keep=["document"]).filter("kept").select("document.*")


def without_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, one without id only if none has any."""
    docs = numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    groups = simhash.near_duplicates(docs.select(key.alias("key"), "text"), "key")
    first = groups.filter(F.col(f"key.{ROW}") == F.col(f"component_id.{ROW}")).select(f"key.{ROW}")
    return docs.join(first, ROW, "left_semi")


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that contain no passage of the benchmark; items of fewer than ``PASSAGE_WORDS`` words do not count."""
    docs = numbered(docs)
    found = decontamination.contaminated(docs, read_table(spark, base, "benchmark"), ROW)
    found = found.filter(F.col("overlap_words") >= PASSAGE_WORDS)
    return docs.join(found.select(ROW), ROW, "left_anti")


def tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents' byte-level BPE tokens, and whether each text was decoded from them again."""
    ranks = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_checked(docs, ranks, keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality rules", follow_rules),
    ("quality classifier", good_quality),
    ("near-duplicates", without_copies),
    ("benchmark passages", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The tokens of all documents that pass every stage."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base), "corpus")
    return docs
