"""Runnable corpus jobs: each takes a session and the folder holding the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.main_text import main_text
from spindle.llm.mixing import plan_mix
from spindle.llm.near_duplicates import near_duplicates
from spindle.llm.packing import pack_documents
from spindle.llm.quality import GOOD_SCORE, is_held_out, quality_score, train_on_labels
from spindle.llm.ranked_search import ranked_search
from spindle.llm.repeated_lines import remove_repeated_lines
from spindle.llm.similar_vectors import near_vectors
from spindle.llm.top_k import top_k
from spindle.llm.url_rules import HostRule, judge_urls
from spindle.llm.word_quality import with_quality

#: Sections of the crawled sites that the corpus takes or leaves.
SITE_RULES = (
    HostRule("allow", "com", "/"),
    HostRule("block", "example.com", "/en/"),
    HostRule("allow", "www.example.com", "/en/"),
    HostRule("block", "net", "/es/"),
    HostRule("block", "net", "/fr/"),
)


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences: where each piece lies, with a checksum of its tokens."""
    pieces = pack_documents(corpus_table(spark, root, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, better documents first."""
    docs = with_quality(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))
    plan = plan_mix(spark, docs, quality_col="quality")
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL may be used, with the rule that decided."""
    pages = corpus_table(spark, root, "pages")
    return pages.select("page_id", judge_urls(F.col("url"), SITE_RULES).alias("judged")).select("page_id", "judged.*")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents with passages cut that an earlier document or line already had."""
    return remove_repeated_lines(corpus_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text(spark, corpus_table(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from the labels that aren't held out."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    model = train_on_labels(spark, docs, corpus_table(spark, root, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth one."""
    vectors = corpus_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return top_k(vectors.where("id % 100 = 0"), vectors)


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return near_duplicates(spark, corpus_table(spark, root, "documents"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return ranked_search(spark, corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its number of near duplicates of the same label and the group they form."""
    return near_vectors(spark, corpus_table(spark, root, "embeddings"))
