"""The training corpus in five steps: good documents, without repeats, mixed and packed.

Each stage is a function of (spark, docs, folder of the corpus tables). Its result is written
and read back as the next one's documents.

Defined results: null and empty texts are scored like texts without any known feature, by the
share of good labels; a row without an id is judged by its text, never loses passages and is
never dropped as a near duplicate; rows repeated under one id go through all stages together;
equal scores and keys are ordered by id; other columns pass through, except that ``quality``
is replaced by the score; an empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.jobs import corpus_table
from spindle.llm.mixing import mix
from spindle.llm.near_duplicates import one_of_each
from spindle.llm.packing import pack_documents
from spindle.llm.quality import GOOD_SCORE, quality_score, train_on_labels
from spindle.llm.repeated_lines import remove_repeated_lines
from spindle.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; the others get their score as ``quality``."""
    model = train_on_labels(spark, docs, corpus_table(spark, root, "labels"))
    return docs.withColumn("quality", quality_score(F.col("text"), model)).where(F.col("quality") >= GOOD_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document already had."""
    cut = remove_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and drop documents so that the sources stand in their target proportions, better documents first."""
    return mix(spark, docs, quality_col="quality")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; returns the packed sequences' pieces."""
    docs = corpus_table(spark, root, "documents")
    out = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
