"""Pipeline from raw documents to packed training sequences, in five stages that are each materialized.

Every stage takes `(spark, docs, sf_dir)` and accepts an empty DataFrame. All stages except the last preserve
the input columns, regardless of their names.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import jobs
from gridcast.llm.mixing import plan_mixture, sample_mixture
from gridcast.llm.quality import filter_by_quality
from gridcast.llm.secret_scan import mask_secrets
from gridcast.llm.simhash import drop_near_duplicates
from gridcast.llm.tables import read_table
from gridcast.llm.vocabularies import vocabulary_path
from gridcast.scratch import materialize

# Use a single epoch so that mixing does not reintroduce duplicates after deduplication.
MIXTURE = replace(jobs.STANDARD_MIXTURE, max_epochs=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all null and empty texts."""
    return filter_by_quality(docs, vocabulary_path(jobs.QUALITY_VOCABULARY))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the text. No rows are dropped, and rows without credentials are unchanged."""
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target weights. A null language or source forms its own group."""
    plan = plan_mixture(jobs.compute_training_sizes(docs), MIXTURE)
    keyed_docs = docs.select(
        "doc_id", "lang", "source", F.struct("*").alias("document")
    )
    return sample_mixture(keyed_docs, plan, MIXTURE).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text yields only the end token."""
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
