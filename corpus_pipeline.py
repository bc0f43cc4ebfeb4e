"""Turn raw documents into packed training sequences: filter for toxicity and quality, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also contains the labels,
and processes the full output of the previous stage. Every stage except the last returns rows of ``docs`` unchanged,
preserving extra columns regardless of their names. Null text is treated as empty, rows with null or duplicate IDs
are processed like any other, and empty input produces empty output. See the operators' docstrings for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from comeback.llm import jobs, mixing, quality, simhash, toxicity
from comeback.llm.frames import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose clauses score as toxic. Empty documents are kept."""
    return toxicity.drop_toxic(docs, jobs.learn_training_lexicon(docs, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including empty documents."""
    return quality.drop_low_quality(
        docs,
        quality.learn_quality_rules(docs, jobs.read_table(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, and one copy of any duplicate rows."""
    return simhash.drop_near_duplicates(docs, jobs.SIMHASH_CONFIG)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic proportions. A null source or language forms its own group."""
    annotated_df = docs.select(
        struct("*").alias("document"),
        "doc_id",
        "source",
        "lang",
        *jobs.mixing_columns(),
    )
    return (
        mixing.sample_mixture(annotated_df, jobs.MIXTURE_CONFIG)
        .filter("sampled")
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per chunk with its token IDs and position in a sequence."""
    return jobs.build_packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to Parquet in shared storage."""
    docs = jobs.read_table(spark, sf_dir)
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
