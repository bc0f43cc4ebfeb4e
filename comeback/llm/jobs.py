"""Jobs that run each corpus operator with its production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    greatest,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
)

from comeback.llm import (
    embedding_dedup,
    licenses,
    mixing,
    packing,
    quality,
    simhash,
    token_counts,
    toxicity,
)
from comeback.llm.frames import sanitize_text
from comeback.llm.insult_lexicon import learn_lexicon
from comeback.llm.token_store import write_token_store
from comeback.llm.tokenizing import ids_crc32, resolve_vocabulary_path
from comeback.sources.workspace import materialize, resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
UNIGRAM_VOCABULARY_FILE = "piece_bpe_32k.model"
STORED_END_ID = 2
PACKED_END_ID = 0
SIMHASH_CONFIG = simhash.SimHashConfig(shingle_words=3, max_distance=3)
# Sample half of all tokens, downweighting large sources and topics and using fixed language proportions.
MIXTURE_CONFIG = mixing.MixtureConfig(
    (
        mixing.Marginal("source", power=0.5),
        mixing.Marginal("lang", {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}),
        mixing.Marginal("topic", power=0.5),
    ),
    budget=0.5,
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token ids and return each stored document's offset, length and checksum."""
    store_path = f"{resolve_output_folder(spark, output_dir)}/token_store"
    tokenizer_path = resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    store = write_token_store(
        read_table(spark, data_dir), store_path, tokenizer_path, STORED_END_ID
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", ids_crc32(col("ids")).alias("ids_crc32")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its detected licenses. The score is the highest containment, or 1 for a phrase match."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    matches = concat(
        "matches", transform("wrapped", lambda match: match.dropFields("last_block"))
    )
    specific_matches = F.filter(matches, lambda match: match["is_specific"])
    return licenses.scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", specific_matches["label"])).alias(
            "labels"
        ),
        greatest(
            (size("places") > 0).cast("double"), array_max(matches["containment"])
        ).alias("score"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir), SIMHASH_CONFIG
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and whether it was sampled into the training mixture."""
    features = read_table(spark, data_dir).select(
        "doc_id", "source", "lang", *mixing_columns()
    )
    return mixing.sample_mixture(materialize(features), MIXTURE_CONFIG)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model built from a public vocabulary."""
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(
        resolve_vocabulary_path(UNIGRAM_VOCABULARY_FILE, tokenizer_dir)
    )
    return token_counts.count_tokens(read_table(spark, data_dir), vocabulary)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return each piece's position and checksum."""
    return build_packed_pieces(read_table(spark, data_dir), tokenizer_dir).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labelled documents and evaluate all documents against them."""
    documents = read_table(spark, data_dir)
    rules = quality.learn_quality_rules(
        documents, read_table(spark, data_dir, "labels")
    )
    return quality.evaluate_quality(documents, rules)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors connected by a cosine similarity of at least 0.9, keeping the first in each group."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, training on 80% of the labels and marking the rest as held out."""
    documents = read_table(spark, data_dir)
    scores = toxicity.score_toxicity(
        documents, learn_training_lexicon(documents, data_dir)
    )
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


JOBS = (
    toxicity_scores,
    quality_verdicts,
    license_labels,
    simhash_groups,
    embedding_groups,
    source_mixture,
    document_token_counts,
    store_token_ids,
    packed_sequences,
)


def learn_training_lexicon(documents: DataFrame, data_dir: str) -> toxicity.Lexicon:
    """Learn an insult lexicon from ``documents``, excluding held-out labels."""
    return learn_lexicon(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~_is_held_out()),
    )


def mixing_columns() -> list[Column]:
    """Return the topic and token count columns that mixture sampling needs in addition to source and language."""
    text = sanitize_text("text")
    return [
        mixing.keyword_topic(text).alias("topic"),
        mixing.word_count(text).alias("n_tokens"),
    ]


def build_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece with its checksum and token ids."""
    pieces = packing.pack_documents(
        documents, resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir), PACKED_END_ID
    )
    checksum = ids_crc32(col("ids")).alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _is_held_out() -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )
