"""Store a tokenized corpus as Parquet list columns, laid out for predicate pushdown and column pruning.

::

    <path>/tokens/   doc_id, shard, shard_start, shard_stop, ids     one file per shard, in ascending doc_id order
    <path>/shards/   shard, first_token, n_tokens, n_documents       one row per shard, written last

Offsets are relative to the shard, so no task depends on another's total and each text is tokenized once. All
columns except ``ids`` are sorted, which makes row-group statistics and page indexes selective and delta encoding
compact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from comeback.functions.shapes import named
from comeback.llm.batches import ARROW_BATCH_CONFIG, to_list_array, split_batches
from comeback.llm.frames import sanitize_text
from comeback.llm.tokenizing import broadcast_encoder
from comeback.operators.ordering import sum_preceding
from comeback.session import default_settings

_SORTED_COLUMNS = ("doc_id", "shard", "shard_start", "shard_stop")
_TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_start long, shard_stop long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, first_token long, n_tokens long, n_documents long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding and size settings. A task reads a row group; a lookup reads at least one page.

    ``encoding`` applies to the token ids: ``dictionary`` suits text, where a few distinct ids repeat often, and
    ``delta`` avoids fetching a dictionary page first.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 512 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be dictionary or delta, not {self.encoding}"
            )

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            # From this version on, integers without a dictionary are delta-encoded.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": self.encoding == "dictionary",
            **{
                f"parquet.enable.dictionary#{column}": False
                for column in _SORTED_COLUMNS
            },
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Each row is a whole document, so sizes must be checked far more often than every 100 rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for a store created by ``write_token_store``."""

    spark: SparkSession
    path: str

    def shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.path}/shards")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

        Filtering on ``doc_id`` skips row groups and pages, and omitting ``ids`` avoids reading any tokens.
        """
        return self._placed(_read_tokens(self.spark, self.path))

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the rows of ``documents`` that overlap the token range ``[start, stop)``, clipped to that range."""
        first_token = col("first_token")
        overlapping_shards = self.shards().filter(
            (first_token < stop) & (first_token + col("n_tokens") > start)
        )
        shard_position = struct("shard", "first_token")
        first, last = overlapping_shards.agg(
            F.min(shard_position), F.max(shard_position)
        ).first()
        if first is None or stop <= start:
            return self.documents().filter(lit(False))
        shard = col("shard")
        start_filter = (shard > first.shard) | (shard == first.shard) & (
            col("shard_stop") > start - first.first_token
        )
        stop_filter = (shard < last.shard) | (shard == last.shard) & (
            col("shard_start") < stop - last.first_token
        )
        clipped_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - clipped_start
        ids = F.slice(
            "ids", (clipped_start - col("start") + 1).cast("int"), length.cast("int")
        )
        documents = self._placed(
            _read_tokens(self.spark, self.path).filter(start_filter & stop_filter)
        )
        return documents.select(
            "doc_id",
            clipped_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("ids"),
        )

    def _placed(self, tokens: DataFrame) -> DataFrame:
        # There is one shard per write task, which bounds the size of this broadcast.
        return tokens.join(
            broadcast(self.shards().select("shard", "first_token")), "shard"
        ).select(
            "doc_id",
            (col("first_token") + col("shard_start")).alias("start"),
            (col("shard_stop") - col("shard_start")).alias("n_tokens"),
            "ids",
        )


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    layout: StorageLayout = StorageLayout(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenStore:
    """Tokenize each text without truncation, append ``eos_id``, and write to ``path`` sorted by document id.

    Null or empty text yields only ``eos_id``, and each text is one row regardless of length. All input rows are
    written: null ids sort first, and ties are broken by text hash. Empty input creates an empty store.
    Other columns are ignored. Raises an error if the store already exists.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_start = 0
        for batch in split_batches(batches):
            ids, offsets = encoder.get().encode(batch["text"], eos_id)
            shard = np.full(len(batch), TaskContext.get().partitionId(), np.int32)
            columns = [
                batch["doc_id"],
                shard,
                batch_start + offsets[:-1],
                batch_start + offsets[1:],
                to_list_array(ids, offsets),
            ]
            yield pa.record_batch(columns, names=[*_SORTED_COLUMNS, "ids"])
            batch_start += len(ids)

    texts = documents.select(
        named(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    sort_keys = "doc_id", xxhash64("text")
    tokens = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_shard, _TOKENS_SCHEMA)
    )
    with default_settings(documents.sparkSession, ARROW_BATCH_CONFIG):
        tokens.write.options(**layout.writer_options()).parquet(f"{path}/tokens")
    _build_shard_index(_read_tokens(documents.sparkSession, path)).write.parquet(
        f"{path}/shards"
    )
    return TokenStore(documents.sparkSession, path)


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _build_shard_index(tokens: DataFrame) -> DataFrame:
    """Compute each shard's start offset in the corpus. The running sum covers only one row per shard."""
    shards = tokens.groupBy("shard").agg(
        F.max("shard_stop").alias("n_tokens"), count("*").alias("n_documents")
    )
    first_token = sum_preceding("n_tokens", Window.orderBy("shard")).alias(
        "first_token"
    )
    return shards.select("shard", first_token, "n_tokens", "n_documents")
