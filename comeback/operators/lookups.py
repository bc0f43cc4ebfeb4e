"""Join a large, possibly skewed fact table to a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from comeback.session import get_shuffle_partitions
from comeback.sources.workspace import materialize

BROADCAST_SETTING = "spark.comeback.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32
_PROBE_FRACTION = 0.01
# Salt buckets hash to arbitrary partitions, so they must be small enough for several to share a partition.
_PIECES_PER_PARTITION = 8
_HASH = "_key_hash"
_PIECES = "_pieces"
_SALT = "_salt"
_WORD, _BITS = "_filter_word", "_filter_bits"
# Four keys per 64-bit word and four bits per key give a Bloom filter false positive rate of about 1 in 200.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 4
# At this many keys per word, the false positive rate is about 1 in 6.
_CROWDED_KEYS_PER_WORD = 16
_WORD_BYTES = _ROW_OVERHEAD_BYTES + 16


class Lookup:
    """A lookup table with unique join ``keys``, materialized and sized once for reuse across joins.

    A lookup within the broadcast limit is broadcast, which avoids shuffling the fact table. Otherwise both
    sides are shuffled and hot keys are salted. Adaptive query execution (AQE) is not sufficient here: it
    skips skew join optimization whenever that would break the partitioning required downstream.

    By default, hot keys are detected on the facts of each join, which evaluates their plan an extra time. Pass
    ``origin``, a cheap-to-scan source of the facts' keys, to detect them there once for all joins instead.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], origin: DataFrame | None = None
    ) -> None:
        self.rows = materialize(rows)
        self.keys = list(keys)
        self._origin = origin
        row_bytes = sum(
            (
                _estimate_size_bytes(col(field.name), field.dataType)
                for field in rows.schema
            ),
            _ROW_OVERHEAD_BYTES,
        )
        size_bytes, row_count = self.rows.agg(
            zeroifnull(F.sum(row_bytes)), count("*")
        ).first()
        broadcast_limit = int(
            rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        self.is_small = size_bytes <= broadcast_limit
        self._filter_words = max(
            min(row_count // _KEYS_PER_WORD, broadcast_limit // _WORD_BYTES), 1
        )

    def join(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join ``facts`` to the lookup with an inner, left, semi or anti join. Null keys never match."""
        if self.is_small:
            return facts.join(broadcast(self.rows), self.keys, how)
        hot_keys = broadcast(
            _hot_keys(facts, self.keys) if self._origin is None else self._hot_at_origin
        )

        def with_salt_count(rows: DataFrame) -> DataFrame:
            joined_df = rows.withColumn(_HASH, xxhash64(*self.keys)).join(
                hot_keys, _HASH, "left"
            )
            return joined_df.drop(_HASH).fillna({_PIECES: 1})

        # Salting by input partition ID also spreads exact duplicates and is deterministic across task retries.
        salted_df = with_salt_count(facts).withColumn(
            _SALT, spark_partition_id() % col(_PIECES)
        )
        replicated_df = with_salt_count(self.rows).withColumn(
            _SALT, explode(sequence(lit(0), col(_PIECES) - 1))
        )
        return (
            salted_df.drop(_PIECES)
            .join(replicated_df.drop(_PIECES).hint("merge"), [*self.keys, _SALT], how)
            .drop(_SALT)
        )

    def matching(self, facts: DataFrame) -> DataFrame:
        """Return the fact rows whose key is in the lookup."""
        return self.join(facts, "left_semi")

    def unmatched(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the fact rows whose key is not in the lookup, as a pair of (unshuffled, shuffled) DataFrames.

        A large lookup broadcasts a Bloom filter of its keys, and only possible matches go through the exact join.
        The filter is capped at the broadcast limit; a saturated filter shuffles more rows but gives the same result.
        """
        self._check_key_types(facts)
        if self.is_small:
            return self.join(facts, "left_anti"), facts.limit(0)
        bloom_df, might_contain = self._filter
        return facts.join(bloom_df, might_contain, "left_anti"), self.join(
            facts.join(bloom_df, might_contain, "left_semi"), "left_anti"
        )

    def screened(self, facts: DataFrame, flag_col: str) -> DataFrame:
        """Flag Bloom filter matches in ``flag_col`` without shuffling ``facts``. False positives are possible."""
        self._check_key_types(facts)
        bloom_df, might_contain = self._filter
        return (
            facts.join(bloom_df, might_contain, "left")
            .withColumn(flag_col, col(_WORD).isNotNull())
            .drop(_WORD, _BITS)
        )

    def has_crowded_filter(self) -> bool:
        """Return whether the keys saturate a Bloom filter within the broadcast limit, causing many false positives."""
        return self.rows.count() > _CROWDED_KEYS_PER_WORD * self._filter_words

    def _check_key_types(self, facts: DataFrame) -> None:
        if facts.select(self.keys).dtypes != self.rows.select(self.keys).dtypes:
            raise ValueError(
                "the keys need the same types on both sides, or equal ones would hash differently"
            )

    @cached_property
    def _filter(self) -> tuple[DataFrame, Column]:
        """The Bloom filter as a DataFrame of 64-bit words, and the condition joining a possible match to its word."""
        word_index, bitmask = _bloom_filter_position(self.keys, self._filter_words)
        bloom_df = broadcast(
            materialize(
                self.rows.groupBy(word_index.alias(_WORD)).agg(
                    bit_or(bitmask).alias(_BITS)
                )
            )
        )
        return bloom_df, (word_index == col(_WORD)) & (
            bitmask.bitwiseAND(bitwise_not(_BITS)) == 0
        )

    @cached_property
    def _hot_at_origin(self) -> DataFrame:
        return _hot_keys(self._origin, self.keys)


def _bloom_filter_position(keys: list[str], num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bitmask in a Bloom filter of ``num_words`` 64-bit words."""
    key_hash = xxhash64(*keys)
    bit_offsets = (
        pmod(F.hash(key_hash, lit(hash_index)), 64)
        for hash_index in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    return pmod(key_hash, num_words), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )


def _hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hashes of keys with too many rows for one salt bucket, and the number of buckets each needs.

    The number of hot keys is bounded by the target bucket count across all shuffle partitions. Detection uses a
    sample, which affects only how balanced the join is, never its result.
    """
    sample_df = facts.select(xxhash64(*keys).alias(_HASH)).sample(
        _PROBE_FRACTION, seed=0
    )
    key_counts = materialize(sample_df.groupBy(_HASH).count())
    sample_size = key_counts.agg(F.sum("count")).first()[0] or 0
    rows_per_salt = max(
        sample_size
        / (_PIECES_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)),
        1,
    )
    salt_count = ceil(col("count") / rows_per_salt).cast("int")
    return key_counts.select(_HASH, salt_count.alias(_PIECES)).filter(col(_PIECES) > 1)


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the memory a value uses in a hash table, in bytes."""
    word_size = lit(8).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return coalesce(octet_length(value) + word_size, word_size)
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            word_size,
        )
    if isinstance(kind, ArrayType):
        return coalesce(
            aggregate(
                value,
                word_size,
                lambda acc, item: acc + _estimate_size_bytes(item, kind.elementType),
            ),
            word_size,
        )
    return word_size
