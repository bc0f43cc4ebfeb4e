"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import string
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from comeback.llm.batches import (
    WorkerSingleton,
    WordCache,
    to_list_array,
    lengths_to_offsets,
    sum_by_list,
)

MAX_VOCABULARY_BYTES = 128 << 20

# A tokenizer with these steps ignores case, encodes words independently and keeps runs of letters or punctuation intact.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Characters that those steps map independently of context: Latin-1 letters and ASCII punctuation except the apostrophe.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]*[{re.escape(_PUNCTUATION)}]*$"
_PLAIN_RUN_PATTERN = re.compile(f"[{_LETTERS}]++|[{re.escape(_PUNCTUATION)}]++")


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file on the driver. Its size is checked because it will be broadcast."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} has more than {MAX_VOCABULARY_BYTES} bytes, too many to send to every executor"
        )
    return Path(path).read_bytes()


def broadcast_encoder(spark: SparkSession, tokenizer_file: str) -> WorkerSingleton:
    """Provide one ``Encoder`` per Python worker. Executors do not need a copy of the file."""
    return WorkerSingleton(spark, Encoder, read_vocabulary(tokenizer_file).decode())


class Encoder:
    """Produces exactly the tokenizer's ids, without special tokens, padding or truncation.

    If tokenization never crosses whitespace, each distinct word is encoded once and plain words are passed directly
    to the tokenizer's model, which is many times faster. Other tokenizers encode each text as a whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        if _is_wordwise(json.loads(tokenizer_json)):
            normalize = self._tokenizer.normalizer.normalize_str
            pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
            self._spelling = {
                ord(char): pre_tokenize(normalize(char))[0][0]
                for char in _LETTERS + _PUNCTUATION
            }
            self._model = self._tokenizer.model
            self._memo = WordCache(pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` after each text, and the offsets of the text boundaries."""
        if self._memo:
            words = pc.ascii_split_whitespace(texts)
            encoded = self._encode_words(words.flatten())
            lengths = sum_by_list(encoded.value_lengths(), words)
        else:
            ids_per_text = (
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            )
            encoded = pa.array(ids_per_text, pa.list_(pa.int32()))
            lengths = encoded.value_lengths().to_numpy()
        return np.insert(
            encoded.flatten().to_numpy(), np.cumsum(lengths), eos_id
        ), lengths_to_offsets(lengths + 1)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, caching a plain word's letters and punctuation separately so "Word" and "word," share an entry."""
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary
        is_plain = pc.match_substring_regex(distinct, _PLAIN_WORD_PATTERN)
        prefixes = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(distinct, _PUNCTUATION)), distinct
        )
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(distinct, _LETTERS), "")
        interleave_indices = np.arange(2 * len(distinct)).reshape(2, -1).T.ravel()
        parts = self._memo.apply(
            self._encode_part, pa.concat_arrays([prefixes, suffixes])
        ).take(interleave_indices)
        return to_list_array(
            parts.flatten(), lengths_to_offsets(parts.value_lengths())[::2]
        ).take(dict_encoded.indices)

    def _encode_part(self, part: str) -> list[int]:
        if _PLAIN_RUN_PATTERN.fullmatch(part):
            return [
                token.id
                for token in self._model.tokenize(part.translate(self._spelling))
            ]
        return self._tokenizer.encode(part, add_special_tokens=False).ids


def _is_wordwise(config: dict) -> bool:
    def get_steps(stage: str, key: str) -> list[dict] | None:
        return (config.get(stage) or {}).get(key)

    added_tokens = [token["content"] for token in config.get("added_tokens", [])]
    return (
        get_steps("normalizer", "normalizers") == _WORDWISE_NORMALIZERS
        and get_steps("pre_tokenizer", "pretokenizers") == _WORDWISE_PRE_TOKENIZERS
        and all(
            text.split() == [text] and not re.match(_PLAIN_WORD_PATTERN, text)
            for text in added_tokens
        )
        and not config["model"].get("dropout")
    )


def ids_crc32(ids: Column) -> Column:
    """Return the unsigned CRC-32 of a list of ids, serialized as little-endian unsigned 32-bit integers."""

    @arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        spans = pairwise(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0)).tolist()
        )
        return pa.array(
            [zlib.crc32(values[start:stop]) for start, stop in spans], pa.int64()
        )

    return checksum(ids)
