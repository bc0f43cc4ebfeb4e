"""Test token ids, the token store and token counts against the tokenizers library."""

from __future__ import annotations

import struct
import zlib
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer, models, pre_tokenizers

from comeback.llm.batches import WordCache, iter_text_slices
from comeback.llm.token_counts import PieceCounter, UnigramVocabulary, count_tokens
from comeback.llm.token_store import StorageLayout, write_token_store
from comeback.llm.tokenizing import (
    Encoder,
    ids_crc32,
    read_vocabulary,
    resolve_vocabulary_path,
)
from tests.compare import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

EOS_TOKEN_ID = 2
WORD_BPE_PATH = resolve_vocabulary_path("word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(WORD_BPE_PATH)
ENCODER = Encoder(read_vocabulary(WORD_BPE_PATH).decode())
HYPOTHESIS_SETTINGS = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


def reference_token_ids(
    text: str | None, tokenizer: Tokenizer = TOKENIZER
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts), EOS_TOKEN_ID)
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = resolve_vocabulary_path(name)
    texts = [text or "" for _, text in make_edge_case_rows()]
    tokenizer = Tokenizer.from_file(path)
    assert encode_texts(Encoder(read_vocabulary(path).decode()), texts) == [
        reference_token_ids(text, tokenizer) for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.text(st.characters(max_codepoint=0x3FF) | st.sampled_from("aE 's.!\n"))
    | st.text()
)
def test_per_word_encoding_matches_full_text_encoding(text):
    assert encode_texts(ENCODER, [text]) == [reference_token_ids(text)]


def test_word_cache_returns_correct_results_when_full():
    calls = []

    def tracked_length(word: str) -> int:
        calls.append(word)
        return len(word)

    cache = WordCache(pa.int32(), max_bytes=60)
    words = ["a", "bb", "a", "", "cccc", "d" * 100]
    for _ in range(2):
        assert cache.apply(tracked_length, pa.array(words)).to_pylist() == list(
            map(len, words)
        )
    assert (calls.count("a"), calls.count("d" * 100)) == (1, 2)


def test_slices_keep_texts_whole_and_end_after_oversized_text():
    texts = pa.array(["aa", "", "b" * 50, "cc", "dddddd", "e"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in iter_text_slices(texts, 10)
    ] == [(0, 3), (3, 5), (5, 6)]


@pytest.fixture(scope="module")
def rows():
    return [
        *make_edge_case_rows(),
        *((doc_id, generate_text(doc_id, 300)) for doc_id in range(400, 200, -1)),
    ]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, rows, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    layout = StorageLayout(request.param, row_group_bytes=40_000, page_rows=8)
    return (
        write_token_store(
            documents(spark, rows), str(store_dir), WORD_BPE_PATH, EOS_TOKEN_ID, layout
        ),
        store_dir,
        layout,
    )


def test_store_returns_all_rows_in_doc_id_order_with_contiguous_offsets(written, rows):
    stored_df = (
        written[0].documents().withColumn("crc", ids_crc32(col("ids"))).orderBy("start")
    )
    doc_ids, starts, sizes, ids, checksums = zip(
        *collect_tuples(stored_df, keep_order=True)
    )
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(
        (doc_id, reference_token_ids(text)) for doc_id, text in rows
    )
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(sizes) == list(map(len, ids))
    assert list(starts) == [0, *accumulate(sizes[:-1])]
    assert list(checksums) == [
        zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)) for token_ids in ids
    ]


def test_parquet_files_have_configured_encoding_row_groups_and_page_indexes(written):
    _, store_dir, layout = written
    footers = [
        pq.read_metadata(path) for path in sorted(store_dir.glob("tokens/*.parquet"))
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(footers)
    largest_group = max(row_groups, key=lambda group: group.num_rows)
    doc_id_chunk = largest_group.column(0)
    ids_chunk = largest_group.column(4)
    assert {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
        layout.encoding
    ] in ids_chunk.encodings
    assert "DELTA_BINARY_PACKED" in doc_id_chunk.encodings
    assert doc_id_chunk.has_column_index and ids_chunk.has_offset_index
    doc_id_ranges = [
        (group.column(0).statistics.min, group.column(0).statistics.max)
        for group in row_groups
    ]
    assert all(
        previous[1] <= current[0] for previous, current in pairwise(doc_id_ranges)
    )


def test_lookups_use_predicate_pushdown_and_column_pruning(written, plan):
    store = written[0]
    assert "EqualTo(doc_id,300)" in plan(store.documents().filter("doc_id = 300"))
    assert "ids" not in plan(store.documents().drop("ids"))
    all_tokens = [
        token
        for (ids,) in collect_tuples(
            store.documents().orderBy("start").select("ids"), True
        )
        for token in ids
    ]
    for start, stop in (
        (0, 1),
        (5, len(all_tokens) - 700),
        (len(all_tokens) - 3, 10**12),
        (9, 9),
        (10**9, 10**10),
    ):
        span_rows = collect_tuples(
            store.span(start, stop).orderBy("start").select("ids"), keep_order=True
        )
        assert [token for (ids,) in span_rows for token in ids] == all_tokens[
            start:stop
        ]


def test_offsets_are_contiguous_across_shards(spark, tmp_path, as_if_huge):
    store = write_token_store(
        documents(spark, enumerate(["a b"] * 40)),
        str(tmp_path),
        WORD_BPE_PATH,
        EOS_TOKEN_ID,
    )
    assert store.shards().count() == 4
    assert collect_tuples(store.documents().select("doc_id", "start")) == [
        (doc_id, 3 * doc_id) for doc_id in range(40)
    ]
    assert collect_tuples(
        store.span(28, 92).agg(F.min("start"), F.sum("n_tokens"))
    ) == [(28, 64)]


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path), WORD_BPE_PATH, EOS_TOKEN_ID
    )
    assert collect_tuples(store.documents()) == collect_tuples(store.span(0, 5)) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            documents(spark, []), str(tmp_path), WORD_BPE_PATH, EOS_TOKEN_ID
        )


def test_invalid_utf8_bytes_become_replacement_characters(spark, tmp_path):
    # Synthetic text containing an invalid UTF-8 byte.
    corrupted_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xff b").cast("string").alias("text")
    )
    store = write_token_store(corrupted_df, str(tmp_path), WORD_BPE_PATH, EOS_TOKEN_ID)
    assert collect_tuples(store.documents().select("ids")) == [
        (reference_token_ids("a� b"),)
    ]


def build_unigram_tokenizer(vocabulary: UnigramVocabulary) -> Tokenizer:
    unk_id = list(vocabulary.scores).index(vocabulary.unknown_piece)
    tokenizer = Tokenizer(
        models.Unigram(
            list(vocabulary.scores.items()), unk_id, vocabulary.byte_fallback
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        max_size=14,
    ),
    st.lists(
        st.lists(st.sampled_from([*"aaabb é▁?", "<unk>"]), max_size=14).map("".join),
        min_size=1,
    ),
    st.booleans(),
)
def test_counts_match_reference_with_tied_scores_and_unknown_characters(
    scores, texts, byte_fallback
):
    byte_piece_scores = {f"<0x{byte:02X}>": -9.0 for byte in range(256 * byte_fallback)}
    vocabulary = UnigramVocabulary(
        {"<unk>": -1.0} | scores | byte_piece_scores, byte_fallback=byte_fallback
    )
    expected = [
        len(encoding)
        for encoding in map(build_unigram_tokenizer(vocabulary).encode, texts)
    ]
    assert PieceCounter(vocabulary).in_texts(pa.array(texts)).tolist() == expected


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"<unk>": -9.0, "a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0}
    assert PieceCounter(UnigramVocabulary(scores)).in_word("abcd") == 3


def test_counts_tokens_for_every_row_with_real_vocabulary(spark):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_vocabulary_path("piece_bpe_32k.model")
    )
    tokenizer = build_unigram_tokenizer(vocabulary)
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    expected = [
        (doc_id, len(tokenizer.encode(text)), len(text.encode()))
        for doc_id, text in texts
    ]
    assert sort_rows(
        collect_tuples(
            count_tokens(documents(spark, make_edge_case_rows()), vocabulary)
        )
    ) == sort_rows(expected)
    assert expected[EDGE_CASE_TEXTS.index(None)][1:] == (0, 0)
    assert collect_tuples(count_tokens(documents(spark, []), vocabulary)) == []
