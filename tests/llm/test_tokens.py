"""Tests for byte-level BPE tokenization and token file storage."""

import base64
import zlib
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ludorank.llm import queries
from ludorank.llm.common.text import Texts
from ludorank.llm.tokens import byte_bpe, encoder
from ludorank.llm.tokens.encoder import BatchEncoder, vocabulary_path
from ludorank.llm.tokens.store import TokenFileLayout, TokenStore
from ludorank.sources.tables import create_small_dataframe
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    read_stored_rows,
)
from tests.llm.corpora import make_corpus, generate_text

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WHITESPACE_CHARS = " \n\r\t\x0b\x1c\x85\xa0\u2003\u3000"
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"\u0301\0.,!*'aZ7é×÷яΣİ中😀",
    "'s",
    "  ",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join), max_size=4
)


def get_byte_ranks_path():
    return vocabulary_path(queries.BYTE_RANKS_FILE)


def get_word_tokenizer_path():
    return vocabulary_path(queries.WORD_TOKENIZER_FILE)


@cache
def load_tiktoken_encoding():
    lines = map(bytes.split, Path(get_byte_ranks_path()).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def load_byte_tokenizer():
    return byte_bpe.load_ranks(get_byte_ranks_path())


@cache
def load_word_tokenizer():
    return Tokenizer.from_file(get_word_tokenizer_path())


def encode_with_tiktoken(text):
    return load_tiktoken_encoding().encode_ordinary(text or "")


def word_ids(text):
    return load_word_tokenizer().encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "load, whole",
    [(load_byte_tokenizer, encode_with_tiktoken), (load_word_tokenizer, word_ids)],
)
@settings(max_examples=300)
@given(
    st.lists(EDGE_CASE_TEXTS, max_size=3), st.booleans(), st.sampled_from([0, 1 << 20])
)
def test_cached_fragment_encoding_matches_full_text_encoding(
    load, whole, batches, by_words, cache_bytes
):
    batch_encoder = BatchEncoder(load(), by_words)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoder, "CACHE_BYTES", cache_bytes)
        for texts in batches:
            counts, ids = batch_encoder.encode(
                Texts.from_list([text.encode() for text in texts])
            )
            assert counts.tolist() == [len(whole(text)) for text in texts]
            assert ids.tolist() == [
                token_id for text in texts for token_id in whole(text)
            ]


@pytest.mark.parametrize(
    "load, whole",
    [(load_byte_tokenizer, encode_with_tiktoken), (load_word_tokenizer, word_ids)],
)
def test_fragment_boundaries_do_not_change_token_ids(load, whole):
    characters = map(
        chr, [*range(0x800), 0x1680, 0x180E, *range(0x2000, 0x2070), 0x3000, 0xFEFF]
    )
    texts = [f"a  {char}.b" for char in characters]
    texts += map("".join, product([*" \n\xa0\u0301aé.", "'s"], repeat=4))
    counts, ids = BatchEncoder(load(), True).encode(
        Texts.from_list([*map(str.encode, texts)])
    )
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]] == [
        *map(whole, texts)
    ]


def test_ids_match_tiktoken_and_offsets_match_tokenizer(spark, rows):
    expected = []
    for doc_id, text in rows:
        ids, spans = (
            encode_with_tiktoken(text),
            load_byte_tokenizer().encode(text or "").offsets,
        )
        expected.append(
            {
                "doc_id": doc_id,
                "n_tokens": len(ids),
                "token_ids": ids,
                "packed_ids": pack_token_ids(ids),
            }
            | {"offsets": [{"start": start, "end": end} for start, end in spans]}
            | {"decoded": (text or "").encode(), "text": text or ""}
        )
    encoded_df = byte_bpe.encode_documents(
        make_corpus(spark, rows), get_byte_ranks_path(), [*byte_bpe.OUTPUT_TYPES]
    )
    assert_same_rows(encoded_df, expected)
    assert_same_rows(
        byte_bpe.decode_documents(encoded_df, get_byte_ranks_path()), expected
    )


def test_partial_utf8_and_unknown_ids_decode_to_replacement_characters(spark):
    ids = encode_with_tiktoken("a🧿")
    rows = [(1, ids[:2]), (2, ids[2:]), (3, [ids[0], -1, None, 10**6]), (4, None)]
    tokens_df = create_small_dataframe(
        spark, rows, "doc_id bigint, token_ids array<int>"
    )
    head, tail, unknown, null = sorted(
        byte_bpe.decode_documents(tokens_df, get_byte_ranks_path()).collect()
    )
    assert head.text == "a\ufffd" and head.decoded + tail.decoded == "a🧿".encode()
    assert (unknown.text, null.text) == ("a" + "\ufffd" * 3, "")


def test_documents_are_stored_contiguously_in_id_order(spark, rows, out):
    store = TokenStore(out).write(
        make_corpus(spark, rows), get_word_tokenizer_path(), 2, by_words=True
    )
    stored_rows = collect_rows(store.read().orderBy("start"))
    doc_ids = [row["doc_id"] for row in stored_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))
    end_offsets = np.cumsum([len(row["token_ids"]) for row in stored_rows]).tolist()
    assert [row["start"] + row["n_tokens"] for row in stored_rows] == end_offsets
    expected = Counter((doc_id, *word_ids(text), 2) for doc_id, text in rows)
    assert (
        Counter((row["doc_id"], *row["token_ids"]) for row in stored_rows) == expected
    )


@pytest.mark.parametrize(
    "encoding, in_parquet",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_allows_selective_reads(spark, out, encoding, in_parquet):
    rows = [(i, generate_text(i, 80)) for i in range(400)]
    layout = TokenFileLayout(encoding, row_group_bytes=4_000, page_bytes=1_000)
    store = TokenStore(out).write(
        make_corpus(spark, rows), get_word_tokenizer_path(), 2, layout=layout
    )
    footers = [
        pq.read_metadata(path) for path in Path(store.path, "tokens").glob("*.parquet")
    ]
    ids_column = footers[0].row_group(0).column(3)
    assert sum(footer.num_row_groups for footer in footers) > len(footers)
    assert in_parquet in ids_column.encodings and ids_column.has_offset_index
    assert footers[0].row_group(0).column(0).has_column_index

    assert "token_ids" not in get_physical_plan(store.read().select("doc_id", "start"))
    assert "EqualTo(doc_id,7)" in get_physical_plan(store.read().filter("doc_id = 7"))
    token_stream = [token_id for _, text in rows for token_id in [*word_ids(text), 2]]
    span_rows = collect_rows(store.read_span(10_007, 30_011).orderBy("start"))
    assert [
        token_id for row in span_rows for token_id in row["token_ids"]
    ] == token_stream[10_007:30_011]
    assert store.read_span(len(token_stream), len(token_stream) + 5).count() == 0


def test_reports_match_reference_tokenizers_on_sample(spark, sample_dir):
    expected_byte_rows = []
    expected_word_rows = []
    start = 0
    for row in sorted(
        read_stored_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = encode_with_tiktoken(row["text"])
        digests = {
            "ids_sha256": pack_token_ids(ids),
            "decoded_sha256": row["text"].encode(),
        }
        digests = {name: sha256(data).hexdigest() for name, data in digests.items()}
        expected_byte_rows.append(row | digests | {"n_tokens": len(ids)})
        ids = [*word_ids(row["text"]), 2]
        checksum = zlib.crc32(pack_token_ids(ids))
        expected_word_rows.append(
            row | {"start": start, "n_tokens": len(ids), "ids_crc32": checksum}
        )
        start += len(ids)
    assert_same_rows(queries.byte_bpe_round_trip(spark, sample_dir), expected_byte_rows)
    assert_same_rows(queries.token_files(spark, sample_dir), expected_word_rows)
