"""Byte-level BPE: encode texts to token IDs with offsets, and decode IDs back to texts.

The tokenizers library works on characters, so each of the 256 byte values is mapped to a printable
character. Tokens from the rank file are converted with this mapping, and decoding applies its
inverse. Nothing is shuffled, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from ludorank.functions.arrays import chunk_by_size, to_binary, to_list_array
from ludorank.llm.common.batches import Batches, Columns, map_batches, map_texts
from ludorank.llm.common.text import Texts, lengths_to_bounds, concat_ranges
from ludorank.llm.tokens.encoder import SLICE_BYTES, BatchEncoder
from ludorank.operators.parallel import broadcast_with_code

OUTPUT_TYPES = {
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "offsets": "array<struct<start: int, end: int>>",
    "decoded": "binary",
}
TOKENS_PER_SLICE = 1 << 19


def byte_to_unicode_table() -> list[str]:
    """Map each byte to a character: printable Latin-1 to itself, the rest to U+0100 onwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


def load_ranks(path: str) -> Tokenizer:
    """Build a tokenizer from a tiktoken rank file, which has a base64 token and its ID per line.

    Any two tokens that concatenate to a third may merge, prioritized by the merged token's rank.
    Texts are pre-tokenized with the standard byte-level pattern, and there are no special tokens.
    """
    byte_to_char = byte_to_unicode_table()
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {
        "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in lines
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(ranks, key=ranks.get)
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


class ByteDecoder:
    """Decodes token IDs to bytes, substituting U+FFFD for out-of-vocabulary IDs."""

    def __init__(self, tokenizer: Tokenizer):
        char_to_byte = {
            character: byte for byte, character in enumerate(byte_to_unicode_table())
        }
        vocabulary = tokenizer.get_vocab()
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            tokens[token_id] = bytes(map(char_to_byte.get, token))
        self._tokens = Texts.from_list(tokens)
        self.token_sizes = np.diff(self._tokens.bounds)

    def decode(self, counts: np.ndarray, ids: np.ndarray) -> Texts:
        """Concatenate each text's token bytes, reassembling characters split across tokens."""
        unknown_id = self._tokens.size - 1
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        sizes = self.token_sizes[ids]
        data = self._tokens.octets[concat_ranges(self._tokens.bounds[ids], sizes)]
        return Texts(
            data.tobytes(), lengths_to_bounds(sizes)[lengths_to_bounds(counts)]
        )


def encode_documents(
    docs: DataFrame, ranks_path: str, outputs: Sequence[str] = ("token_ids", "offsets")
) -> DataFrame:
    """Tokenize each input row, returning its `doc_id`, `n_tokens` and the requested `outputs`.

    - `token_ids`: the IDs as a list; `packed_ids`: as little-endian unsigned 32-bit integers.
    - `offsets`: each token's character span. A character split across tokens is in all their spans.
    - `decoded`: the bytes produced by decoding the IDs.

    Null or empty text has no tokens. `doc_id` may be null or duplicated; other columns are ignored.
    """
    tokenizer = load_ranks(ranks_path)
    codec = BatchEncoder(tokenizer, by_words=True), ByteDecoder(tokenizer)
    codec_bc = broadcast_with_code(docs.sparkSession, codec)

    def encode(texts: Texts) -> Columns:
        encoder, decoder = codec_bc.value
        counts, ids = encoder.encode(texts)
        builders = {
            "token_ids": lambda: to_list_array(counts, ids),
            "packed_ids": lambda: to_binary(counts, ids.astype("<u4")),
            "offsets": lambda: _character_offsets(
                texts, counts, decoder.token_sizes[ids]
            ),
            "decoded": lambda: decoder.decode(counts, ids).to_arrow(),
        }
        return [counts, *(builders[name]() for name in outputs)]

    schema = ", ".join(
        ["n_tokens bigint", *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)]
    )
    sanitized = docs.select(
        "doc_id", make_valid_utf8(col("text").cast("string")).alias("text")
    )
    encoded = map_texts(sanitized, encode, schema, slice_bytes=SLICE_BYTES)
    return encoded.select("doc.doc_id", "n_tokens", *outputs)


def decode_documents(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id`, the exact `decoded` bytes and `text`.

    If a list starts or ends mid-character, `text` has U+FFFD in that position. Null or unknown
    token IDs also decode to U+FFFD, and a null list decodes to an empty text.
    """
    decoder_bc = broadcast_with_code(
        tokens.sparkSession, ByteDecoder(load_ranks(ranks_path))
    )

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            counts = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for rows in chunk_by_size(counts, TOKENS_PER_SLICE):
                ids = batch["token_ids"][rows].flatten().fill_null(-1).to_numpy()
                yield batch["doc_id"][rows], decoder_bc.value.decode(
                    counts[rows], ids
                ).to_arrow()

    token_lists = tokens.select("doc_id", "token_ids")
    decoded = map_batches(token_lists, decode, "doc_id bigint, decoded binary")
    return decoded.withColumn("text", make_valid_utf8(col("decoded").cast("string")))


def _character_offsets(
    texts: Texts, counts: np.ndarray, token_sizes: np.ndarray
) -> pa.ListArray:
    cumulative_chars = lengths_to_bounds(texts.octets & 0xC0 != 0x80)
    token_bounds = lengths_to_bounds(token_sizes)
    text_starts = np.repeat(cumulative_chars[texts.bounds[:-1]], counts)
    starts = cumulative_chars[token_bounds[:-1] + 1] - 1
    ends = cumulative_chars[token_bounds[1:]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return to_list_array(counts, spans)
