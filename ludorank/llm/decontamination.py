"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array for one shard at a
time. Every suffix of every benchmark item is then looked up by binary search, word by word, to find
all its occurrences and its longest verbatim match. Words are compared exactly, and the corpus is
never shuffled. The benchmark is broadcast in blocks of bounded size, with one pass per block.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from ludorank.functions.arrays import top_k_per_group, to_list_array
from ludorank.llm.common.batches import Columns, map_texts
from ludorank.llm.common.blocks import collect_in_blocks
from ludorank.llm.common.spans import SPAN_LIST, Spans
from ludorank.llm.common.suffix_array import sort_suffixes
from ludorank.llm.common.text import (
    ALPHANUMERIC,
    Texts,
    Words,
    parent_indices_at,
    parent_indices,
    concat_ranges,
)
from ludorank.operators.parallel import broadcast_with_code
from ludorank.sources.folders import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_MATCH_TYPE = (
    "struct<n_words: bigint, start: bigint, item_id: string, item_start: bigint>"
)
_FINDINGS_SCHEMA = f"n_words bigint, spans {SPAN_LIST}, item_ids array<string>, longest_match {_MATCH_TYPE}"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Find verbatim matches of the benchmark items' `text` in each row of `docs`.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. The result
    has `doc_id`, `n_words`, the word `spans` covered by matching windows, their total word count
    `n_hit`, the sorted `item_ids` of those windows as strings, and the `longest_match` containing a
    full window (null if there is none).

    Null texts have no words. Items with the same id are reported once, and items with a null id are
    matched but omitted from `item_ids`. Document ids may be null or duplicated; other columns are
    ignored.
    """
    findings_df = _scan_for_contamination(docs, benchmark, window, ["doc_id"])
    n_hit = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return findings_df.select(
        "doc.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "spans",
        "item_ids",
        "longest_match",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no matches, preserving all columns."""
    return (
        _scan_for_contamination(docs, benchmark, window, ["*"])
        .filter(size("spans") == 0)
        .select("doc.*")
    )


def _scan_for_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, carry: Sequence[str]
) -> DataFrame:
    """Return the findings from all benchmark blocks, with the `carry` columns in a `doc` struct."""
    items_df = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    blocks = collect_in_blocks(
        items_df, item_bytes, BENCHMARK_BLOCK_BYTES, order=["item_id", "text"]
    )
    df = docs.select(struct(*carry).alias("row"), "text")
    for block_idx, block in enumerate(blocks):
        if block_idx:
            df = materialize(df)
        df = _with_findings(
            df, _BenchmarkItems.of(block.rows), window, keep_text=not block.is_last
        )
    return df.withColumnRenamed("row", "doc")


def _with_findings(
    df: DataFrame, items: _BenchmarkItems, window: int, keep_text: bool
) -> DataFrame:
    """Match one block of benchmark items and merge its findings with those of earlier passes."""
    broadcast_items = broadcast_with_code(df.sparkSession, items)
    findings_df = map_texts(
        df,
        lambda texts: _ShardIndex(texts, broadcast_items.value).findings(window),
        _FINDINGS_SCHEMA,
        carry=[name for name in df.columns if keep_text or name != "text"],
        slice_bytes=SHARD_BYTES,
    )
    if "spans" in df.columns:
        findings_df = findings_df.withColumns(
            {
                "spans": _merge_spans(concat("spans", "doc.spans")),
                "item_ids": concat("item_ids", "doc.item_ids"),
                "longest_match": greatest("longest_match", "doc.longest_match"),
            }
        )
    item_ids = sort_array(array_distinct(array_compact("item_ids"))).alias("item_ids")
    passthrough_cols = ["doc.row", "doc.text"] if keep_text else ["doc.row"]
    return findings_df.select(
        *passthrough_cols, "n_words", "spans", item_ids, "longest_match"
    )


def _merge_spans(spans: Column) -> Column:
    def merge_or_append(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended_span = last_span.withField("end", greatest(last_span.end, span.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended_span)
        return when(span.start <= last_span.end, merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(sort_array(spans), array().cast(SPAN_LIST), merge_or_append)


class _BenchmarkItems(NamedTuple):
    """Benchmark items as concatenated, dictionary-encoded words; each word starts a query suffix."""

    ids: pa.Array
    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, table: pa.Table) -> _BenchmarkItems:
        table = table.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = Words(
            Texts.from_arrow(table["text"].combine_chunks()).lowered(), ALPHANUMERIC
        )
        return cls(table["item_id"].combine_chunks(), words.bounds, *words.encode())


class _ShardIndex:
    """Suffix array for one shard of documents, with sort depth set by the longest benchmark item."""

    def __init__(self, texts: Texts, items: _BenchmarkItems):
        words = Words(texts.lowered(), ALPHANUMERIC)
        codes, vocabulary = words.encode()
        self._items = items
        self._word_bounds = words.bounds
        # Terminate each document with a 0 sentinel so matches cannot cross document boundaries.
        self._symbols = np.insert(codes + 1, words.bounds[1:], 0)
        self._bounds = words.bounds + np.arange(texts.size + 1)
        self._order = sort_suffixes(
            self._symbols, int(np.diff(items.bounds).max(initial=1))
        ).order
        shard_codes = pc.index_in(items.vocabulary, vocabulary).fill_null(
            len(vocabulary)
        )
        self._wanted = shard_codes.to_numpy()[items.codes] + 1

    def findings(self, window: int) -> Columns:
        """Return the `_FINDINGS_SCHEMA` columns, with one row per document."""
        items, n_docs = self._items, len(self._bounds) - 1
        suffix_to_item = parent_indices(items.bounds)
        window_sizes = np.minimum(np.diff(items.bounds), window)[suffix_to_item]
        # For each position, track the longest match containing a full window and its query suffix.
        length, query_suffixes = np.zeros((2, len(self._symbols)), np.int32)
        doc_item_pairs = [np.zeros(0, np.int64)]
        for depth, suffixes, low, high in self._search():
            has_full_window = window_sizes[suffixes] <= depth
            if not has_full_window.any():
                continue
            suffixes = suffixes[has_full_window]
            low = low[has_full_window]
            high = high[has_full_window]
            _, first_idx, interval_idx = np.unique(
                low, return_index=True, return_inverse=True
            )
            sizes = (high - low)[first_idx]
            positions = self._order[concat_ranges(low[first_idx], sizes)]
            length[positions], query_suffixes[positions] = depth, np.repeat(
                suffixes[first_idx], sizes
            )
            is_new = window_sizes[suffixes] == depth
            if is_new.any():
                new_pairs = self._quotes(
                    positions,
                    sizes,
                    interval_idx[is_new],
                    suffix_to_item[suffixes[is_new]],
                )
                doc_item_pairs.append(new_pairs)

        positions = np.flatnonzero(length)
        doc_idx = parent_indices_at(self._bounds, positions)
        starts = positions - doc_idx
        length = length[positions]
        query_suffixes = query_suffixes[positions]
        matched_docs, matched_items = _unpack_pairs(
            np.unique(np.concatenate(doc_item_pairs))
        )
        return [
            np.diff(self._word_bounds),
            Spans.union(starts, starts + length, self._word_bounds).to_arrow(),
            to_list_array(
                np.bincount(matched_docs, minlength=n_docs),
                items.ids.take(matched_items),
            ),
            self._longest_matches(doc_idx, starts, length, query_suffixes),
        ]

    def _search(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each depth, the query suffixes still matching and their suffix array intervals."""
        item_ends = np.repeat(self._items.bounds[1:], np.diff(self._items.bounds))
        suffixes, depth = np.arange(len(self._wanted)), 1
        low, high = np.searchsorted(
            self._symbols[self._order], [self._wanted, self._wanted + 1]
        )
        while (has_match := low < high).any():
            yield depth, suffixes[has_match], low[has_match], high[has_match]
            can_extend = has_match & (suffixes + depth < item_ends[suffixes])
            suffixes = suffixes[can_extend]
            low = low[can_extend]
            high = high[can_extend]
            next_symbols = self._wanted[suffixes + depth]
            low = self._first_at_least(next_symbols, depth, low, high)
            high = self._first_at_least(next_symbols + 1, depth, low, high)
            depth += 1

    def _first_at_least(
        self, wanted: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each interval for the first suffix with a symbol >= `wanted` at `depth`."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self._symbols[self._order[middle] + depth] < wanted[active]
            low[active[is_below]], high[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
        return low

    def _quotes(
        self,
        positions: np.ndarray,
        sizes: np.ndarray,
        intervals: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        """Return distinct packed (document, item) pairs from the intervals matching item windows."""
        interval_idx = np.repeat(np.arange(len(sizes)), sizes)
        doc_intervals, doc_idx = _unpack_pairs(
            np.unique(
                _pack_pair(interval_idx, parent_indices_at(self._bounds, positions))
            )
        )
        intervals, item_idx = _unpack_pairs(np.unique(_pack_pair(intervals, item_idx)))
        start, end = np.searchsorted(doc_intervals, [intervals, intervals + 1])
        return np.unique(
            _pack_pair(
                doc_idx[concat_ranges(start, end - start)],
                np.repeat(item_idx, end - start),
            )
        )

    def _longest_matches(
        self,
        doc_idx: np.ndarray,
        starts: np.ndarray,
        length: np.ndarray,
        query_suffixes: np.ndarray,
    ) -> pa.Array:
        longest_idx = top_k_per_group(doc_idx, length, starts, 1)
        item_idx = parent_indices_at(self._items.bounds, query_suffixes[longest_idx])
        fields = {
            "n_words": length[longest_idx],
            "start": starts[longest_idx] - self._word_bounds[doc_idx[longest_idx]],
            "item_id": self._items.ids.take(item_idx),
            "item_start": query_suffixes[longest_idx] - self._items.bounds[item_idx],
        }
        matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return matches.take(
            pc.index_in(
                np.arange(len(self._bounds) - 1), pa.array(doc_idx[longest_idx])
            )
        )


def _pack_pair(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    return major << 32 | minor


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF
