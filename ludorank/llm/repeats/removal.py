"""Exact substring deduplication: remove every occurrence of each passage repeated in a corpus.

A suffix index of the whole corpus would be many times its size, so the corpus is first split into
shards that can be indexed independently (see `pieces`):

1. Shuffle only the anchors, to find the runs of windows that share an anchor with another run.
2. Shuffle the text of those runs by anchor, and find each shard's repeats with a suffix index.
3. Join the repeated spans back to their documents and remove them.

Hashes are only used for partitioning. Repeats are detected on the text itself, so results are
exact. Steps 2 and 3 share one shuffle of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    make_valid_utf8,
    sort_array,
    struct,
)

from ludorank.llm.common.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    to_python_list,
    text_slices,
)
from ludorank.llm.common.corpus import KeyedCorpus
from ludorank.llm.common.recurring import find_duplicate_keys
from ludorank.llm.common.spans import SPAN_LIST, Spans
from ludorank.llm.repeats.pieces import (
    DuplicatePieceFilter,
    Piece,
    RepeatSearch,
    AnchorRuns,
    extract_pieces,
)
from ludorank.llm.repeats.suffix_buckets import find_repeated_bytes
from ludorank.llm.repeats.suffix_tree import find_repeated_words
from ludorank.llm.repeats.units import ByteUnits, WordUnits
from ludorank.operators.parallel import broadcast_with_code
from ludorank.operators.sizing import get_shuffle_partitions
from ludorank.sources.folders import materialize

# An anchor with more runs than this is a hot key: each of its windows is shuffled by its own hash.
CROWDED_RUNS = 100_000
# Maximum number of hot anchors to broadcast. Any others are split inside their task.
MAX_HOT_ANCHORS = 1 << 20
HASHING_SLICE_BYTES = 128 << 10


def remove_repeated_words(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every sequence of `min_words` words that occurs more than once in the corpus.

    Repeats are found with prefix-partitioned suffix trees. Words are split on ASCII whitespace and
    compared without normalization. Returns one row per input row with `doc_id`, `n_words`,
    `n_removed`, the removed word `spans`, and the remaining `text`, in which each retained word
    keeps its trailing whitespace.

    Null text is treated as empty, and texts shorter than `min_words` are unchanged. Duplicate rows
    count as repeats of each other. IDs may be null or duplicated; other columns are ignored.
    """
    search = RepeatSearch(
        WordUnits, find_repeated_words, min_words, _gram(min_words, 4), 4 << 20
    )
    return _remove_repeats(docs, search).select(
        "doc_id",
        col("size").alias("n_words"),
        "n_removed",
        "spans",
        col("kept").cast("string").alias("text"),
    )


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every sequence of `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    Repeats are found with suffix arrays sorted by bucket-pointer refinement, and may self-overlap.
    Returns one row per input row with `doc_id`, `n_bytes`, `n_removed`, the removed byte `spans`,
    the `kept` bytes, and their decoded `text`, with U+FFFD where a removal split a character.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Duplicate rows
    count as repeats of each other. IDs may be null or duplicated; other columns are ignored.
    """
    # With fewer than 2 ** 16 suffixes, the buckets at two later offsets fit in one sort key.
    search = RepeatSearch(
        ByteUnits, find_repeated_bytes, min_bytes, _gram(min_bytes, 6), (1 << 16) - 1
    )
    cleaned = _remove_repeats(docs, search).withColumnRenamed("size", "n_bytes")
    return cleaned.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _gram(window: int, divisor: int) -> int:
    """Return the n-gram size: `window // divisor` rounded down to a power of two, at least 1.

    Longer n-grams are more selective but produce more runs.
    """
    if window < 1:
        raise ValueError("A repeat must be at least one word or byte long")
    return 1 << max(window // divisor, 1).bit_length() - 1


def _remove_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    corpus = KeyedCorpus(docs.select("doc_id", "text")).rows
    runs = materialize(
        find_duplicate_keys(
            corpus,
            lambda texts: search.runs(search.units_of(texts), search.gram),
            details=("start", "end"),
            slice_bytes=HASHING_SLICE_BYTES,
        )
    )
    spans = _find_repeated_spans(_build_candidate_pieces(corpus, runs, search), search)
    return _remove_spans(corpus, spans, search)


def _build_candidate_pieces(
    corpus: DataFrame, runs: DataFrame, search: RepeatSearch
) -> DataFrame:
    hot_counts = (
        runs.filter(col("total") > CROWDED_RUNS).select("key", "total").distinct()
    )
    top_anchors = (
        hot_counts.orderBy(desc("total"), "key").limit(MAX_HOT_ANCHORS).toArrow()
    )
    hot_anchors_bc = broadcast_with_code(
        corpus.sparkSession, frozenset(to_python_list(top_anchors["key"]))
    )

    def generate_pieces(batches: Batches) -> Iterator[list[Piece]]:
        piece_filter = DuplicatePieceFilter()
        window_filter = DuplicatePieceFilter()
        for batch, texts in text_slices(batches):
            text_no, (anchors, starts, ends) = _unnest(batch["runs"])
            units = search.units_of(texts)
            doc_offsets = np.zeros(texts.size, np.int64)
            anchor_runs = AnchorRuns(anchors, text_no, starts, ends)
            doc_keys = batch["doc_key"].to_numpy()
            regular, skewed = [], []
            for piece in piece_filter(
                extract_pieces(units, anchor_runs, doc_keys, doc_offsets)
            ):
                (
                    skewed
                    if piece.text and piece.anchor in hot_anchors_bc.value
                    else regular
                ).append(piece)
            yield regular
            for windows in search.anchor_again(
                skewed, search.window, SLICE_BYTES // 16
            ):
                yield list(window_filter(windows))

    runs_by_doc = runs.groupBy("doc_key").agg(
        sort_array(collect_list(struct("key", "start", "end"))).alias("runs")
    )
    # Sort for determinism, so that a retried task drops the same duplicates.
    candidate_docs = corpus.join(runs_by_doc, "doc_key").sortWithinPartitions("doc_key")
    return map_batches(
        candidate_docs,
        lambda batches: (
            list(zip(*pieces)) for pieces in generate_pieces(batches) if pieces
        ),
        "anchor bigint, doc_key bigint, start int, end int, text binary",
    )


def _find_repeated_spans(pieces: DataFrame, search: RepeatSearch) -> DataFrame:
    def search_partition(batches: Batches) -> Iterator[Columns]:
        return search.repeated_spans(
            list(map(Piece, *map(to_python_list, batch.columns)))
            for batch in filter(len, batches)
        )

    partitioned = pieces.repartition(
        get_shuffle_partitions(pieces.sparkSession), "anchor"
    )
    sorted_pieces = partitioned.sortWithinPartitions("anchor")
    return map_batches(
        sorted_pieces, search_partition, "doc_key bigint, start int, end int"
    )


def _remove_spans(
    corpus: DataFrame, spans: DataFrame, search: RepeatSearch
) -> DataFrame:
    def strip_spans(batches: Batches) -> Iterator[Columns]:
        for batch, texts in text_slices(batches):
            units = search.units_of(texts)
            text_no, (starts, ends) = _unnest(batch["spans"])
            base = units.bounds[text_no]
            removed = Spans.union(base + starts, base + ends, units.bounds)
            sizes = np.diff(units.bounds)
            cleaned = units.without(removed).to_arrow()
            yield batch[
                "doc_id"
            ], sizes, removed.covered_counts(), removed.to_arrow(), cleaned

    spans_by_doc = spans.groupBy("doc_key").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    schema = (
        f"doc_id bigint, size bigint, n_removed bigint, spans {SPAN_LIST}, kept binary"
    )
    return map_batches(
        corpus.join(spans_by_doc, "doc_key", "left"), strip_spans, schema
    )


def _unnest(lists: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one array per field."""
    row_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, [field.to_numpy() for field in lists.flatten().flatten()]
