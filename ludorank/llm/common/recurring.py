"""Find the few duplicates among the many keys extracted from a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from ludorank.functions.arrays import (
    from_binary,
    positions_within,
    run_lengths,
    to_binary,
)
from ludorank.llm.common.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    text_slices,
    rebatch_by_key,
)
from ludorank.llm.common.text import Texts, sort_with_indices
from ludorank.operators.sizing import get_shuffle_partitions

BUCKETS_PER_TASK = 16
RECORDS_PER_FLUSH = 1 << 19


def find_duplicate_keys(
    docs: DataFrame,
    extract_keys: Callable[[Texts], Columns],
    details: tuple[str, ...] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return every occurrence of a duplicate key as `key`, `doc_key`, `details` and `total`.

    `extract_keys` returns the 64-bit keys in a batch of texts, the text index of each key, and a
    32-bit column for each name in `details`. Occurrences are shuffled as packed records.

    Of the occurrences a task has buffered, only the first goes to its key's bucket, with a partial
    count. The rest are known duplicates and are distributed round-robin to avoid hot-key skew.
    `total` is the key's corpus-wide count on those first occurrences, and 0 on the rest.
    """
    n_buckets = BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    fields = [("key", "<i8"), ("doc_key", "<i8"), *((name, "<i4") for name in details)]
    record_dtype = np.dtype([*fields, ("count", "<i4")])

    def extract_and_bucket(batches: Batches) -> Iterator[Columns]:
        buffer: list[np.ndarray] = []
        for batch, texts in text_slices(batches, slice_bytes):
            keys, text_indices, *detail_cols = extract_keys(texts)
            records = np.zeros(len(keys), record_dtype)
            doc_keys = batch["doc_key"].to_numpy()
            for (name, _), column in zip(
                fields, [keys, doc_keys[text_indices], *detail_cols]
            ):
                records[name] = column
            buffer.append(records)
            if sum(map(len, buffer)) >= RECORDS_PER_FLUSH:
                yield _bucket_records(np.concatenate(buffer), n_buckets)
                buffer = []
        if buffer:
            yield _bucket_records(np.concatenate(buffer), n_buckets)

    def select_duplicates(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "bucket"):
            records = from_binary(batch["records"], record_dtype)
            order = np.argsort(records["key"])
            key_starts, sizes = run_lengths(records["key"][order])
            counts = records["count"][order].astype(np.int64)
            totals = np.repeat(np.add.reduceat(counts, key_starts), sizes) * (
                counts > 0
            )
            duplicates = records[order[totals != 1]]
            yield [
                *(np.ascontiguousarray(duplicates[name]) for name, _ in fields),
                totals[totals != 1],
            ]

    # Sort so that bucket assignment is deterministic across task retries.
    sorted_docs = docs.select("doc_key", "text").sortWithinPartitions("doc_key")
    bucketed = map_batches(
        sorted_docs, extract_and_bucket, "bucket int, records binary"
    )
    columns = [
        "key bigint",
        "doc_key bigint",
        *(f"{name} int" for name in details),
        "total bigint",
    ]
    partitioned = bucketed.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(partitioned, select_duplicates, ", ".join(columns))


def _bucket_records(records: np.ndarray, n_buckets: int) -> Columns:
    order = np.argsort(records["key"], kind="stable")
    keys = records["key"][order]
    key_starts, counts = run_lengths(keys)
    records["count"][order[key_starts]] = counts
    buckets = (keys % n_buckets + positions_within(counts)) % n_buckets
    buckets, bucket_order = sort_with_indices(buckets, n_buckets.bit_length())
    starts, sizes = run_lengths(buckets)
    return buckets[starts], to_binary(sizes, records.take(order[bucket_order]))
