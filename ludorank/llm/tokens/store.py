"""Token id storage in Parquet list columns, optimized for selective reads.

A store has two tables. `tokens` holds one row per document, in files (shards) sorted by
`doc_id`. `shards` holds one row per shard with its id range and its offset in the global token
stream. Ids are dictionary or delta encoded, the metadata is delta encoded, and small pages with a
page index let a filter on `doc_id` or on a stream offset skip most of a row group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from ludorank.functions.arrays import to_list_array
from ludorank.llm.common.batches import Batches, Columns, map_batches, text_slices
from ludorank.llm.common.text import lengths_to_bounds
from ludorank.llm.tokens.encoder import SLICE_BYTES, BatchEncoder
from ludorank.operators.parallel import broadcast_with_code
from ludorank.operators.sizing import get_shuffle_partitions
from ludorank.sources.folders import Folder
from ludorank.sources.store import VersionedFolder

_ENCODED_SCHEMA = (
    "doc_id bigint, start_in_shard bigint, n_tokens bigint, token_ids array<int>"
)
_SHARD_SUMMARY_SCHEMA = (
    "shard int, first_doc_id bigint, last_doc_id bigint, n_docs bigint, shard_tokens bigint, "
    "shard_start bigint"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding, sizing and compression settings for token files."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        uses_dictionary = {"dictionary": True, "delta": False}[self.encoding]
        return {
            "compression": self.compression,
            # In version 2 pages, integers without a dictionary are delta encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": uses_dictionary,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


class TokenStore:
    """A tokenized corpus stored in a folder. Each write atomically replaces the corpus."""

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._versions = VersionedFolder(folder)

    @property
    def path(self) -> str:
        """The folder of the current `tokens` and `shards` tables, for external Parquet readers."""
        return self._versions.paths()[0]

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        *,
        by_words: bool = False,
        layout: TokenFileLayout = TokenFileLayout(),
    ) -> TokenStore:
        """Encode each document using a `tokenizers` file, append `eos_id` and write the result.

        A null or empty text is stored as just `eos_id`. Null document ids sort first, and rows
        with the same id are ordered by a hash of their text. Other columns are ignored.
        `by_words` is much faster; see `BatchEncoder` for which tokenizers support it.
        """
        encoder = BatchEncoder(Tokenizer.from_file(tokenizer_path), by_words)
        broadcast_encoder = broadcast_with_code(self._spark, encoder)

        def encode_shard(batches: Batches) -> Iterator[Columns]:
            token_offset = 0
            for batch, texts in text_slices(batches, SLICE_BYTES):
                counts, ids = broadcast_encoder.value.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), eos_id)
                counts = counts + 1
                starts = token_offset + lengths_to_bounds(counts)[:-1]
                yield batch["doc_id"], starts, counts, to_list_array(counts, ids)
                token_offset += len(ids)

        # Sort before encoding: texts are smaller than ids, and range sampling skips the tokenizer.
        sort_keys = ["doc_id", xxhash64("text")]
        sorted_docs = (
            docs.select("doc_id", col("text").cast("string"))
            .repartitionByRange(get_shuffle_partitions(self._spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        tokens = map_batches(sorted_docs, encode_shard, _ENCODED_SCHEMA)
        with self._versions.publish() as version:
            writer = tokens.withColumn("shard", spark_partition_id()).write
            writer.options(**layout.writer_options()).parquet(f"{version.path}/tokens")
            _summarize_shards(self._tokens(version.path)).write.parquet(
                f"{version.path}/shards"
            )
        return self

    def shards(self) -> DataFrame:
        """Return the shard metadata, one row per token file."""
        return self._spark.read.schema(_SHARD_SUMMARY_SCHEMA).parquet(
            f"{self.path}/shards"
        )

    def read(self) -> DataFrame:
        """Return each document's `doc_id`, stream offset `start`, `n_tokens` and `token_ids`.

        Filters on `doc_id` are pushed down to the page index. Token ids are read only if selected.
        """
        return self._with_start(self._tokens(self.path))

    def read_span(self, start: int, end: int) -> DataFrame:
        """Like `read`, but return only the tokens at stream offsets in `[start, end)`."""
        shard_end = col("shard_start") + col("shard_tokens")
        overlapping_shards = self.shards().filter(
            (col("shard_start") < end) & (shard_end > start)
        )
        shard_range = overlapping_shards.agg(
            F.min("shard"), F.max("shard"), F.min("shard_start")
        )
        first_shard, last_shard, base_offset = shard_range.first()
        starts_before_end = col("start_in_shard") < end - (base_offset or 0)
        candidates = self._tokens(self.path).filter(
            col("shard").between(first_shard, last_shard) & starts_before_end
        )
        low = greatest("start", lit(start))
        high = least(col("start") + col("n_tokens"), lit(end))
        ids = F.slice(
            "token_ids", (low - col("start") + 1).cast("int"), (high - low).cast("int")
        )
        return (
            self._with_start(candidates)
            .filter(low < high)
            .select("doc_id", low, high - low, ids)
            .toDF("doc_id", "start", "n_tokens", "token_ids")
        )

    def _tokens(self, path: str) -> DataFrame:
        return self._spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").parquet(
            f"{path}/tokens"
        )

    def _with_start(self, tokens: DataFrame) -> DataFrame:
        # Safe to broadcast: there is at most one shard per shuffle partition at any corpus size.
        joined = tokens.join(broadcast(self.shards()), "shard")
        start = col("shard_start") + col("start_in_shard")
        return joined.select("doc_id", start.alias("start"), "n_tokens", "token_ids")


def _summarize_shards(tokens: DataFrame) -> DataFrame:
    shards = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("shard_tokens"),
    )
    running_total = F.sum("shard_tokens").over(Window.orderBy("shard"))
    return shards.withColumn("shard_start", running_total - col("shard_tokens"))
