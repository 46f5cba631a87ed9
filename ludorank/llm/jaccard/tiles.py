"""Find links between the documents within a tile. This code runs on executors."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from ludorank.functions.arrays import chunk_by_size
from ludorank.llm.common.batches import SLICE_BYTES, Batches, Columns, rebatch_by_key
from ludorank.llm.common.groups import TILE_COLUMNS
from ludorank.llm.common.text import Texts
from ludorank.llm.jaccard.divide_skip import InvertedIndex
from ludorank.llm.jaccard.shingles import ShingleSets

LINK_SCHEMA = "node bigint, root bigint, n_links bigint"
BYTES_PER_SHINGLE = 8


def link_tiles(
    batches: Batches, shingle_words: int, threshold: Fraction
) -> Iterator[Columns]:
    """Yield each linked `node` per tile, with its minimum reachable node and link count in that tile.

    Links are counted and merged into union-find trees as they are found, so no pairs are emitted.
    """
    for batch in rebatch_by_key(batches, "tile"):
        tile_keys = np.column_stack(
            [batch[name].to_numpy() for name in ("shard", *TILE_COLUMNS)]
        )
        bounds = np.flatnonzero(
            np.r_[True, (tile_keys[1:] != tile_keys[:-1]).any(axis=1), True]
        )
        tile_bytes = (
            np.add.reduceat(batch["n_shingles"].to_numpy(), bounds[:-1])
            * BYTES_PER_SHINGLE
        )
        for tile_slice in chunk_by_size(tile_bytes, SLICE_BYTES):
            chunk = batch[bounds[tile_slice.start] : bounds[tile_slice.stop]]
            linker = _Linker(chunk, shingle_words, threshold)
            for start, end in zip(bounds[:-1][tile_slice], bounds[1:][tile_slice]):
                linker.search_tile(np.arange(start, end) - bounds[tile_slice.start])
            yield linker.links()


class _Linker:
    """Tracks link counts and a union-find forest over the rows in a batch of tiles."""

    def __init__(self, batch: pa.RecordBatch, shingle_words: int, threshold: Fraction):
        sets = ShingleSets.of(Texts.from_arrow(batch["text"]), shingle_words)
        self._sets = sets.split()
        self._sizes = sets.sizes
        self._threshold = threshold
        self._nodes, self._copies, self._block, self._low, self._high = (
            batch[name].to_numpy()
            for name in ("node", "copies", "block", *TILE_COLUMNS)
        )
        self._met_in = [
            frozenset([*shards, ("tree", root)])
            for shards, root in zip(
                batch["earlier_shards"].to_pylist(), batch["root"].to_pylist()
            )
        ]
        self._parents = np.arange(len(batch))
        self._n_links = np.zeros(len(batch), np.int64)

    def search_tile(self, rows: np.ndarray) -> None:
        """Index the tile's low block by shingle and query it with each set in the high block."""
        rows = rows[np.argsort(self._sizes[rows], kind="stable")]
        indexed, queries = (
            rows[self._block[rows] == side[rows]] for side in (self._low, self._high)
        )
        if not len(indexed):
            return
        numerator, denominator = self._threshold.as_integer_ratio()
        sizes = self._sizes[indexed]
        query_sizes = self._sizes[queries]
        starts = np.searchsorted(denominator * sizes, numerator * query_sizes)
        if len(indexed) == len(rows):
            ends = np.arange(len(rows))
        else:
            ends = np.searchsorted(
                numerator * sizes, denominator * query_sizes, "right"
            )

        index = None
        for query, query_size, start, end in zip(queries, query_sizes, starts, ends):
            # Skip pairs that share an earlier shard or a known tree, as they are handled there.
            is_new_pair = self._met_in[query].isdisjoint
            candidates = [
                i for i in range(start, end) if is_new_pair(self._met_in[indexed[i]])
            ]
            if candidates:
                index = index or InvertedIndex([self._sets[row] for row in indexed])
                min_overlaps = -(
                    -numerator * (sizes + query_size) // (numerator + denominator)
                )
                set_range = range(candidates[0], candidates[-1] + 1)
                matches, overlaps = index.overlapping(
                    self._sets[query], min_overlaps[candidates[0]], set_range
                )
                self._link(
                    query,
                    indexed[
                        np.intersect1d(
                            matches[overlaps >= min_overlaps[matches]], candidates
                        )
                    ],
                )

    def links(self) -> Columns:
        linked = np.flatnonzero(self._n_links)
        return (
            self._nodes[linked],
            self._nodes[self._roots(linked)],
            self._n_links[linked],
        )

    def _link(self, row: int, neighbours: np.ndarray) -> None:
        self._n_links[row] += self._copies[neighbours].sum()
        self._n_links[neighbours] += self._copies[row]
        members = np.append(neighbours, row)
        roots = self._roots(members)
        self._parents[roots] = self._parents[members] = roots[
            self._nodes[roots].argmin()
        ]

    def _roots(self, rows: np.ndarray) -> np.ndarray:
        while (self._parents[rows] != rows).any():
            rows = self._parents[rows]
        return rows
