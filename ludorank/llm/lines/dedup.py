"""Exact and fuzzy line deduplication across a corpus, keeping the first occurrence.

An aggregation first reduces exact duplicates to their earliest position. The distinct lines are
then self-joined following Li, Deng, Wang and Feng, "Pass-Join" (2011): k edits cannot affect all
k + 1 segments of a line, so a similar line contains one of them at nearly the same offset. Only
hashes of those substrings are shuffled. Text is fetched for the few lines that share a hash, and
these are compared in bounded-size tiles. Fetching and rewriting reuse one shuffle of the corpus.

Lines generated from the same template share its segments, which creates hot keys. These keys are
first split on the content that varies between lines. Splitting loses no matches and is more
effective when more characters vary.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    bit_count,
    bit_get,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    floor,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from ludorank.llm.common.corpus import KeyedCorpus
from ludorank.llm.common.groups import (
    TILE_COLUMNS,
    replicate_to_tiles,
    with_group_aggregates,
)
from ludorank.llm.lines.edit_distance import parity_sketch, within_edit_distance

MAX_EDITS = 2
MIN_CHARS = 24

# Segment sizes are multiples of this, so most lines probe the index with only one size.
SEGMENT_STEP = 4
BLOCK_LINES = 256
# Above this many lines per key, sketches cost less than the comparisons they avoid.
SKETCH_ABOVE_LINES = 16
# Above this many lines per key, tiling replicates a line more often than splitting the key does.
SPLIT_ABOVE_LINES = 4096

_POSITION_COLUMNS = ["doc_key", "line_no"]


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_copies`, `n_near_copies` and deduplicated `text` per row.

    Lines are split on line feeds and ordered by `doc_id`, then by position. A line is an exact
    duplicate if it equals an earlier line. Otherwise, it is a near duplicate if an earlier line,
    removed or not, is within `max_edits` character edits and both have at least `min_chars`
    characters. Both kinds are removed. Equality is determined by a 128-bit hash.

    Blank lines are neither counted nor removed, and null text stays null. Among duplicate rows,
    only one keeps its lines. Null IDs sort last; other columns are ignored.
    """
    corpus = KeyedCorpus(docs.select("doc_id", "text"))
    deduped_df = _dedup_corpus(corpus, max_edits, min_chars)
    return deduped_df.select("doc_id", "n_lines", "n_copies", "n_near_copies", "text")


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate like `dedup_lines`, keeping all columns and dropping rows that lose all lines."""
    corpus = KeyedCorpus(docs)
    deduped_df = _dedup_corpus(corpus, max_edits, min_chars)
    n_removed = col("n_copies") + col("n_near_copies")
    return corpus.original_columns(
        deduped_df.filter((n_removed == 0) | (n_removed < col("n_lines")))
    )


def _dedup_corpus(corpus: KeyedCorpus, max_edits: int, min_chars: int) -> DataFrame:
    if min_chars < SEGMENT_STEP * (max_edits + 1):
        raise ValueError(
            f"min_chars must be at least {SEGMENT_STEP} for each of the segments"
        )
    # Spark reuses a shuffle only if both joins read exactly the same columns from it.
    texts_df = corpus.rows.select("doc_key", "text")
    first_occurrences_df = _find_first_occurrences(texts_df, max_edits, min_chars)
    near_duplicates_df = _find_near_duplicates(
        _find_candidates(first_occurrences_df, texts_df, max_edits), max_edits
    )
    line_numbers_df = (
        first_occurrences_df.select(*_POSITION_COLUMNS, lit(False).alias("is_near"))
        .union(near_duplicates_df.withColumn("is_near", lit(True)))
        .repartition("doc_key")
        .groupBy("doc_key")
        .agg(
            collect_list(when(~col("is_near"), col("line_no"))).alias("firsts"),
            collect_set(when(col("is_near"), col("line_no"))).alias("near"),
        )
    )
    return corpus.with_rest(
        _rebuild_text(texts_df.join(line_numbers_df, "doc_key", "left"))
    )


def _find_first_occurrences(
    texts_df: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the earliest position and the index `keys` of each distinct line."""
    line, length = col("line"), col("length")
    lines_df = (
        texts_df.select("doc_key", posexplode(_split_lines()).alias("line_no", "line"))
        .filter(~_is_blank(line))
        .withColumn("length", F.length(line))
        .withColumn(
            "keys", when(length >= min_chars, _index_keys(line, length, max_edits))
        )
        .withColumns({"hash": xxhash64(line), "second_hash": xxhash64(length, line)})
    )
    first_occurrence = F.min(struct(*_POSITION_COLUMNS, "keys")).alias("first")
    return (
        lines_df.groupBy("hash", "second_hash").agg(first_occurrence).select("first.*")
    )


def _index_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Return the hashes of a line's segments, followed by the hashes of its probe substrings.

    All segments have the same size, derived from the line length. The last segment is the line's
    suffix, and the others are contiguous from its start. If any segment but the last is unedited,
    then some unedited segment i has only i edits before it, and so shifts by at most i. A line
    also probes with the segment size of the shortest line that could match it.
    """

    def get_segment_size(n_chars: Column) -> Column:
        return (
            floor(n_chars / (SEGMENT_STEP * (max_edits + 1))).cast("int") * SEGMENT_STEP
        )

    def build_keys(size: Column) -> Column:
        starts = [
            *((i, i * size) for i in range(max_edits)),
            (max_edits, length - size),
        ]
        starts += [
            (i, i * size + shift)
            for i in range(max_edits)
            for shift in range(-i, i + 1)
            if shift
        ]
        return array(
            *(
                xxhash64(size, lit(i), substring(line, start + 1, size))
                for i, start in starts
            )
        )

    segment_size = get_segment_size(length)
    min_size = get_segment_size(length - max_edits)
    return concat(
        build_keys(segment_size),
        when(min_size < segment_size, build_keys(min_size)).otherwise(array()),
    )


def _find_candidates(
    first_occurrences_df: DataFrame, texts_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return one row, including the `line` text, per line and key that may yield a match."""
    keys_df = first_occurrences_df.select(
        *_POSITION_COLUMNS, posexplode_outer("keys").alias("at", "key")
    ).dropna()
    shared_df = _filter_shared_keys(
        keys_df.select(
            *_POSITION_COLUMNS, "key", (col("at") <= max_edits).alias("is_segment")
        )
    )
    is_hot_key = col("n_lines") > SPLIT_ABOVE_LINES
    regular_df, hot_keys_df = (
        _with_line_text(shared_df.filter(condition), texts_df)
        for condition in (~is_hot_key, is_hot_key)
    )
    return regular_df.unionByName(
        _filter_shared_keys(split_hot_keys(hot_keys_df.drop("n_lines"), max_edits))
    )


def split_hot_keys(lines_df: DataFrame, max_edits: int) -> DataFrame:
    """Replicate each `line` across subkeys so similar lines with the same `key` share a subkey.

    Characters are bucketed into 2k + 2 classes. An edit affects at most two classes, so k edits
    leave at least two unchanged, and both lines are identical when filtered to those two classes.
    """
    n_classes = 2 * max_edits + 2
    pair_masks = [
        1 << first | 1 << second for first, second in combinations(range(n_classes), 2)
    ]

    def is_in_class_pair(character: Column) -> Column:
        return bit_get("classes", F.ascii(character) % n_classes) == 1

    subkey = xxhash64("key", "classes", F.filter(split("line", ""), is_in_class_pair))
    replicated_df = lines_df.withColumn("classes", explode(lit(pair_masks)))
    return replicated_df.withColumn("key", subkey).drop("classes")


def _filter_shared_keys(keys_df: DataFrame) -> DataFrame:
    """Keep rows whose `key` repeats and is a segment of some line; add its count as `n_lines`."""
    shared_df = with_group_aggregates(
        keys_df,
        "key",
        _POSITION_COLUMNS,
        having=(col("n_lines") > 1) & col("is_indexed"),
        n_lines=count("*"),
        is_indexed=bool_or("is_segment"),
    )
    return shared_df.drop("is_indexed")


def _with_line_text(shared_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    line_refs_df = shared_df.groupBy("doc_key").agg(
        collect_list(struct("line_no", "key", "is_segment", "n_lines")).alias("wanted")
    )
    refs_with_text = transform(
        "wanted", lambda ref: ref.withField("line", get("lines", ref.line_no))
    )
    joined_df = texts_df.join(line_refs_df, "doc_key").withColumn(
        "lines", _split_lines()
    )
    return joined_df.select("doc_key", inline(refs_with_text))


def _find_near_duplicates(candidates_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines similar to an earlier line. Positions may be duplicated."""
    line = col("line")
    sketch = when(col("n_lines") > SKETCH_ABOVE_LINES, parity_sketch(line)).otherwise(0)
    sketched_df = candidates_df.withColumns(
        {"sketch": sketch, "length": F.length(line)}
    )
    position = struct(*_POSITION_COLUMNS).alias("place")
    member = struct(position, "block", "is_segment", "length", "sketch", line)
    tiles_df = (
        replicate_to_tiles(
            sketched_df, _POSITION_COLUMNS, ceil(col("n_lines") / BLOCK_LINES)
        )
        .groupBy("key", *TILE_COLUMNS)
        .agg(collect_list(member).alias("members"))
    )
    is_diagonal_tile = col(TILE_COLUMNS[0]) == col(TILE_COLUMNS[1])

    def is_near_duplicate(later: Column, earlier: Column) -> Column:
        return (
            (bit_count(later.sketch.bitwiseXOR(earlier.sketch)) <= 2 * max_edits)
            & (F.abs(later.length - earlier.length) <= max_edits)
            & (earlier.place < later.place)
            & (earlier.is_segment | later.is_segment)
            & (is_diagonal_tile | (earlier.block != later.block))
            & within_edit_distance(later.line, earlier.line, max_edits)
        )

    near_duplicates = F.filter(
        "members",
        lambda later: exists(
            "members", lambda earlier: is_near_duplicate(later, earlier)
        ),
    )
    return tiles_df.select(
        inline(transform(near_duplicates, lambda duplicate: duplicate.place))
    )


def _rebuild_text(annotated_df: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines listed in `firsts` but not in `near`."""
    empty_array = array().cast("array<int>")
    first_indices = coalesce("firsts", empty_array)
    near_dup_indices = coalesce("near", empty_array)
    blank_indices = array_compact(
        transform("lines", lambda line, i: when(_is_blank(line), i))
    )
    retained_indices = sort_array(
        concat(array_except(first_indices, near_dup_indices), "blank")
    )
    n_lines = coalesce(array_size("lines") - array_size("blank"), lit(0))
    split_df = annotated_df.withColumn("lines", _split_lines()).withColumn(
        "blank", blank_indices
    )
    return split_df.withColumns(
        {
            "n_lines": n_lines.cast("bigint"),
            "n_copies": (n_lines - F.size(first_indices)).cast("bigint"),
            "n_near_copies": F.size(near_dup_indices).cast("bigint"),
            "text": array_join(
                transform(retained_indices, lambda i: get("lines", i)), "\n"
            ),
        }
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")
