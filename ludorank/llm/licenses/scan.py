"""License template matching using a positional inverted index of each template's rarest words.

1. Compute the document frequency of every template word in a single pass.
2. Index each template by its highest-IDF words and their positions. If m mismatches are allowed,
   m + 2 words are indexed, so every match contains at least two of them and none is missed.
3. Each indexed word in a document votes for the start offsets it implies for its templates. A
   (template, start offset) pair with at least two votes becomes a candidate.
4. Verify each candidate against the full template. Key phrases must match exactly.

Matching uses only per-row column expressions, so no text is shuffled. The data collected to the
driver is bounded by the template vocabulary.
"""

from __future__ import annotations

import json
import string
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    floor,
    from_json,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from ludorank.llm.licenses.templates import TEMPLATES, WORD, Template

MIN_SCORE = 0.8

_TEMPLATE_TABLE_TYPE = """array<struct<
    label: string, may_differ: int, words: array<struct<word: string, key: boolean>>
>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id`, `n_words` and all license `matches` for each row, sorted by start offset.

    Each match holds the `template` index, its `label`, the zero-based `start` word offset and a
    `score`, the fraction of template words found at their expected positions. `start` is negative
    if the text begins partway through the notice. Matching ignores ASCII case and punctuation.

    Null text is treated as empty. IDs may be null or duplicated; other columns are ignored.
    """
    if (
        not templates
        or not all(template.words for template in templates)
        or min_score <= 0
    ):
        raise ValueError("A scan needs templates with words, and a score above 0")
    text = coalesce(col("text").cast("string"), lit(""))
    lowercase_text = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    tokenized_df = docs.select(
        "doc_id", regexp_extract_all(lowercase_text, lit(WORD), 0).alias("words")
    )

    template_table = [
        _serialize_template(template, Fraction(min_score).limit_denominator())
        for template in templates
    ]
    index = _build_rare_word_index(
        template_table, _document_counts(tokenized_df, templates)
    )
    votes_df = tokenized_df.withColumn(
        "votes", _compute_votes(col("words"), index, len(template_table))
    )
    candidates = array_distinct(
        F.filter("votes", lambda vote, i: get("votes", i + 1) == vote)
    )
    matches = transform(
        candidates,
        lambda candidate: _verify_candidate(col("words"), candidate, template_table),
    )
    return votes_df.select(
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        array_compact(matches).alias("matches"),
    )


def _serialize_template(template: Template, min_score: Fraction) -> dict:
    words = [{"word": word, "key": is_key} for word, is_key in template.words]
    max_mismatches = min(
        int((1 - min_score) * len(words)), sum(not word["key"] for word in words)
    )
    return {"label": template.label, "may_differ": max_mismatches, "words": words}


def _document_counts(
    tokenized_df: DataFrame, templates: Sequence[Template]
) -> dict[str, int]:
    vocabulary = sorted({word for template in templates for word, _ in template.words})
    matched_words = array_intersect(
        "words", _typed_literal(vocabulary, "array<string>")
    )
    return dict(
        tokenized_df.select(explode(matched_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )


def _build_rare_word_index(
    template_table: list[dict], doc_counts: dict[str, int]
) -> dict[str, list[int]]:
    """Map each indexed word to its postings, stored as offsets that convert a position to a vote.

    A vote is encoded as a single integer: start offset * number of templates + template index.
    """
    index = defaultdict(list)
    for template_idx, template in enumerate(template_table):
        words = [entry["word"] for entry in template["words"]]
        rarest_first = sorted(
            range(len(words)), key=lambda pos: doc_counts.get(words[pos], 0)
        )
        n_indexed = template["may_differ"] + 2
        # If a single word is enough to match, index every word twice so it casts both votes.
        for pos in (
            rarest_first[:n_indexed] if n_indexed <= len(words) else 2 * rarest_first
        ):
            index[words[pos]].append(template_idx - pos * len(template_table))
    return index


def _compute_votes(
    words: Column, index: dict[str, list[int]], n_templates: int
) -> Column:
    postings = _typed_literal(index, "map<string, array<bigint>>")
    hit_positions = F.filter(
        sequence(lit(0), size(words)), lambda pos: get(words, pos).isin(*index)
    )

    def get_votes(pos: Column) -> Column:
        base = pos.cast("bigint") * n_templates
        return transform(postings[words[pos]], lambda offset: base + offset)

    return sort_array(flatten(transform(hit_positions, get_votes)))


def _verify_candidate(
    words: Column, candidate: Column, template_table: list[dict]
) -> Column:
    """Check a candidate against its full template and return the match, or null if it fails."""
    template_idx = pmod(candidate, lit(len(template_table))).cast("int")
    start = floor(candidate / len(template_table))
    template = _typed_literal(template_table, _TEMPLATE_TABLE_TYPE)[template_idx]
    mismatches = F.filter(
        template.words,
        lambda entry, pos: ~get(words, (start + pos).cast("int")).eqNullSafe(
            entry.word
        ),
    )
    is_match = (size(mismatches) <= template.may_differ) & ~exists(
        mismatches, lambda entry: entry.key
    )
    match = struct(
        template_idx.alias("template"),
        template.label.alias("label"),
        start.alias("start"),
        (1 - size(mismatches) / size(template.words)).alias("score"),
    )
    return when(is_match, match)


def _typed_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)
