"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import groupby


def split_alphanumeric_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def flags_to_spans(flags):
    spans, end = [], 0
    for flag, run in groupby(flags):
        start, end = end, end + len(list(run))
        spans += [{"start": start, "end": end}] * flag
    return spans


def flag_repeated_windows(sequences, window):
    """Flag each element covered by an n-gram of length `window` that occurs more than once."""

    def get_ngrams(sequence):
        return [sequence[i : i + window] for i in range(len(sequence) - window + 1)]

    counts = Counter(ngram for sequence in sequences for ngram in get_ngrams(sequence))
    flags = [[False] * len(sequence) for sequence in sequences]
    for sequence, mask in zip(sequences, flags):
        for i, ngram in enumerate(get_ngrams(sequence)):
            if counts[ngram] > 1:
                mask[i : i + window] = [True] * window
    return flags


def build_shingle_set(text, shingle_size):
    words = tuple((text or "").encode().lower().split())
    return {
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def find_jaccard_components(rows, shingle_size, threshold_pct):
    rows = sort_by_id(rows)
    shingle_sets = [build_shingle_set(text, shingle_size) for _, text in rows]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and i != j and 100 * len(a & b) >= threshold_pct * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    labels = list(range(len(rows)))
    for _ in rows:
        labels = [min(labels[j] for j in [i, *adjacency[i]]) for i in range(len(rows))]
    return [
        {"doc_id": row[0], "n_shingles": len(shingles), "component_id": rows[label][0]}
        | {"n_links": len(neighbors), "text": row[1], "is_first": label == i}
        for i, (row, shingles, label, neighbors) in enumerate(
            zip(rows, shingle_sets, labels, adjacency)
        )
    ]


def bm25_top_k(rows, queries, k, k1=1.2, b=0.75):
    rows = sort_by_id(rows)
    term_freqs = [Counter(split_alphanumeric_words(text)) for _, text in rows]
    doc_lengths = [tf.total() for tf in term_freqs]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)

    def score(terms, doc_index):
        norm = k1 * (1 - b + b * doc_lengths[doc_index] * len(rows) / sum(doc_lengths))
        return sum(
            math.log(1 + (len(rows) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * (
                term_freqs[doc_index][term]
                * (k1 + 1)
                / (term_freqs[doc_index][term] + norm)
            )
            for term in terms
        )

    results = []
    for query_id, text in queries:
        query_terms = set(split_alphanumeric_words(text))
        matched_terms = {i: query_terms & tf.keys() for i, tf in enumerate(term_freqs)}
        ranked = sorted(
            (-round(score(terms, i), 6), i)
            for i, terms in matched_terms.items()
            if terms
        )
        results += [
            {
                "query_id": query_id,
                "rank": rank,
                "doc_id": rows[i][0],
                "score": -negated_score,
            }
            for rank, (negated_score, i) in enumerate(ranked[:k], 1)
        ]
    return results


def measure_contamination(text, items, window):
    words = split_alphanumeric_words(text)
    longest_match = 0
    item_ids = set()
    match_mask = [False] * len(words)
    for item_id, item_text in items:
        item_words = split_alphanumeric_words(item_text)
        offsets = {
            word: [i for i, item_word in enumerate(item_words) if item_word == word]
            for word in item_words
        }
        for start, word in enumerate(words):
            for offset in offsets.get(word, ()):
                pairs = zip(
                    [*words[start : start + len(item_words)], 0],
                    [*item_words[offset:], 1],
                )
                length = next(
                    i
                    for i, (doc_word, item_word) in enumerate(pairs)
                    if doc_word != item_word
                )
                if length >= min(window, len(item_words)):
                    match_mask[start : start + length] = [True] * length
                    item_ids.add(item_id)
                    longest_match = max(longest_match, length)
    return {
        "n_words": len(words),
        "n_hit": sum(match_mask),
        "spans": flags_to_spans(match_mask),
        "item_ids": sorted(map(str, item_ids - {None})),
        "longest": longest_match or None,
    }


def find_license_matches(text, templates, threshold_pct):
    words = dict(enumerate(split_alphanumeric_words(text)))
    matches = []
    for template_index, template in enumerate(templates):
        template_words = template.words
        vocabulary = {word for word, _ in template_words}
        hit_positions = [i for i, word in words.items() if word in vocabulary]
        for start in {
            i - offset for i in hit_positions for offset in range(len(template_words))
        }:
            mismatches = [
                is_required
                for i, (word, is_required) in enumerate(template_words, start)
                if words.get(i) != word
            ]
            if not any(mismatches) and 100 * (
                len(template_words) - len(mismatches)
            ) >= threshold_pct * len(template_words):
                match = {
                    "template": template_index,
                    "label": template.label,
                    "start": start,
                }
                matches.append(
                    match | {"score": 1 - len(mismatches) / len(template_words)}
                )
    return sorted(matches, key=lambda match: (match["start"], match["template"]))


def is_within_edit_distance(a, b, max_edits):
    prefix_length = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    if not a or not b or not max_edits:
        return max(len(a), len(b)) <= max_edits
    return any(
        is_within_edit_distance(a[i:], b[j:], max_edits - 1)
        for i, j in [(1, 1), (0, 1), (1, 0)]
    )


def deduplicate_lines(rows, max_edits, min_chars):
    seen, results = set(), []

    def classify_line(line):
        if not line.encode().strip():
            return "blank"
        if line in seen:
            return "copy"
        candidates = (
            other for other in seen if abs(len(other) - len(line)) <= max_edits
        )
        is_near_duplicate = any(
            min(len(line), len(other)) >= min_chars
            and is_within_edit_distance(line, other, max_edits)
            for other in candidates
        )
        seen.add(line)
        return "near" if is_near_duplicate else "new"

    for doc_id, text in sort_by_id(rows):
        lines = [(line, classify_line(line)) for line in (text or "").split("\n")]
        counts = Counter(category for _, category in lines)
        deduped_text = "\n".join(
            line for line, category in lines if category in ("blank", "new")
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_lines": len(lines) - counts["blank"],
                "text": text and deduped_text,
            }
            | {
                "n_copies": counts["copy"],
                "n_near_copies": counts["near"],
                "n_new": counts["new"],
            }
        )
    return results
