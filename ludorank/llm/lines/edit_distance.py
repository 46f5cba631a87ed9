"""Column expressions for checking whether two strings are within a small edit distance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    encode,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    split,
    substring,
    when,
    zip_with,
)

# The entire automaton state must fit in 64 bits.
MAX_EDITS = 4
_CHARACTER_BYTES = 4
_CHUNK_CHARACTERS = 16


def parity_sketch(text: Column) -> Column:
    """Return a 64-bit sketch of character count parities. One edit flips at most two bits."""

    def flip_bit(sketch: Column, character: Column) -> Column:
        bit = call_function(
            "shiftleft", _bigint_literal(1), pmod(F.hash(character), lit(64))
        )
        return sketch.bitwiseXOR(bit)

    return aggregate(split(text, ""), _bigint_literal(0), flip_bit)


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance between two strings is at most `max_edits`.

    Uses the bit-parallel automaton of Wu and Manber (1992), restricted to the band of diagonals
    reachable within `max_edits`. A single integer packs one row of the band per edit count: bit d
    of row e means that e edits turn the first i characters of `left` into the first i + d of
    `right`. Chunks in the common prefix are skipped, as are all chunks once the state is zero.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"Between 0 and {MAX_EDITS} edits are supported")
    # Bind the strings as lambda arguments to encode them once; UTF-32 gives O(1) character access.
    encoded = (array(encode(text, "UTF-32")) for text in (left, right))
    return zip_with(
        *encoded, lambda left, right: _run_automaton(left, right, max_edits)
    )[0]


def _run_automaton(left: Column, right: Column, max_edits: int) -> Column:
    # Each row has a padding bit so that shifts cannot overflow into another row's band.
    width = 2 * max_edits + 2
    rows = range(max_edits + 1)
    diagonal_masks = {
        shift: _bigint_literal(
            sum(1 << edits * width + max_edits + shift for edits in rows)
        )
        for shift in range(-max_edits, max_edits + 1)
    }
    initial_state = _bigint_literal(1 << max_edits)
    band_mask = _bitwise_or_all(list(diagonal_masks.values()))
    length = _char_length(left)

    def apply_insertions(state: Column) -> Column:
        return _bitwise_or_all(
            [shiftleft(state, edits * (width + 1)) for edits in rows]
        )

    def consume_char(state: Column, pos: Column) -> Column:
        character = _char_substring(left, pos, 1)
        reachable = apply_insertions(state)
        match_masks = [
            when(_char_substring(right, pos + shift, 1) == character, mask).otherwise(
                _bigint_literal(0)
            )
            for shift, mask in diagonal_masks.items()
        ]
        matched = reachable.bitwiseAND(_bitwise_or_all(match_masks))
        substituted = shiftleft(reachable, width)
        deleted = shiftleft(reachable, width - 1)
        return _bitwise_or_all([matched, substituted, deleted]).bitwiseAND(band_mask)

    def consume_chunk(state: Column, start: Column) -> Column:
        left_chunk, right_chunk = (
            _char_substring(text, start, _CHUNK_CHARACTERS) for text in (left, right)
        )
        can_skip = (
            (state == 0)
            | (start == length)
            | ((state == initial_state) & (left_chunk == right_chunk))
        )
        positions = sequence(start, least(start + _CHUNK_CHARACTERS, length) - 1)
        return when(can_skip, state).otherwise(
            aggregate(positions, state, consume_char)
        )

    def is_accepting(state: Column) -> Column:
        length_diff = _char_length(right) - length
        accept_mask = coalesce(
            *(
                when(length_diff == shift, mask)
                for shift, mask in diagonal_masks.items()
            )
        )
        return (
            apply_insertions(state).bitwiseAND(
                coalesce(accept_mask, _bigint_literal(0))
            )
            != 0
        )

    chunk_starts = sequence(lit(0), length, lit(_CHUNK_CHARACTERS))
    return aggregate(chunk_starts, initial_state, consume_chunk, is_accepting)


def _char_length(text: Column) -> Column:
    return (F.length(text) / _CHARACTER_BYTES).cast("int")


def _char_substring(text: Column, start: Column, n_chars: int) -> Column:
    return substring(text, start * _CHARACTER_BYTES + 1, n_chars * _CHARACTER_BYTES)


def _bitwise_or_all(masks: list[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def _bigint_literal(value: int) -> Column:
    return lit(value).cast("bigint")
