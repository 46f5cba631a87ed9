"""Small test corpora. All texts, including the junk text, are synthetic."""

import random

from ludorank.sources.tables import create_small_dataframe

SYLLABLES = "ka lo mi ne su ta ri po ve du zé ßa 中 Or An".split()
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "doc doc_key rest row score words lines spans firsts n_lines root key".split()
)


def generate_text(seed, n_words, words_per_line=12):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (words[i : i + words_per_line] for i in range(0, n_words, words_per_line))
    return "\n".join(" ".join(line) + "." for line in lines)


def apply_word_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def generate_varied_texts():
    """Generate edge cases, duplicates, chained and clustered near-duplicates, and texts sharing a passage."""
    base = generate_text("base", 150)
    passage = generate_text("passage", 60)
    chain = [generate_text("chain", 200)]
    for step in range(6):
        chain.append(apply_word_edits(chain[-1], step, 2))
    return [
        *[None, "", " \t\r\n\x0b\x0c", "One", "oNE"],
        *["two words", "Two  words\n", "É", "é", "\0\0"],
        *["a" * 200, "b" * 201, "cd" * 700, "la " * 35, "li " * 36, "😀 x y " * 90],
        *[base] * 4,
        base.replace(" ", " \t "),
        *(apply_word_edits(base, seed, 1 + seed % 4) for seed in range(24)),
        *chain,
        *(
            f"{generate_text(seed, 5 * seed)} {passage} {generate_text(-seed - 99, 30)}"
            for seed in range(14)
        ),
        f"{generate_text('twice', 50)} | {generate_text('twice', 50)}",
        *(generate_text(f"clean{seed}", 20 + 30 * seed) for seed in range(6)),
        generate_text("long", 20_000, words_per_line=5_000) + " " + passage,
    ]


def make_clean_rows():
    """Pair the texts from `generate_varied_texts` with unique, unordered 64-bit ids."""
    texts = generate_varied_texts()
    ids = random.Random(0).sample(range(-20, 400), len(texts))
    return [(doc_id << 33, text) for doc_id, text in zip(ids, texts)]


def make_dirty_rows():
    """Return the rows from `make_clean_rows` plus null ids, a duplicate id and duplicate rows."""
    return [
        *make_clean_rows(),
        *[(7, generate_text("repeated row", 80))] * 3,
        *[(9, generate_text("first nine", 40)), (9, generate_text("second nine", 40))],
        *[
            (None, generate_text("base", 150)),
            (None, generate_text("no id", 50)),
            (None, None),
        ],
    ]


def make_corpus(spark, rows):
    """Build a multi-partition DataFrame with extra columns that test for name collisions."""
    extra_fields = [f"{name} string" for name in CONFLICTING_COLUMNS] + ["`a.b` string"]
    wide_rows = [
        (*row, *(None if i % 2 else "x" for i in range(len(extra_fields))))
        for row in rows
    ]
    return create_small_dataframe(
        spark, wide_rows, ", ".join(["doc_id bigint, text string", *extra_fields])
    ).coalesce(2)
