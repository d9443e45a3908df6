"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import struct

from hypothesis import strategies as st

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's they'll we'Re ''s 's' !'ve x'l l 'd'd'd'",
    "a  b   c \n d\n\ne\t\tf   g  h\u0085 i\x1c j  ",
    "Éte İstanbul ΟΔΟΣ straße é ǅ ½ ² ٣٤ 12345 3.14",
    "日本語のテキスト、そして　한국어 🙂👩‍👩‍👧 \U00010d4aᲉx",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|ENDOFTEXT|><|endoftext",
    "nul\x00byte ﻿mark �",
    "z" * 5000,
    "-" * 300 + " " * 300 + "ab" * 30,
]

mixed_texts = st.lists(
    st.one_of(
        st.sampled_from(
            [*"' \n\ta1.,!sÉ", "'s", "'re", "'ll", "l", "  ", "\xa0", "<|endoftext|>"]
        ),
        st.text(st.characters(codec="utf-8"), max_size=3),
    ),
    max_size=25,
).map("".join)

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa".split()
_FUNCTION_WORDS = "the of and to in a is that it was".split()


def prose(seed, n_words=120):
    """Generate synthetic sentences, deterministic for a given ``seed``."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else pseudoword
        if not words or words[-1].rstrip().endswith("."):
            word = word.capitalize()
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0])
    return "".join(words).rstrip()


def documents(spark, texts, ids=None):
    """Create a documents DataFrame from ``texts``, numbered from 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, "en", f"src{index % 3}", None if text is None else len(text))
        for index, (doc_id, text) in enumerate(zip(ids, texts))
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in names])


def unpack(packed):
    """Decode packed little-endian uint32 IDs into a list."""
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))
