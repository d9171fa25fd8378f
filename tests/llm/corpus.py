"""Small test corpora and reference implementations of shared steps. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally and that may collide with input columns.
CONFLICTING_COLUMNS = (
    "id key row size node draw path host wrapper label digest score fingerprint count vector part"
    " _piece _salt _matched"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12345 !!! ...",
    "ÉCOLE Straße İstanbul ΟΔΟΣ ǅ ﬁn",
    "é ́x J̌ a b c\x1cd\x85e​f",
    "日本語のテキスト。한국어 🙂👍🏽 \x00 \U0001e290\U00031350",
    "it's they'RE we've ''ll 'S <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "aaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!! abababababab ...........",
    "x" * 30_000,
]

_FRAGMENTS = st.sampled_from([*"aab !.,'s\n1é́", "<|endoftext|>", "ll", "the"])
TEXTS = st.lists(st.one_of(_FRAGMENTS, _FRAGMENTS, st.text(max_size=3))).map("".join)


def prose(
    seed: int, num_words: int, alphabet: str = "etaoinshrdlu", words_per_line: int = 12
) -> str:
    """Generate random text from a vocabulary determined only by the alphabet."""
    vocab_rng = random.Random(alphabet)
    vocab = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 8)))
        for _ in range(600)
    ]
    words = random.Random(seed).choices(vocab, k=num_words)
    return "\n".join(
        " ".join(words[i : i + words_per_line]) + "."
        for i in range(0, num_words, words_per_line)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering unusual and very long text, nulls in every column, and duplicate rows and IDs."""
    rows = [(9_000 + i, text, "en", "web") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        (9_100, prose(9_100, 80_000), "en", "web"),
        (9_101, prose(9_101, 40), None, None),
        (None, prose(9_102, 40), "en", "web"),
        (None, None, None, None),
        *[(9_103, prose(9_103, 40), "en", "web")] * 3,
        (9_103, prose(9_104, 40), "en", "web"),
        (-5, prose(9_105, 40), "en", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns({name: F.lit("other") for name in missing_columns})


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
