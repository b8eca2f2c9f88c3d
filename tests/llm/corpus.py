"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "a",
    "a b",
    "  two  spaces   and more ",
    " " * 37 + "indented" + " " * 16,
    "tabs\tand\r\nbreaks \n \n x\x0b\x0c y\x00z",
    "It's we'll they've 'd don't ' s",
    "▁literal ▁▁ mark▁ ▁",
    "<s> </s> <unk> <0x41> x  <|endoftext|> y<|endoftext|>\n z",
    "café  Straße à  la\u00a0 mode\u0085 x\u2003  y \u3000",
    "日本語のテキストには空白がありません。" * 40,
    "😀👩\u200d👩\u200d👧 \U0010ffff \ufffd ꙮ",
    "12345 3.14159 ==== ---- ....",
    "a" * 511,
    "ab" * 700,
    " " * 1_500,
]


def make_documents_df(*rows: tuple) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return make_df(DOCUMENT_SCHEMA, *rows)


def make_numbered_documents(texts) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(*enumerate(texts))


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "th er in an on st ou ea ble tion ly re",
) -> str:
    """Generate ``num_words`` random words from the given syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with words randomly replaced, inserted or deleted."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(3)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def find_connected_components(ids, edges) -> list:
    """Return the smallest ID in each node's connected component. ``edges`` holds pairs of indices into ``ids``."""
    components = [{index} for index in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for member in components[dst]:
                components[member] = components[src]
    return [min(ids[member] for member in component) for component in components]
