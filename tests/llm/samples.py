"""Synthetic text and edge-case rows for the corpus operator tests."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import get_physical_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc row size text_hash kept node fingerprint spans ids lines shard count a.b _key".split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu va zé ño ßa".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_word(text: str, position: int, word: str) -> str:
    """Return ``text`` with the word at ``position`` replaced."""
    tokens = text.split(" ")
    tokens[position] = word
    return " ".join(tokens)


def words_of(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return rows with nulls, empty, blank, Unicode and long text, and duplicate rows and IDs."""
    return [
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \t\r\n\x0b\x0c ", "en", None),
        (None, generate_text(30, 9004), "en", "web"),
        (9005, generate_text(30, 9005), "en", "web"),
        (9005, generate_text(30, 9005), "en", "web"),
        (9005, generate_text(30, 9006), "en", "web"),
        (9007, "Ünï cödé 漢字 😀 İ\x00x\x1cy\x85z ▁ <s>", "zh", "wéb"),
        (-9008, generate_text(long_text_words, 9008), "en", "books"),
        (None, None, None, None),
    ]


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return docs.select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python workers on the executors."""
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
