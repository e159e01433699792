"""Synthetic texts and simple reference implementations for testing the operators."""

import random
import re
import string
from collections import defaultdict

from pyspark.sql import functions as F

from recordfold.llm.tables import SCHEMAS

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "kept",
    "key",
    "row",
    "group",
    "size",
    "count",
    "node",
    "host",
    "text_hash",
    "pos",
    "a.b",
)


def words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def prose(seed, n_words=80, vocabulary=3000):
    """Generate synthetic text in which a few words are frequent and most are rare."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def replace_words(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    tokens = text.split()
    for index in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One  two\tTHREE",
    "one two three",
    "É é İ ß no break \x1c \x85 \x00 😀😀",
    " padded \n\n padded \n padded \r\n#*$%&|<>\n",
    "again " * 40,
    prose("long", 250_000),
]


def make_documents(spark, texts, sources=None):
    """Create a documents DataFrame with sequential ids starting at 0."""
    sources = sources or ["s"] * len(texts)
    rows = [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ]
    return spark.createDataFrame(rows, SCHEMAS["documents"])


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.toArrow().to_pylist()}


def connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids
