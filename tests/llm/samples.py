"""Synthetic texts and edge-case rows for the corpus tests. None of it is real prose."""

import hashlib
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu sa si su ra".split(),
    "bb": "der ber gel fen sch wol zeg orb lew dre öch pfe".split(),
    "cc": "да ре ми фо сол ля си ну вы ж".split(),
}

# Column names that collide with the operators' internal columns, plus some that require quoting.
CLASHING_COLUMNS = [
    "key",
    "row",
    "lines",
    "size",
    "rank",
    "verdict",
    "host",
    "tokens",
    "_hash",
    "_lookup_key",
    "a.b",
    "c d",
]


def generate_words(seed: object, num_words: int, language: str = "aa") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    return " ".join(generate_words(seed, num_words, language))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index, word in zip(
        random.Random(str(seed)).sample(range(len(words)), num_edits),
        generate_words(seed, num_edits, "bb"),
    ):
        words[index] = word
    return " ".join(words)


EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r "),
    (9004, "12345 !!!"),
    (9005, "É é 😀   İß"),
    (9006, generate_text("long", 60_000)),
    (9007, generate_text("twice", 40)),
    (9007, generate_text("twice", 40)),
    (9008, generate_text("one id", 40)),
    (9008, generate_text("another text", 40)),
    (None, generate_text("no id", 40)),
    (None, None),
]


def make_documents_df(
    spark: SparkSession, texts, lang: str | None = "aa", source: str | None = "web"
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs."""
    rows = [
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text in texts
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def has_clashing_columns(row) -> bool:
    return all(row[name] == name for name in CLASHING_COLUMNS)


def label_connected_components(num_nodes: int, edges) -> list[int]:
    """Label each node from 0 to `num_nodes - 1` with the lowest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
