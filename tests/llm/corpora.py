"""Small test corpora and helpers. All texts, keys and passwords here are synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def random_words(num_words: int, seed: object) -> list[str]:
    """Generate deterministic pseudo-words that rarely overlap between seeds."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words)]


def random_text(num_words: int, seed: object) -> str:
    return " ".join(random_words(num_words, seed))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two Words",
    "ÄÖÜ äöü İstanbul ǅ ß ſ K ΟΔΟΣ é ́a",
    "no break em　wide\x85next\x1cfile line    x",
    "漢字かな交じり文 😀👩‍👩‍👧 \U0001d11e \x00 � ﻿",
    "it's they'RE we'll 'd  two  spaces \n\n indented\r\nend \n",
    "a <|endoftext|> b\n <|endoftext|><|startoftext|>c <|ENDOFTEXT|> <|endoftext|",
    "3.14 1,000 ..., word., Word, WORD. a.b ,x ٣٤ ½",
    f"😀 Password: 'made-up' token={'0f' * 20} api_key=AKIA{'TEST' * 4}",
    "same " * 3000,
    "x" * 20_000,
    "ab " * 10 + " " * 5000 + "cd",
    random_text(40_000, "long"),
]


def make_documents_df(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[tuple],
    parts: int = 3,
) -> DataFrame:
    """Build a documents DataFrame from `{id: text}` or `(id, text[, lang[, source]])` rows."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    records = [
        {
            "lang": "en",
            "source": "site",
            "n_chars": None if row[1] is None else len(row[1]),
        }
        | dict(zip(DOCUMENT_SCHEMA.names, row, strict=False))
        for row in rows
    ]
    table = pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    return spark.createDataFrame(table).coalesce(parts)


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
