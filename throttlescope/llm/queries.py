"""Queries that run each corpus operator on a full table with its production settings.

The input folder contains the `documents`, `labels` and `embeddings` Parquet tables. In `documents`,
`source` holds the host, and the language column `lang` is used as the site section.
"""

from pyspark.sql import DataFrame, SparkSession

from throttlescope.functions.syntax import text
from throttlescope.llm import (
    bpe,
    licenses,
    neighbours,
    packing,
    passages,
    quality_classifier,
    quality_rules,
    secret_scans,
    simhash,
    token_counts,
)
from throttlescope.llm.tokenizing import get_vocabulary_path
from throttlescope.operators.frames import project

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SITE_COLUMNS = {"host": "source", "path": "lang"}
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20


def read_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder))
    hex_expr = "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint"
    return project(groups, "doc_id", hex_expr, "component_id")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document count, quantile and truncated token total for each document length."""
    documents = read_table(spark, folder)
    return token_counts.compute_length_histogram(
        documents, get_vocabulary_path(BYTE_TOKENIZER)
    ).drop("subset")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, verdict and text hash after boilerplate removal."""
    verdicts = quality_rules.apply_quality_rules(
        read_table(spark, folder), SITE_COLUMNS["host"]
    )
    return project(
        verdicts,
        *verdicts.drop("clean_text").columns,
        clean_sha256="sha2(clean_text, 256)",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses that each document names or quotes as comma-separated labels."""
    matches = licenses.scan_licenses(read_table(spark, folder))
    label_exprs = [
        f"array_join({name}, ',') AS {name}" for name in ("base_labels", "labels")
    ]
    return project(
        matches,
        *matches.drop("base_labels", "labels", "score").columns,
        *label_exprs,
        "score",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    tokenizer_path = get_vocabulary_path(WORD_TOKENIZER)
    pieces = packing.pack_documents(
        read_table(spark, folder), tokenizer_path, END_OF_DOCUMENT_ID
    )
    checksum_expr = "crc32(ids) AS ids_crc32"
    return project(
        pieces,
        "doc_id",
        "start",
        "length",
        checksum_expr,
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality probability from its text and site, and flag those kept."""
    labels = read_table(spark, folder, "labels")
    return quality_classifier.classify_quality(
        read_table(spark, folder), labels, **SITE_COLUMNS
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return passages duplicated from an earlier document, with their source and similarity."""
    matches = passages.repeated_passages(read_table(spark, folder))
    return matches.withColumnRenamed("source_id", "source_doc_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search for the top 20 neighbours by inner product of every 20th vector, excluding itself."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(f"vec_id % {QUERY_STRIDE} = 0")
    return neighbours.nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    return project(
        bpe.encode(
            read_table(spark, folder), get_vocabulary_path(BYTE_TOKENIZER), decoded=True
        ),
        "doc_id",
        n_tokens="CAST(size(ids) AS bigint)",
        ids_sha256="sha2(concat_ws(',', CAST(ids AS array<string>)), 256)",
        decoded_sha256="sha2(text, 256)",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, and count and hash the pattern matches."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_spans_expr = (
        f"filter(secrets, s -> s.kind != {text(secret_scans.RANDOM_KIND)})"
    )
    return project(
        secret_scans.find_secrets(
            read_table(spark, folder), get_vocabulary_path(BYTE_RANKS)
        ),
        "doc_id",
        **{
            f"n_{kind}": f"CAST(size(filter(secrets, s -> s.kind = {text(kind)})) AS bigint)"
            for kind in secret_scans.PATTERN_KINDS
        },
        base_sha256=f"sha2({format_spans(pattern_spans_expr)}, 256)",
        spans=format_spans("secrets"),
    )
