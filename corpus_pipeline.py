"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous stage and the input table directory. Its result is
written as Parquet to the shared directory and read back, so losing an executor recomputes at most
part of one stage. All stages except the last return the columns of `documents`.

The first stage filters out null or blank texts, and the second deduplicates repeated rows. Rows
with a null `doc_id` pass through the first three stages unchanged, then are masked and packed like
any other row. Extra columns are passed through, and an empty table produces no sequences.
"""

import argparse
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from throttlescope.llm import (
    packing,
    passages,
    quality_classifier,
    queries,
    secret_scans,
    simhash,
)
from throttlescope.llm.tokenizing import get_vocabulary_path
from throttlescope.runtime import build_session, materialize, staged


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the `labels` table and drop the documents it rejects."""
    labels = queries.read_table(spark, sf_dir, "labels")
    return quality_classifier.drop_low_quality(docs, labels, **queries.SITE_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty."""
    return passages.remove_repeated_passages(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and random-looking strings."""
    return secret_scans.mask_secrets(docs, get_vocabulary_path(queries.BYTE_RANKS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence."""
    tokenizer_path = get_vocabulary_path(queries.WORD_TOKENIZER)
    return packing.pack_documents(docs, tokenizer_path, queries.END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, keeping only the last stage's files."""
    docs = queries.read_table(spark, sf_dir)
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in cleaning_stages:
            docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces as Parquet")
    args = parser.parse_args(argv)
    run(SparkSession.getActiveSession() or build_session(), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
