"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages but the last preserve their input
columns, including extra ones. Rows with a null ``doc_id`` are dropped, rows are deduplicated by
``doc_id``, null text is treated as empty, and empty input produces empty output. Texts are never
truncated, and ties between duplicate documents are resolved by keeping the smallest id.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from timepoint.llm.corpus import deduplicate_documents, read_table
from timepoint.llm.credentials import redact_secrets, scan_secrets
from timepoint.llm.decontamination import find_contamination
from timepoint.llm.near_duplicates import near_duplicate_groups
from timepoint.llm.packing import tokenize_into_pieces, pack_pieces
from timepoint.llm.shuffles import prefiltered_anti_join
from timepoint.llm.toxicity import fit_toxicity, score_toxicity
from timepoint.session import start_session
from timepoint.sources.scratch import RollingCheckpoint, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those predicted to be toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _drop_rejected(docs, score_toxicity(docs, model).filter("predicted = 1"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate cluster."""
    return _drop_rejected(docs, near_duplicate_groups(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _drop_rejected(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials classified as live, leaving placeholders and widely copied examples intact."""
    return redact_secrets(docs, scan_secrets(docs).filter("verdict = 'live'"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each piece, with its token ids, a position in a training sequence."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each Parquet checkpoint is kept until the next is written."""
    checkpoint = RollingCheckpoint(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        checkpoint.advance(partial(stage, spark, sf_dir=sf_dir))
    return checkpoint.rows


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(start_session(), args.corpus).write.parquet(args.output)


def _drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return prefiltered_anti_join(
        deduplicate_documents(docs), materialize(rejected_df.select("doc_id")), "doc_id"
    )


if __name__ == "__main__":
    main()
