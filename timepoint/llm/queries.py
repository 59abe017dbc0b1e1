"""Queries that run the training-data operators on a directory of tables with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    lit,
    replace,
    sha2,
    sort_array,
    struct,
    when,
)

from timepoint.llm.chat import audit_windows, format_windows
from timepoint.llm.collocations import mine_collocations
from timepoint.llm.context_mixing import fit_mixing_model, score_texts
from timepoint.llm.corpus import in_fold, read_table, select_texts
from timepoint.llm.credentials import BASE_DETECTORS, LOOSE_DETECTORS, scan_secrets
from timepoint.llm.decontamination import find_contamination
from timepoint.llm.exact_repeats import remove_repeats
from timepoint.llm.merkle import PROOF_PLACEHOLDER, build_manifest
from timepoint.llm.near_duplicates import near_duplicate_groups
from timepoint.llm.neighbours import nearest_neighbours
from timepoint.llm.packing import tokenize_into_pieces, pack_pieces
from timepoint.llm.quality import fit_quality, score_quality
from timepoint.llm.toxicity import fit_toxicity, score_toxicity
from timepoint.llm.unigrams import count_tokens, score_tokens


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document's secrets: counts by kind, spans, and counts by verdict (live or example)."""
    kinds = lit([detector.kind for detector in (*BASE_DETECTORS, *LOOSE_DETECTORS)])
    is_base = col("kind").isin([detector.kind for detector in BASE_DETECTORS])

    def format_spans(condition: Column) -> Column:
        label = concat_ws(":", "kind", "start", "end").alias("label")
        spans = collect_list(
            when(condition, struct("start", array_position(kinds, col("kind")), label))
        )
        return array_join(sort_array(spans)["label"], ",")

    docs = read_table(spark, sf_dir, "documents")
    return (
        select_texts(docs)
        .join(scan_secrets(docs), "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *(
                count_if(col("kind") == kind).alias(f"n_{kind}")
                for kind, *_ in BASE_DETECTORS
            ),
            sha2(format_spans(is_base), 256).alias("base_sha256"),
            format_spans(col("kind").isNotNull()).alias("spans"),
            *(
                count_if(col("verdict") == verdict).alias(f"n_{verdict}")
                for verdict in ("live", "example")
            ),
        )
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every embedding whose id is divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with unigram and context-mixing models, holding out a tenth from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = in_fold(0, 10)
    training = docs.filter(~held_out)
    scores = score_tokens(docs, count_tokens(training)).join(
        score_texts(docs, fit_mixing_model(training)), "doc_id"
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "n_bytes",
            "bits_per_byte",
        ),
    )


def chat_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation into length-limited windows and audit the turns and targets they contain."""
    return chat_digests(read_table(spark, sf_dir, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Run the :func:`chat_windows` query on any DataFrame of turns."""
    return audit_windows(format_windows(turns))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of every tokenised document."""
    return pack_pieces(
        tokenize_into_pieces(read_table(spark, sf_dir, "documents"), with_ids=False)
    )


def repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings, reporting each document's bytes removed and a digest of the rest."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "BIGINT(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a kNN classifier, holding out a quarter of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_quality(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "similarity"
    )


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's entry in the table's Merkle tree, with a digest of its inclusion proof."""
    return manifest_digests(read_table(spark, sf_dir, "documents"))


def manifest_digests(docs: DataFrame, text_to_verify: str = "text") -> DataFrame:
    """Run the :func:`dataset_manifest` query on any documents, verifying the copy in ``text_to_verify``."""
    siblings = replace(array_join("proof", ""), lit(PROOF_PLACEHOLDER))
    return build_manifest(docs, {"text": text_to_verify}).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated two- or three-word phrases per language."""
    return mine_collocations(read_table(spark, sf_dir, "documents"))
