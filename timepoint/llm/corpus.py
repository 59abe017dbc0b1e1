"""Document loading and normalization shared by all operators in this package.

- Rows with a null ``doc_id`` are dropped because they can't be identified in a result.
- Rows are deduplicated by ``doc_id``, keeping the row with the lexicographically greatest text.
- A null text is treated as an empty string. Texts are never truncated.
- Other columns are read only on request, so their names can't collide with an operator's own columns.
- An empty table produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc_nulls_last,
    lit,
    struct,
    to_json,
)

from timepoint.llm.shuffles import split_by_key_bitmap, prefiltered_anti_join
from timepoint.operators.ordering import first_per_group
from timepoint.sources.scratch import materialize

# Each task holds several copies of an Arrow batch (64 MB by default) in off-heap memory that Spark doesn't track.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, which may be a single file or a directory of files."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null ``doc_id``, with all columns. Only rows with duplicate IDs are shuffled."""
    valid_docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicate_ids = materialize(duplicate_ids)
    candidates, _ = split_by_key_bitmap(valid_docs, duplicate_ids, "doc_id")
    duplicates = candidates.join(duplicate_ids, "doc_id", "left_semi").select(
        "doc_id", struct("*").alias("row")
    )
    deduplicated = first_per_group(
        duplicates, ["doc_id"], [desc_nulls_last("row.text"), to_json("row")]
    )
    return prefiltered_anti_join(valid_docs, duplicate_ids, "doc_id").unionByName(
        deduplicated.select("row.*")
    )


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any ``extra_columns``, deduplicated by ``doc_id``.

    Also lowers the Arrow batch size limit for the rest of the session, unless it is already configured.
    """
    if docs.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return deduplicate_documents(
        docs.select(col("doc_id").cast("long").alias("doc_id"), text, *extra_columns)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold
