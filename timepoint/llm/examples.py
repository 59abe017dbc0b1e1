"""Size-bounded stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from timepoint.sources.scratch import ScratchDir

_SAMPLE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "label": pa.int32(), "stands_for": pa.float64()}
)


def sample_examples(
    texts: DataFrame, labels: DataFrame, label_col: str, max_per_label: int
) -> DataFrame:
    """Sample up to ``max_per_label`` texts for each ``label`` (0 or 1) by hashing their ids.

    Rare classes are therefore kept in full. ``stands_for`` is the sample weight: the number of labelled
    documents per sampled one. Null labels are ignored, and a document with several labels takes the maximum.
    No text is shuffled, and only about twice the requested number of ids are sorted.
    """
    max_label = F.max(col(label_col).cast("boolean").cast("int")).alias("label")
    samples = []
    with ScratchDir(texts.sparkSession) as scratch:
        doc_labels = scratch.hold(
            labels.groupBy("doc_id")
            .agg(max_label)
            .dropna()
            .join(texts, "doc_id", "left_semi")
        )
        for label, count in doc_labels.groupBy("label").count().collect():
            sample_key = pmod(xxhash64("doc_id"), lit(count))
            candidates = doc_labels.filter(
                (col("label") == label) & (sample_key < 2 * max_per_label + 100)
            )
            sampled_rows = candidates.orderBy(sample_key, "doc_id").take(max_per_label)
            samples += [
                {**row.asDict(), "stands_for": count / len(sampled_rows)}
                for row in sampled_rows
            ]
    return texts.join(
        broadcast(
            texts.sparkSession.createDataFrame(
                pa.Table.from_pylist(samples, _SAMPLE_SCHEMA)
            )
        ),
        "doc_id",
    )
