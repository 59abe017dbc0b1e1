"""Replay a stored table as a stream to backfill a live table from historical data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from timepoint.sources.folders import read_parquet_stream
from timepoint.sources.location import HadoopPath
from timepoint.sources.scratch import ScratchDir


def replay(
    rows: DataFrame,
    order: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Stream all rows in batches of roughly equal size, in ascending order of the numeric column ``order``.

    ``start_query`` receives the stream and must start a query that stops after processing all available
    data. It is called once per batch, so every batch after the first resumes from the query's checkpoint.
    """
    spark = rows.sparkSession
    with_sort_key = rows.withColumn("moment", order)
    boundaries = with_sort_key.approxQuantile(
        "moment", [n / num_batches for n in range(1, num_batches)], 0.01
    )
    batch_index_col = sum(
        ((col("moment") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    with ScratchDir(spark) as scratch:
        staging_dir, input_dir = (
            HadoopPath(spark, f"{scratch.path}/{name}") for name in ("waiting", "inbox")
        )
        batched_df = with_sort_key.withColumn("delivery", batch_index_col).drop(
            "moment"
        )
        batched_df.write.partitionBy("delivery").parquet(staging_dir.path)
        input_dir.make_folder()
        stream = read_parquet_stream(spark, input_dir.path, rows.schema)
        for batch_index in range(num_batches):
            partition_dir = staging_dir / f"delivery={batch_index}"
            if partition_dir.exists():
                partition_dir.move_to(input_dir / f"part-{batch_index}")
            start_query(stream).awaitTermination()
