"""Joins and aggregations that minimize shuffled data and never send an unbounded group to one task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm.arrays import changes, rebatch_by_text_size
from timepoint.sources.scratch import materialize

register_module_by_value(__name__)

# Maximum number of rows in a broadcast key bitmap. Each row holds two longs.
SIEVE_WORDS = 1 << 18

# One salt per bit of a long. Adaptive query execution splits a salted key further if needed.
_NUM_SALTS = 64

_COUNTER_BLOCK_SIZE = 1 << 15
_MAX_BUFFERED_KEYS = 1 << 21
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as each action in the block ends, instead of at a later garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def split_by_key_bitmap(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose key may be in ``keys_df`` and the rest.

    Keys are hashed into a fixed-size bitmap. False positives increase as the bitmap fills up, but
    there are no false negatives.
    """
    key_hash = xxhash64(col(key).cast("long"))
    word = pmod(key_hash, lit(SIEVE_WORDS)).alias("word")
    bit = _bit_mask(shiftrightunsigned(key_hash, 58))
    bitmap = keys_df.groupBy(word).agg(bit_or(bit).alias("bits"))
    probed = rows.select(struct("*").alias("row"), word, bit.alias("bit"))
    probed = probed.join(broadcast(bitmap), "word", "left")
    might_match = expr("coalesce(bits, 0) & bit != 0")
    return probed.filter(might_match).select("row.*"), probed.filter(
        ~might_match
    ).select("row.*")


def prefiltered_anti_join(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti-join, shuffling only the candidates from :func:`split_by_key_bitmap`. ``excluded`` is read twice."""
    candidates, unmatched = split_by_key_bitmap(rows, excluded, key)
    return unmatched.unionByName(
        candidates.join(excluded.select(key), key, "left_anti")
    )


def prefiltered_join(
    rows: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, shuffling only the candidates from :func:`split_by_key_bitmap`."""
    candidates, unmatched = split_by_key_bitmap(rows, right, key)
    joined = candidates.join(right, key, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *aggregates: Column,
    having: str = "true",
) -> DataFrame:
    """Add the group's ``aggregates`` to each row, keeping only groups that satisfy ``having``.

    Unlike a window, this pre-aggregates within each task and distributes a skewed group across tasks
    by salting on the column ``salt_by``. Keys must not be null, and ``rows`` is read twice.
    """
    salted = rows.withColumn("salt", _salt(salt_by))
    groups = salted.groupBy(*keys).agg(
        *aggregates, bit_or(_bit_mask(col("salt"))).alias("salts")
    )
    return _join_on_salt(salted, groups.filter(having), keys)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Run an inner join, salting on the column ``salt_by`` to distribute hot keys of ``rows`` across tasks.

    A row of ``table`` is replicated only for the salts that its key uses. ``rows`` is read twice.
    """
    salted = rows.withColumn("salt", _salt(salt_by))
    used_salts = salted.groupBy(*keys).agg(
        bit_or(_bit_mask(col("salt"))).alias("salts")
    )
    return _join_on_salt(salted, table.join(used_salts, list(keys)), keys)


def tiles(
    probes: DataFrame, members: DataFrame, key: str, salt_by: str, row_weight: Column
) -> GroupedData:
    """Build bounded-size groups that pair every probe with every member of the same key exactly once.

    Each side of a key is hashed on the column ``salt_by`` into blocks whose ``row_weight`` sums to about
    one. A group holds one block from each side, distinguished by ``is_probe``. Both inputs are read twice.
    """
    rows = probes.withColumn("is_probe", lit(True)).unionByName(
        members.withColumn("is_probe", lit(False))
    )
    block_counts = rows.groupBy(key).agg(
        ceil(F.sum(when(col("is_probe"), row_weight))).alias("probe_blocks"),
        ceil(F.sum(when(~col("is_probe"), row_weight))).alias("member_blocks"),
    )
    block_counts = materialize(
        block_counts.filter("probe_blocks > 1 OR member_blocks > 1")
    )
    replicated = rows.join(block_counts, key, "left").selectExpr(
        *rows.columns,
        f"pmod(xxhash64({salt_by}), greatest(1, if(is_probe, probe_blocks, member_blocks))) AS own",
        "explode(sequence(0, greatest(1, if(is_probe, member_blocks, probe_blocks)) - 1)) AS other",
    )
    return replicated.selectExpr(
        *rows.columns,
        "if(is_probe, own, other) AS probe_block",
        "if(is_probe, other, own) AS member_block",
    ).groupBy(key, "probe_block", "member_block")


def count_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the ``count`` of each 64-bit ``key`` that ``extract_keys`` finds in the column ``text``.

    Each task pre-aggregates its keys and flushes when the number of distinct keys exceeds a limit.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in rebatch_by_text_size(batches, _MAX_BUFFERED_KEYS):
            new_keys = np.concatenate(
                [
                    extract_keys(chunk["text"]).view(np.int64)
                    for chunk in rebatch_by_text_size([batch])
                ]
            )
            buffered = merge_key_counts(*buffered, new_keys)
            if len(buffered[0]) > _MAX_BUFFERED_KEYS:
                yield pa.record_batch(list(buffered), ["key", "count"])
                buffered = buffered[0][:0], buffered[1][:0]
        yield pa.record_batch(list(buffered), ["key", "count"])

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def sum_counter_tables(
    rows: DataFrame,
    size: int,
    accumulate: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
) -> np.ndarray:
    """Sum per-task tables of ``size`` counters, which ``accumulate`` updates in place from the task's rows.

    Executors sum the tables block by block, so only one table is collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size)
        accumulate(table, batches)
        for start in range(0, size, _COUNTER_BLOCK_SIZE):
            if (block := table[start : start + _COUNTER_BLOCK_SIZE]).any():
                yield _compress_block(start, block)

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["start"]] += _decompress_block(row, size)
        yield from (_compress_block(start, block) for start, block in sums.items())

    schema = "start long, counters binary"
    total = np.zeros(size)
    for row in (
        rows.mapInArrow(count_partition, schema)
        .repartition("start")
        .mapInArrow(sum_blocks, schema)
        .collect()
    ):
        total[row.start : row.start + _COUNTER_BLOCK_SIZE] = _decompress_block(
            row, size
        )
    return total


def merge_key_counts(
    keys: np.ndarray, counts: np.ndarray, new_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their counts after adding ``new_keys``. Mutates ``counts`` and ``new_keys``."""
    new_keys.sort()
    group_starts = np.flatnonzero(changes(new_keys))
    distinct = new_keys[group_starts]
    new_counts = np.diff(group_starts, append=len(new_keys))
    if not len(keys):
        return distinct, new_counts
    indices = np.searchsorted(keys, distinct)
    exists = keys.take(indices, mode="clip") == distinct
    counts[indices[exists]] += new_counts[exists]
    return np.insert(keys, indices[~exists], distinct[~exists]), np.insert(
        counts, indices[~exists], new_counts[~exists]
    )


def _compress_block(start: int, block: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"start": [start], "counters": [pa.compress(block, "zstd", asbytes=True)]}
    )


def _decompress_block(row: dict, size: int) -> np.ndarray:
    length = min(_COUNTER_BLOCK_SIZE, size - row["start"])
    return np.frombuffer(pa.decompress(row["counters"], 8 * length, "zstd"))


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def _salt(salt_by: str) -> Column:
    return pmod(xxhash64(salt_by), lit(_NUM_SALTS)).cast("int")


def _join_on_salt(
    salted: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    exploded_salts = expr(
        f"explode(filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(salts, salt) = 1))"
    )
    return salted.join(table.withColumn("salt", exploded_salts), [*keys, "salt"]).drop(
        "salt", "salts"
    )
