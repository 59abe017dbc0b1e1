"""Test the unigram model against its formula, and the context-mixing model on its probabilities and held-out loss."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import (
    EDGE_CASE_ROWS,
    texts_by_doc_id,
    documents,
    text,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows
from timepoint.llm.context_mixing import (
    CONTEXTS,
    _shard_events,
    event_costs,
    fit_mixing_model,
    score_texts,
)
from timepoint.llm.queries import language_model_scores
from timepoint.llm.unigrams import count_tokens, score_tokens

ROWS = [*EDGE_CASE_ROWS, *((n, text(n, 80).title()) for n in range(60))]


def expected_word_model_rows(texts, train_ids):
    counts = Counter(
        token for doc_id in train_ids for token in [*split_words(texts[doc_id]), None]
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, doc_text in texts.items():
        token_counts = [counts[token] for token in [*split_words(doc_text), None]]
        score = math.fsum(
            math.log10((count + 0.1) / denominator) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), score


def iter_bit_contexts(doc_text):
    """Yield (bit, preceding bits of its byte, context values) for each bit of the text and its end symbol."""
    history, word_offset = b"\xff" * 6, 0
    for byte in doc_text.encode().lower() + b"\xff":
        contexts = [
            (history[6 - order :], word_offset if in_word else None)
            for order, in_word in CONTEXTS
        ]
        yield from (
            (byte >> 7 - bit_index & 1, (256 | byte) >> 8 - bit_index, contexts)
            for bit_index in range(8)
        )
        history = history[1:] + bytes([byte])
        word_offset = 0 if byte in b" \t\n\x0b\x0c\r\xff" else min(15, word_offset + 1)


def reference_bitwise_score(doc_text, counts, model):
    score = 0.0
    for bit, prefix, contexts in iter_bit_contexts(doc_text):
        bit_counts = [
            (counts[context, prefix, 0], counts[context, prefix, 1])
            for context in contexts
        ]
        inputs = [
            *(math.log((ones + 0.25) / (zeros + 0.25)) for zeros, ones in bit_counts),
            1,
        ]
        confidence_bucket = 5 * sum(map(any, bit_counts[:-1])) + sum(
            sum(bit_counts[-1]) >= threshold for threshold in (1, 4, 16, 64)
        )
        logit = min(
            14,
            max(
                -14,
                model.weights[8 * confidence_bucket + prefix.bit_length() - 1] @ inputs,
            ),
        )
        logit += model.corrections[prefix, round(logit) + 14]
        score -= math.log10(1 + math.exp(-logit if bit else logit))
    return score


@pytest.fixture(scope="module")
def model(spark):
    return fit_mixing_model(documents(spark, ROWS))


def test_query_fits_only_on_training_fold(spark, tmp_path):
    documents(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    actual = language_model_scores(spark, str(tmp_path)).toArrow()
    texts = texts_by_doc_id(ROWS)
    train_ids = [doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10]
    assert_same_rows(
        actual.select([0, 2, 3, 4, 5]), expected_word_model_rows(texts, train_ids)
    )
    assert_same_rows(
        actual.select([0, 1]), [(doc_id, doc_id not in train_ids) for doc_id in texts]
    )
    assert all(-math.inf < score < 0 for score in actual["score"].to_pylist())


def test_scores_include_tokens_beyond_broadcast_limit(spark):
    docs = documents(spark, ROWS)
    texts = texts_by_doc_id(ROWS)
    result_df = score_tokens(
        docs, count_tokens(docs.filter("doc_id > 30")), max_shared=300
    )
    assert_same_rows(
        result_df,
        expected_word_model_rows(texts, [doc_id for doc_id in texts if doc_id > 30]),
    )


@pytest.mark.parametrize("past", [b" kalo", b"\xff" * 5, b"q7#zX"])
def test_next_byte_probabilities_sum_to_one(model, past):
    events = np.frombuffer(
        b"".join(b"\4\0" + past + bytes([byte]) for byte in range(256)), np.uint64
    )
    assert np.exp2(-event_costs(events, model)).sum() == pytest.approx(1, abs=1e-4)


def test_bits_per_byte_is_near_entropy_for_held_out_text_and_higher_for_noise(
    spark, model
):
    held_out_text = text("unseen", 3000)
    # Shuffle the same characters to produce synthetic noise.
    shuffled_text = "".join(Random(0).sample(held_out_text, len(held_out_text)))
    scores_df = score_texts(
        documents(
            spark,
            enumerate([held_out_text, shuffled_text, held_out_text.replace("k", "K")]),
        ),
        model,
    )
    (_, size, score, bits_per_byte), noise_row, capitalised_row = sorted(
        collect_rows(scores_df)
    )
    entropy = 3000 * (math.log2(3) + 3 * math.log2(15)) / size
    assert (
        entropy * 0.98 < bits_per_byte < entropy * 1.1
        and noise_row[3] > 3 * bits_per_byte
    )
    assert (
        score == pytest.approx(-bits_per_byte * (size + 1) * math.log10(2))
        and capitalised_row[2] == score
    )


def test_scores_do_not_depend_on_broadcast_table_size(spark, model):
    # The last text is synthetic noise.
    docs = documents(
        spark, [*ROWS, (100, text("unseen", 300)), (101, "q7#zX 0x9f~ jjw")]
    )
    small_table_model = fit_mixing_model(documents(spark, ROWS), table_bits=8)
    assert_same_rows(
        score_texts(docs, small_table_model), collect_rows(score_texts(docs, model))
    )


def test_costs_do_not_depend_on_shard_count(model, monkeypatch):
    events = model.events.toArrow()["key"].to_numpy().view(np.uint64)
    single_shard_costs = event_costs(events, model)
    monkeypatch.setattr("timepoint.llm.context_mixing._SHARD_EVENTS", len(events) // 3)
    assert event_costs(events, model) == pytest.approx(single_shard_costs)


def test_scores_match_bitwise_reference_with_skewed_two_byte_context(
    spark, monkeypatch
):
    monkeypatch.setattr("timepoint.llm.context_mixing._SHARD_EVENTS", 1000)
    rng = Random(0)
    # Synthetic skewed data: every third byte has the same two-byte context.
    texts = [
        "zq".join(rng.choices("abcdefghijklmnoprstuvwxy0123456789 ", k=200))
        for _ in range(40)
    ]
    texts += ["", "Ñu É 😀", text("unseen", 30)]
    docs = documents(spark, enumerate(texts))
    counts = Counter()
    for doc_text in texts[5:-1]:
        counts.update(
            (context, prefix, bit)
            for bit, prefix, contexts in iter_bit_contexts(doc_text)
            for context in contexts
        )
    sharded_model = fit_mixing_model(
        docs.filter(f"doc_id BETWEEN 5 AND {len(texts) - 2}"), table_bits=8
    )
    assert (
        not _shard_events(sharded_model.events, CONTEXTS)
        .filter("total_of != 0")
        .isEmpty()
    )
    expected = {
        doc_id: reference_bitwise_score(doc_text, counts, sharded_model)
        for doc_id, doc_text in enumerate(texts)
    }
    assert dict(
        score_texts(docs, sharded_model).select("doc_id", "score").collect()
    ) == pytest.approx(expected, rel=1e-3)


def test_events_with_same_two_byte_context_are_spread_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("timepoint.llm.context_mixing._SHARD_EVENTS", 5000)
    events_df = spark.range(100_000).selectExpr(
        f"{0x7A71 << 40} + shiftleft(id, 16) AS key", "1L AS count"
    )
    partition_sizes_df = (
        _shard_events(events_df, CONTEXTS)
        .select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 25_000


def test_merging_shard_mixers_has_little_effect_on_held_out_loss(
    spark, model, monkeypatch
):
    held_out_df = documents(spark, [(1, text("unseen", 3000))])
    single_shard_loss = score_texts(held_out_df, model).first().bits_per_byte
    monkeypatch.setattr(
        "timepoint.llm.context_mixing._SHARD_EVENTS", model.events.count() // 16
    )
    multi_shard_loss = (
        score_texts(held_out_df, fit_mixing_model(documents(spark, ROWS)))
        .first()
        .bits_per_byte
    )
    assert multi_shard_loss == pytest.approx(single_shard_loss, rel=0.02)


def test_untrained_model_costs_eight_bits_per_byte(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "abc"), (2, None)])
    untrained_model = fit_mixing_model(empty_df, table_bits=10)
    assert [
        row[3] for row in collect_rows(score_texts(docs, untrained_model))
    ] == pytest.approx([8, 8])
    assert_same_rows(
        score_tokens(docs, count_tokens(empty_df)),
        [(1, 2, 0, 0, 0.0), (2, 1, 0, 0, 0.0)],
    )
    assert score_texts(empty_df, untrained_model).isEmpty()
