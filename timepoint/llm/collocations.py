"""Find the top bigram and trigram collocations per language using best-first branch and bound.

A phrase that occurs ``a`` times is split into two parts that occur ``l`` and ``r`` times. The split scores
``a * a / (l * r)`` in millionths, rounded down. The phrase's score is the minimum over its splits.

Unigrams and bigrams are counted exhaustively. A trigram occurs no more often than either of its bigrams, so
its score is at most ``f(xy) / f(x)`` for its prefix ``xy`` and ``f(yz) / f(z)`` for its suffix ``yz``. Each
iteration lowers a per-language score threshold (``level``) and expands the frontier of bigrams whose upper
bounds reach it, in one pass over the texts. It also expands bigrams whose own score reaches the threshold, to
check whether a trigram subsumes them. All phrases at or above the threshold are then known. A language is
complete once enough of them remain after filtering, since no unseen phrase can beat or tie with the last one.

See :mod:`timepoint.llm.phrase_counts` for the phrase definition, and :mod:`timepoint.llm.corpus` for
null and duplicate handling.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm.corpus import select_texts
from timepoint.llm.phrase_counts import WordBatch, count_phrases, build_pair_filter
from timepoint.llm.shuffles import salted_join
from timepoint.operators.ordering import top_n_per_group
from timepoint.operators.unions import union_all
from timepoint.sources.scratch import ScratchDir, materialize

register_module_by_value(__name__)

logger = logging.getLogger(__name__)

UNKNOWN_LANGUAGE = "und"
MAX_SCORE = 1_000_000

# Bit flags for a bigram: frequent, candidate trigram prefix, candidate trigram suffix, candidate result.
_FREQUENT, _OPENS, _CLOSES, _CONTENDS = 1, 2, 4, 8

# Bigrams admitted per requested phrase at the first threshold, and the growth factor for each later iteration.
_FIRST_BREADTH, _WIDENING = 3, 8

_RANKING_SALT_BUCKETS = 256
_METRIC_COLUMNS = ["a", "l", "r", "score"]


def mine_collocations(
    docs: DataFrame, top_n: int = 2000, min_count: int = 10, subsume_percent: int = 50
) -> DataFrame:
    """Return the ``top_n`` phrases per ``lang``, with ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase must occur at least ``min_count`` times, including overlaps. A bigram is excluded if such a trigram
    accounts for at least ``subsume_percent`` of its occurrences. If two splits tie, the earlier one is used. Ties
    between phrases are broken by descending ``a``, then by byte order. ``n`` is the language's word count, and a
    null ``lang`` becomes :data:`UNKNOWN_LANGUAGE`. All counts and scores are exact.
    """
    if top_n < 1:
        raise ValueError("at least one phrase must be wanted")
    texts = select_texts(
        docs, coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang")
    )
    with ScratchDir(docs.sparkSession) as scratch:
        counts = scratch.hold(
            count_phrases(texts, _ngrams_up_to_bigrams).filter(
                col("count") >= min_count
            )
        )
        bigrams, results, breadth = (
            scratch.hold(_score_bigrams(counts)),
            [],
            _FIRST_BREADTH * top_n,
        )
        while True:
            thresholds = scratch.hold(_score_at_rank(bigrams, breadth, "level"))
            frontier = bigrams.join(thresholds, "lang").withColumn(
                "marks", _pruning_flags()
            )
            trigrams = scratch.hold(
                _count_candidate_trigrams(texts, frontier).filter(
                    col("count") >= min_count
                )
            )
            candidates = scratch.hold(
                _filter_phrases(frontier, trigrams, subsume_percent)
            )
            cutoffs = thresholds.join(
                _score_at_rank(candidates, top_n, "cutoff"), "lang", "left"
            ).fillna({"cutoff": 0})
            cutoffs = scratch.hold(cutoffs.withColumn("open", expr("cutoff < level")))
            results.append(
                candidates.join(cutoffs, "lang").filter("NOT open AND score >= cutoff")
            )
            if not (n_pending := cutoffs.filter("open").count()):
                break
            logger.info(
                "%d languages are not settled by their best %d pairs",
                n_pending,
                breadth,
            )
            bigrams, breadth = (
                bigrams.join(cutoffs.filter("open"), "lang", "left_semi"),
                breadth * _WIDENING,
            )
        totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n")
        ranked = _rank_top_phrases(union_all(results), top_n).join(totals, "lang")
        return materialize(
            ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )


def split_score(a: str, left: str, right: str) -> Column:
    """Score one split of a phrase. Decimal arithmetic keeps the result exact for counts of up to 16 digits."""
    a, left, right = (f"CAST({count} AS DECIMAL(16))" for count in (a, left, right))
    return expr(f"{MAX_SCORE} * {a} * {a} DIV ({left} * {right})")


def _ngrams_up_to_bigrams(words: WordBatch) -> Iterator[tuple[np.ndarray, int]]:
    return ((words.starts(length), length) for length in range(3))


def _score_bigrams(counts: DataFrame) -> DataFrame:
    unigrams = counts.filter(~col("phrase").contains(" "))
    bigrams = counts.filter(col("phrase").contains(" ")).selectExpr(
        "lang", "phrase", "count AS a", *_prefix_suffix_exprs(1, "first", "last")
    )
    for word_col, count_col in (("first", "l"), ("last", "r")):
        word_counts = unigrams.selectExpr(
            "lang", f"phrase AS {word_col}", f"count AS {count_col}"
        )
        bigrams = salted_join(bigrams, word_counts, ["lang", word_col], "phrase")
    return bigrams.withColumn("score", split_score("a", "l", "r"))


def _prefix_suffix_exprs(words: int, prefix_col: str, suffix_col: str) -> list[str]:
    return [
        f"substring_index(phrase, ' ', {words}) AS {prefix_col}",
        f"substring_index(phrase, ' ', -{words}) AS {suffix_col}",
    ]


def _score_at_rank(scored: DataFrame, rank: int, output_col: str) -> DataFrame:
    """Return each language's score at ``rank``, or 0 if it has too few rows. Only a score histogram is sorted."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("score"))
    )
    histogram = (
        scored.groupBy("lang", "score").count().withColumn("as_good", cumulative_count)
    )
    return histogram.groupBy("lang").agg(
        expr(f"max(IF(as_good >= {rank}, score, 0)) AS {output_col}")
    )


def _pruning_flags() -> Column:
    """Build a bigram's bit flags by comparing its score and trigram upper bounds with the threshold.

    A trigram attains the upper bound when it accounts for every occurrence of both of its bigrams.
    """
    bounds = {
        _OPENS: split_score("a", "l", "a"),
        _CLOSES: split_score("a", "a", "r"),
        _CONTENDS: col("score"),
    }
    return sum(
        ((bound >= col("level")).cast("int") * flag for flag, bound in bounds.items()),
        lit(_FREQUENT),
    )


def _count_candidate_trigrams(texts: DataFrame, frontier: DataFrame) -> DataFrame:
    """Count trigrams that may reach the threshold or subsume a bigram that does, plus a few false positives."""
    pair_filter = texts.sparkSession.sparkContext.broadcast(build_pair_filter(frontier))

    def select_candidates(words: WordBatch) -> Iterator[tuple[np.ndarray, int]]:
        starts = words.starts(3)
        flags = words.marks(pair_filter.value)
        prefix, suffix = flags[starts], flags[starts + 1]
        within_bounds = (prefix & _OPENS > 0) & (suffix & _CLOSES > 0)
        yield starts[
            (prefix & suffix & _FREQUENT > 0)
            & (within_bounds | ((prefix | suffix) & _CONTENDS > 0))
        ], 3

    return count_phrases(texts, select_candidates)


def _filter_phrases(
    frontier: DataFrame, trigrams: DataFrame, subsume_percent: int
) -> DataFrame:
    """Return the trigrams and non-subsumed bigrams that score at or above their language's threshold."""
    trigrams = trigrams.selectExpr(
        "lang", "phrase", "count AS a", *_prefix_suffix_exprs(2, "prefix", "suffix")
    )
    contained_bigrams = trigrams.selectExpr(
        "lang", "explode(array(prefix, suffix)) AS phrase", "a"
    )
    max_trigram_counts = contained_bigrams.groupBy("lang", "phrase").agg(
        F.max("a").alias("absorbed")
    )
    bigrams = frontier.filter("score >= level").join(
        max_trigram_counts, ["lang", "phrase"], "left"
    )
    bigrams = bigrams.filter(
        f"absorbed IS NULL OR 100 * absorbed < {subsume_percent} * a"
    )

    prefixes = frontier.selectExpr(
        "lang", "phrase AS prefix", "a AS of_prefix", "l AS of_first", "level"
    )
    suffixes = frontier.selectExpr(
        "lang", "phrase AS suffix", "a AS of_suffix", "r AS of_last"
    )
    trigrams = salted_join(trigrams, prefixes, ["lang", "prefix"], "phrase")
    trigrams = salted_join(trigrams, suffixes, ["lang", "suffix"], "phrase")
    splits = (
        struct(
            split_score("a", left, right).alias("score"),
            lit(k),
            col(left).alias("l"),
            col(right).alias("r"),
        )
        for k, (left, right) in enumerate(
            [("of_first", "of_suffix"), ("of_prefix", "of_last")]
        )
    )
    trigrams = (
        trigrams.withColumn("cut", least(*splits))
        .select("*", "cut.*")
        .filter("score >= level")
    )
    return union_all(
        phrases.select("lang", "phrase", *_METRIC_COLUMNS)
        for phrases in (bigrams, trigrams)
    )


def _rank_top_phrases(phrases: DataFrame, top_n: int) -> DataFrame:
    """Rank the top phrases per language. Ties at the cutoff are unbounded, so rank within salt buckets first."""
    order = [desc("score"), desc("a"), "phrase"]
    salted = phrases.withColumn(
        "salt", pmod(xxhash64("phrase"), lit(_RANKING_SALT_BUCKETS))
    )
    top_per_bucket = top_n_per_group(salted, ["lang", "salt"], order, top_n).drop(
        "rank_no"
    )
    return top_n_per_group(top_per_bucket, ["lang"], order, top_n).withColumn(
        "rank", col("rank_no").cast("long")
    )
