"""Secret scanning in pure Spark SQL, classifying each candidate by its number of distinct owners.

A key found under many owners is treated as an example copied from documentation. A key that has a single
owner and doesn't look like a placeholder may be live. Values are hashed before they leave the scanning
task, so findings never contain a plaintext secret. See :mod:`timepoint.llm.corpus` for how invalid and
duplicate rows are handled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_sort,
    arrays_zip,
    col,
    concat,
    count_distinct,
    expr,
    floor,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from timepoint.llm.corpus import deduplicate_documents, select_texts
from timepoint.llm.shuffles import prefiltered_join, with_group_aggregates
from timepoint.sources.scratch import materialize


class Detector(NamedTuple):
    """A regex rule for one kind of secret.

    Capture group ``value_group`` holds the value and must end where the match ends. Values shorter than
    ``min_length`` characters are ignored.
    """

    kind: str
    pattern: str
    min_length: int
    value_group: int = 0


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        value_group=2,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", min_length=16),
    Detector("hex", r"[0-9a-f]{32,}", min_length=32),
)

# These patterns are prone to false positives, so only matches classified as live are reported.
LOOSE_DETECTORS = (
    Detector(
        "prefixed",
        r"(?<![\w-])(?:gh[pousr]_|xox[abprs]-|[rs]k_live_|AIza|eyJ)[\w.-]+\w",
        min_length=24,
    ),
    Detector("url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", min_length=8, value_group=1),
    Detector("bearer", r"Bearer ([\w+/.=~-]+)", min_length=20, value_group=1),
    Detector(
        "pem",
        r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]++)(?=-----END)",
        min_length=60,
        value_group=1,
    ),
)

# Substrings that identify a value as a placeholder.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxxx"
)
_MIN_DISTINCT_CHARACTERS = 5

# Code points per chunk. Spark scans from the start of a string to reach an offset, so text is redacted in chunks.
_CHUNK_SIZE = 1024


def scan_secrets(
    docs: DataFrame,
    repository: Column | None = None,
    owner: Column | None = None,
    max_owners: int = 2,
    base_detectors: Sequence[Detector] = BASE_DETECTORS,
    loose_detectors: Sequence[Detector] = LOOSE_DETECTORS,
) -> DataFrame:
    """Return one row per finding: all matches of ``base_detectors`` and live matches of ``loose_detectors``.

    ``start`` and ``end`` are the match's zero-based, end-exclusive offsets in code points; the value begins
    at ``value_start``. ``n_documents``, ``n_repositories`` and ``n_owners`` are corpus-wide distinct counts
    per ``value_sha256``. The ``verdict`` is ``example`` for a value with more than ``max_owners`` owners,
    otherwise ``placeholder`` or ``live`` depending on its content.

    ``repository`` defaults to the ``source`` column, and ``owner`` to the repository's prefix before the
    first slash. All documents without a repository, e.g. when the column is missing, count as a single
    repository and owner, which errs on the side of ``live``.
    """
    if repository is None:
        repository = col("source") if "source" in docs.columns else lit("")
    owner = substring_index(repository, "/", 1) if owner is None else owner
    texts = select_texts(
        docs, xxhash64(repository).alias("repository"), xxhash64(owner).alias("owner")
    )
    candidates_with_counts = with_group_aggregates(
        materialize(_find_candidates(texts, [*base_detectors, *loose_detectors])),
        ["value_sha256"],
        "doc_id",
        count_distinct("doc_id").alias("n_documents"),
        count_distinct("repository").alias("n_repositories"),
        count_distinct("owner").alias("n_owners"),
    )
    verdict = when(col("n_owners") > max_owners, "example").when(
        col("looks_live"), "live"
    )
    return (
        candidates_with_counts.withColumn("verdict", verdict.otherwise("placeholder"))
        .filter(
            col("kind").isin([detector.kind for detector in base_detectors])
            | (col("verdict") == "live")
        )
        .select(
            *("doc_id", "kind", "start", "end", "value_start", "value_sha256"),
            *("n_documents", "n_repositories", "n_owners", "verdict"),
        )
    )


def redact_secrets(
    docs: DataFrame, findings: DataFrame, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace the value of each finding with ``marker``, preserving all document columns.

    Overlapping or adjacent values share one marker, and ``n_chars`` is recomputed if present.
    Documents with no findings or a null text are returned unchanged.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("value_start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    retained_span = "struct(coalesce(hidden_to, 0) AS start, value_start AS end)"
    spans_by_doc = (
        findings.withColumn("hidden_to", previous_max_end)
        .groupBy("doc_id")
        .agg(
            expr(
                f"collect_list({retained_span}) FILTER (WHERE value_start > coalesce(hidden_to, -1)) AS shown"
            ),
            F.max("end").alias("tail"),
        )
    )

    def build_redacted_text(chunks: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first, last = (
                floor(offset / _CHUNK_SIZE).cast("int")
                for offset in (span.start, span.end)
            )
            covering_text = array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return substring(
                covering_text, span.start % _CHUNK_SIZE + 1, span.end - span.start
            )

        tail_span = struct(
            col("tail").alias("start"), (size(chunks) * _CHUNK_SIZE).alias("end")
        )
        return array_join(
            transform(array_append(array_sort("shown"), tail_span), extract_span),
            marker,
        )

    # The outer transform binds the chunks to a variable, so the text is split once rather than once per span.
    redacted = transform(
        array(regexp_extract_all("row.text", lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)),
        build_redacted_text,
    )[0]
    rows = deduplicate_documents(docs).select("doc_id", struct("*").alias("row"))
    redacted_row = col("row").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    return (
        prefiltered_join(rows, materialize(spans_by_doc), "doc_id", "left")
        .withColumn("redacted", when(col("tail").isNotNull(), redacted))
        .select(
            when(col("redacted").isNull(), col("row"))
            .otherwise(redacted_row)
            .alias("row")
        )
        .select("row.*")
    )


def _find_candidates(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return each detector's leftmost non-overlapping matches, excluding values below its minimum length."""
    value = col("value")
    looks_live = ~value.rlike(_PLACEHOLDER_PATTERN) & (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    cumulative_window = Window.partitionBy("doc_id", "kind").orderBy("match_no")
    return (
        texts.select(
            "doc_id",
            "repository",
            "owner",
            inline(concat(*map(_extract_matches, detectors))),
        )
        .withColumns(
            {
                "value_sha256": sha2(value, 256),
                "looks_live": looks_live,
                "size": length(value),
            }
        )
        .drop("value")
        .withColumn(
            "end", F.sum(col("gap") + col("length")).over(cumulative_window).cast("int")
        )
        .filter("size >= min_length")
        .withColumns(
            {
                "start": col("end") - col("length"),
                "value_start": col("end") - col("size"),
            }
        )
        .drop("match_no", "gap", "length", "size", "min_length")
    )


def _extract_matches(detector: Detector) -> Column:
    """Return an array of the matches in ``text``, each with the ``gap`` since the previous match.

    Spark has no function that returns all match offsets, so they are derived from the gaps.
    """
    pattern = lit(detector.pattern)

    def build_match_struct(entry: Column, match_no: Column) -> Column:
        return struct(
            lit(detector.kind).alias("kind"),
            lit(detector.min_length).alias("min_length"),
            match_no.alias("match_no"),
            length(entry.before).alias("gap"),
            length(entry.match).alias("length"),
            entry.value.alias("value"),
        )

    zipped = arrays_zip(
        split("text", pattern).alias("before"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, detector.value_group).alias("value"),
    )
    matches = transform(
        F.filter(zipped, lambda entry: entry.match.isNotNull()), build_match_struct
    )
    return when(col("text").rlike(detector.pattern), matches).otherwise(array())
