"""Tests for secret scanning and redaction. All credentials are fake and grant no access."""

import hashlib
import re

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    texts_by_doc_id,
    documents,
    stored,
)
from tests.support.compare import assert_same_rows, explain_plan, collect_rows
from timepoint.llm.credentials import redact_secrets, scan_secrets
from timepoint.llm.queries import secret_scan

HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
GITHUB_TOKEN = "ghp_" + "madeUp0123456789madeUp01"
DETECTOR_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def expected_base_findings(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            DETECTOR_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *(sum(span[2] == kind for span in spans) for kind in DETECTOR_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_spans_match_sequential_regex_search(spark, folders, tmp_path):
    texts = [
        f'😀𠮷 API_KEY\' : "{HEX_SECRET}" é {AWS_ACCESS_KEY}x{HEX_SECRET[:31]} {HEX_SECRET}',
        "token=short password=1234567 passwd = 12345678 secret=token=abcdefgh",
        "token=secret: abcdefghij ſecret=abcdefghij AKIA12345678901 AKIA123456789012",
        f"{GITHUB_TOKEN} " + f"apikey:{HEX_SECRET}\n" * 3000,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts, 10_000),
        *stored(folders["medium"], "documents", "doc_id", "text"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = {
        row[0]: row[1:] for row in collect_rows(secret_scan(spark, str(tmp_path)))
    }
    assert {doc_id: row[:4] for doc_id, row in actual.items()} == {
        k: expected_base_findings(t) for k, t in texts_by_doc_id(rows).items()
    }
    assert (
        actual[10_003][4].startswith("prefixed:0:28,assign:29:68,hex:36:68,")
        and actual[-1][4] == ""
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    rows = [
        *((n, f"{AWS_ACCESS_KEY} {GITHUB_TOKEN}", f"owner{n}/docs") for n in range(3)),
        *((n, f"see {HEX_SECRET}", f"acme/service{n % 2}") for n in range(10, 15)),
        (20, "password = changeme123", None),
        (21, "db://admin:m4de-up-pw@host", None),
    ]
    findings_df = scan_secrets(documents(spark, rows))
    assert_same_rows(
        findings_df.select(
            "kind", "n_documents", "n_repositories", "n_owners", "verdict"
        ).distinct(),
        [
            ("access", 3, 3, 3, "example"),
            ("hex", 5, 2, 1, "live"),
            ("assign", 1, 1, 1, "placeholder"),
            ("url", 1, 1, 1, "live"),
        ],
    )
    assert not re.search("Python|Arrow|Pandas", explain_plan(findings_df))


def test_redaction_replaces_only_secret_values(spark):
    rows = [
        (1, f'😀 token="{HEX_SECRET}", {AWS_ACCESS_KEY}'),
        (2, f"{HEX_SECRET} é"),
        (3, "clean"),
        (4, None),
    ]
    docs = documents(spark, rows).selectExpr("*", "0L AS n_chars")
    redacted_df = redact_secrets(docs, scan_secrets(docs), "#")
    assert redacted_df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMN_NAMES,
        "n_chars",
    ]
    expected = [
        (1, '😀 token="#", #', 14),
        (2, "# é", 3),
        (3, "clean", 0),
        (4, None, 0),
    ]
    assert_same_rows(redacted_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_input_returns_no_findings(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_redacts_secrets_at_any_offset_in_long_text(spark):
    # The secret is a fake test value.
    parts = ["𠮷é \n" * (250 + n % 11) for n in range(1000)]
    docs = documents(spark, [(1, "0123456789abcdef0123456789abcdef".join(parts))])
    assert redact_secrets(docs, scan_secrets(docs)).first().text == "[REDACTED]".join(
        parts
    )
