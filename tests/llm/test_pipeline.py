"""End-to-end tests for the corpus pipeline. The toxic word and the credential are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, texts_by_doc_id, documents, text
from tests.llm.test_packing import expected_token_ids
from tests.support.builders import create_df
from tests.support.by_hand import group_by_prefix
from tests.support.compare import collect_rows
from timepoint.sources.scratch import materialize

BENCHMARK_ITEM = text("item", 30)
SECRET = "0123456789abcdef" * 2
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, f"{text(n, 60)} {'grobnitz' * (n % 4 == 0)}") for n in range(120)),
    (200, text(1, 58)),
    (201, text(4, 60)),
    (202, f"{text(202, 40)} {BENCHMARK_ITEM}"),
    (203, f"token = {SECRET} {text(203, 40)}"),
]


@pytest.fixture
def folder(spark, tmp_path):
    labels = create_df(
        spark, "doc_id long, toxic int", [(n, int(n % 4 == 0)) for n in range(100)]
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    create_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs, texts = documents(spark, ROWS), texts_by_doc_id(ROWS)
    dropped_ids = {
        "toxicity": range(0, 120, 4),
        "near_dedup": [200, -4],
        "decontamination": [202],
        "secret_scan": [],
    }
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_docs, docs = docs, materialize(stage(spark, docs, folder))
        texts = {
            doc_id: doc_text
            for doc_id, doc_text in texts.items()
            if doc_id not in dropped_ids[name]
        }
        assert docs.dtypes == input_docs.dtypes and sorted(
            doc_id for doc_id, *_ in collect_rows(docs)
        ) == sorted(texts)

    pieces_by_doc = group_by_prefix(
        sorted(
            collect_rows(pack(spark, docs, folder).select("doc_id", "start", "ids"))
        ),
        1,
    )
    packed_ids = {
        doc_id: [token for _, ids in pieces for token in ids]
        for (doc_id,), pieces in pieces_by_doc.items()
    }
    assert packed_ids == expected_token_ids(
        (doc_id, doc_text.replace(SECRET, "[REDACTED]"))
        for doc_id, doc_text in texts.items()
    )


def test_redacts_secrets_without_source_column(spark, folder):
    docs = documents(spark, [(1, f"token = {SECRET}")]).select("doc_id", "text")
    assert collect_rows(corpus_pipeline.hide_secrets(spark, docs, folder)) == [
        (1, "token = [REDACTED]")
    ]


def test_empty_corpus_yields_empty_output(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
