"""Tests for the corpus directory reports and the pipeline. The secret and PII in this file are fake test data."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from ledgermill.llm import queries
from ledgermill.llm.credentials import PLACEHOLDER
from ledgermill.workspace import materialize
from tests.llm.corpus import assert_same_rows, documents, edge_case_rows, generate_text
from tests.llm.test_packing import (
    reference_chunks,
    get_sequence_lengths,
    tokenizer_file,
)
from tests.support import get_query_plan, sample_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PII_SECRET_LICENSE_TEXT = (
    "é token=0123456789abcdef for a@b.cd released under the MIT License"
)
TEXTS = {
    1: generate_text(1, 200),
    2: generate_text(1, 205),
    3: "too short",
    4: f"{PII_SECRET_LICENSE_TEXT} {generate_text(4, 40)}",
    5: "again " * 50,
}
ROWS = [
    (
        doc_id,
        text,
        text and "xx",
        "web" if doc_id in TEXTS else None,
        text and len(text) or 0,
    )
    for doc_id, text in [*TEXTS.items(), *edge_case_rows()]
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS, SCHEMA).write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            queries.secret_scan,
            (1, 0, 1, sha256("assign:2:24,hex:8:24"), "assign:2:24,hex:8:24"),
        ),
        (
            queries.personal_data_scan,
            (1, 0, 0, 0, sha256("email:29:35"), "email:29:35"),
        ),
        (queries.license_scan, (52, 1, 10, 10, "mit", "mit", 1.0)),
        (queries.quality_rules, (49, len(TEXTS[4]) - 48, 0, 0, 0, False, True)),
    ],
)
def test_scan_reports_every_row_without_python_udfs(spark, corpus, query, expected):
    report_df = query(spark, corpus)
    rows = report_df.collect()
    assert len(rows) == len(ROWS)
    assert [row[1 : len(expected) + 1] for row in rows if row.doc_id == 4] == [expected]
    assert not any(
        node in get_query_plan(report_df) for node in ("Python", "Pandas", "Arrow")
    )


def test_repeat_removal_reports_duplicate_prefix(spark, corpus):
    prefix_length = len(TEXTS[1])
    total_length = len(TEXTS[2])
    assert (
        2,
        total_length,
        prefix_length,
        1,
        sha256(TEXTS[2][prefix_length:]),
    ) in queries.repeat_removal(spark, corpus).collect()


def test_language_id_accuracy_on_held_out_sample(spark):
    data_dir = sample_dir("sf0.01")
    rows = (
        queries.language_id(spark, data_dir)
        .join(queries.read_documents(spark, data_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_each_pipeline_stage_produces_expected_output(spark, corpus):
    tokenizer_file()
    stage_dfs = [queries.read_documents(spark, corpus)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, redacted, mixed, packed = (
        df.collect() for df in stage_dfs[1:]
    )

    assert_same_rows(
        [row[:1] for row in filtered], zip([1, 2, 4, 9005, 9010, 9010, 9010, None])
    )
    assert_same_rows(
        [row[:1] for row in deduplicated], zip([1, 4, 9005, 9010, 9010, None])
    )
    masked_text = TEXTS[4].replace("token=0123456789abcdef", PLACEHOLDER)
    assert [(row.text, row.n_chars) for row in set(redacted) - set(deduplicated)] == [
        (masked_text, len(masked_text))
    ]
    assert_same_rows([row[:1] for row in mixed if row.source == "web"], zip([1, 4] * 3))
    expected_chunks = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(row[:2] for row in mixed)
    ]
    assert_same_rows([row[:5] for row in packed], expected_chunks)
    assert max(map(sum, get_sequence_lengths(packed))) <= 2048


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    tokenizer_file()
    documents(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
