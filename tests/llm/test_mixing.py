from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from ledgermill.llm.mixing import Mixture, mix_documents, plan_mix
from tests.llm.corpus import assert_same_rows, documents, edge_case_rows, generate_text

SCHEMA = "doc_id long, text string, source string"
ROUND_ROBIN_MIXTURE = Mixture((1, 2, 3))
ROWS = [
    *(
        (
            n,
            generate_text(n, 5 + n % 40),
            "hot" if n % 3 else ["B", "a", "é", "😀", "￮", None][n // 3 % 6],
        )
        for n in range(300)
    ),
    (400, "tiny source", "tiny"),
    (401, None, "wordless"),
    *((doc_id, text, "odd") for doc_id, text in edge_case_rows()),
]


def reference_mixture_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: index % 3 + 1 for index, source in enumerate(sources)
    }, {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def test_sources_meet_targets_using_full_epochs_first(spark, as_if_large):
    plan = plan_mix(documents(spark, ROWS, SCHEMA), ROUND_ROBIN_MIXTURE).collect()
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in ROWS
    ]
    assert_same_rows([row[:3] for row in plan], doc_sizes)

    source_sizes = {
        source: sum(size for _, doc_source, size in doc_sizes if doc_source == source)
        for _, source, _ in doc_sizes
    }
    for source, target in reference_mixture_targets(source_sizes).items():
        rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(
            row.copies - target // source_sizes[source] in (0, 1) and row.copies <= 3
            for row in rows
            if row.size
        )
    assert {row.copies for row in plan if row.source == "tiny"} == {3}
    assert {row.copies for row in plan if not row.size} == {0}


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    docs_df = documents(spark, ROWS, SCHEMA)
    expected = [
        (row.doc_id, row.size)
        for row in plan_mix(docs_df, ROUND_ROBIN_MIXTURE).collect()
        for _ in range(row.copies)
    ]
    mixed_rows = mix_documents(
        docs_df.repartition(7, "text"), ROUND_ROBIN_MIXTURE
    ).collect()
    assert_same_rows(
        [(row.doc_id, len(row.text.encode().split())) for row in mixed_rows], expected
    )
    assert set(mixed_rows) <= set(docs_df.collect())


def test_sampling_is_weighted_by_quality_and_excludes_unlisted_sources(spark):
    docs_df = documents(
        spark,
        [(n, "two words", "web" if n < 4000 else "other") for n in range(5000)],
        SCHEMA,
    )
    quality = lit([9.0, 1.0, float("nan"), None])[(col("doc_id") % 4).cast("int")]
    plan = (
        plan_mix(docs_df, Mixture({"web": 1}, scale=0.04), quality)
        .filter("copies > 0")
        .collect()
    )
    sample_counts = Counter((row.source, row.doc_id % 4) for row in plan)
    assert sample_counts.keys() == {("web", 0), ("web", 1)}
    assert sample_counts.total() == 200 and 165 <= sample_counts["web", 0] <= 192


def test_handles_empty_input_and_null_text(spark):
    assert (
        mix_documents(documents(spark, [], SCHEMA), ROUND_ROBIN_MIXTURE).collect() == []
    )
    assert plan_mix(
        documents(spark, [(1, None, None)], SCHEMA), ROUND_ROBIN_MIXTURE
    ).collect() == [(1, None, 0, 0, 0.0, 0, 0)]
