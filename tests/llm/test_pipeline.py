"""Test the corpus pipeline end to end. The email address in the texts is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from pulselake.sources.scratch import materialize
from tests.llm.samples import documents, build_edge_case_rows, generate_text


def test_each_stage_produces_expected_output(spark, tmp_path, scalable_writes):
    valid_rows = [
        (n, f"{generate_text(n, 40)}\nSubscribe to our newsletter", "ab"[n % 2])
        for n in range(30)
    ]
    rows = [
        *valid_rows,
        (30, "too short", "a"),
        (31, generate_text(3, 40), "a"),
        (32, f"{generate_text(32, 40)} kim@example.org", "a"),
    ]
    docs, stage_outputs = documents(spark, rows), []
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(docs.collect())
    cleaned, deduplicated, masked, mixed, packed = stage_outputs

    assert {row.doc_id: row.text for row in cleaned} == {
        n: generate_text(n, 40) for n in range(30)
    } | {n: rows[n][1] for n in (31, 32)}
    assert {row.doc_id for row in deduplicated} == {*range(30), 32}
    assert [row.text for row in set(masked) - set(deduplicated)] == [
        f"{generate_text(32, 40)} [EMAIL]"
    ]
    assert set(mixed) <= set(masked) and len(mixed) in (46, 47)
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)
    assert sorted(
        row[:5] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ) == sorted(row[:5] for row in packed)


@pytest.mark.parametrize("rows", [build_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_all_columns(spark, stage, rows):
    docs = documents(spark, rows, clashing=True)
    result = stage(spark, docs, "unused")
    output_rows = result.collect()
    assert (
        result.dtypes == docs.dtypes
        and set(output_rows) <= set(docs.collect())
        and bool(output_rows) == bool(rows)
    )
