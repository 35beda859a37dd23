"""End-to-end tests that each pipeline stage's output propagates to the packed sequences."""

import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import generate_prose
from tests.llm.test_packing import assert_valid_packing
from tests.support import assert_rows


def test_stage_outputs_are_correct_and_match_full_run(spark, tmp_path):
    long_text = generate_prose(100, 30_000)
    rows = [
        *((n, generate_prose(n)) for n in range(40)),
        (40, long_text),
        (41, long_text + " more"),
        (42, generate_prose(0)),
        (42, generate_prose(0)),
    ]
    rows += [
        (None, generate_prose(101), None, None),
        (43, generate_prose(102).upper()),
        *enumerate(corpora.EDGE_CASE_TEXTS, 50),
    ]
    corpora.make_docs_from_rows(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = [spark.read.parquet(str(tmp_path / "documents.parquet"))]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], str(tmp_path)).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))

    filtered_ids, exact_deduped_ids, near_deduped_ids, mixed_ids = map(
        corpora.collect_verified_ids, results[1:5]
    )
    assert filtered_ids == [*range(43), 42, None]
    assert exact_deduped_ids == [*range(1, 43), None]
    assert near_deduped_ids == [*range(1, 41), 42, None]
    assert set(mixed_ids) < set(near_deduped_ids) and mixed_ids.count(None) > 1
    pieces = results[5].collect()
    assert_valid_packing(pieces, results[4].select("doc_id", "text").collect())
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), pieces)


@pytest.mark.parametrize(
    "texts", [[], [None, "too short"]], ids=["no rows", "only rejects"]
)
def test_output_is_empty_without_valid_documents(spark, tmp_path, texts):
    corpora.make_docs_from_texts(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
