"""Tests for source mixing: target proportions, Poisson replication counts and partition-independent ordering."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsearch.llm import queries
from shelfsearch.llm.mixing import (
    MixConfig,
    mix_sources,
    compute_sampling_rates,
    replicate,
)
from tests.llm import corpora
from tests.support import assert_rows, data_dir, collect_sorted_rows


@pytest.fixture(scope="module")
def docs(spark):
    source = (
        F.when(F.col("id") < 8000, "web")
        .when(F.col("id") < 9000, "books")
        .when(F.col("id") < 9990, None)
    )
    return spark.range(10_000).select(
        F.col("id").alias("doc_id"),
        F.lit("nine char").alias("text"),
        source.otherwise("law").alias("source"),
    )


def poisson_quantile(rate, probability):
    cumulative, count = 0.0, 0
    while (
        cumulative := cumulative
        + math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    ) <= probability:
        count += 1
    return count


def test_sampling_rates_match_target_proportions(docs):
    rates = compute_sampling_rates(
        docs, MixConfig({"web": 2, "books": 1, None: 1, "absent": 5}, epochs=2)
    )
    expected = [
        ("web", 80_000, 0.5, 1.25),
        ("books", 10_000, 0.25, 5.0),
        (None, 9900, 0.25, 500 / 99),
    ]
    assert_rows(rates, [*expected, ("law", 100, 0.0, 0.0)])
    assert_rows(
        compute_sampling_rates(docs, MixConfig(temperature=1)).select("rate"),
        [(1.0,)] * 4,
    )


def test_replication_counts_match_poisson_quantiles_at_low_and_high_rates(
    docs, no_broadcasts
):
    config = MixConfig({"web": 1, "books": 1, "law": 4}, epochs=1.2)
    rates = {"web": 0.25, "books": 2, "law": 800}
    uniform_draws = docs.selectExpr(
        "doc_id",
        "source",
        "shiftrightunsigned(xxhash64(0, doc_id, text), 11) / pow(2, 53)",
    )
    expected = [
        (doc_id, copy_no)
        for doc_id, source, draw in collect_sorted_rows(uniform_draws)
        if source in rates
        for copy_no in range(poisson_quantile(rates[source], draw))
    ]
    assert_rows(replicate(docs, config).select("row.doc_id", "copy_no"), expected)


def test_each_output_chunk_matches_target_proportions(docs):
    sources = [
        row.source
        for row in mix_sources(
            docs, MixConfig({"web": 2, "books": 1, None: 1})
        ).collect()
    ]
    assert len(sources) == pytest.approx(10_000, rel=0.04)
    for chunk in np.array_split(sources, 4):
        proportions = {
            source: count / len(chunk) for source, count in Counter(chunk).items()
        }
        assert proportions == pytest.approx(
            {"web": 0.5, "books": 0.25, None: 0.25}, abs=0.04
        )


def test_order_depends_on_seed_but_not_partitioning(docs):
    baseline = mix_sources(docs).collect()
    assert mix_sources(docs.repartition(7)).collect() == baseline
    assert mix_sources(docs, MixConfig(seed=1)).collect() != baseline


def test_preserves_columns_of_edge_case_rows(spark):
    rows = [
        (None, "no id", None, None),
        *enumerate(corpora.EDGE_CASE_TEXTS),
        (9, "twice"),
        (9, "twice"),
    ]
    copy_counts = Counter(
        corpora.collect_verified_ids(
            mix_sources(
                corpora.make_docs_from_rows(spark, rows),
                MixConfig(temperature=1, epochs=12),
            )
        )
    )
    assert copy_counts.keys() == {row[0] for row in rows} and copy_counts[9] % 2 == 0


def test_handles_empty_inputs_and_rejects_negative_weights(spark, docs):
    assert (
        corpora.collect_verified_ids(
            mix_sources(corpora.make_docs_from_texts(spark, []))
        )
        == []
    )
    assert mix_sources(docs, MixConfig({})).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, MixConfig({"web": -1}))


def test_approximately_preserves_sample_data_row_count(spark):
    texts = corpora.read_sample_texts("sf0.01")
    mixed = queries.source_mix(spark, data_dir("sf0.01")).collect()
    assert len(mixed) == pytest.approx(len(texts), rel=0.12)
    assert all(row.text == texts[row.doc_id] for row in mixed)
