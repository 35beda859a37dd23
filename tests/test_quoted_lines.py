"""Test that fetching context lines uses little memory, regardless of line length or the number of hits per line."""

from itertools import groupby

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsearch.operators import snippets
from shelfsearch.operators.indexing import build_scan_index
from shelfsearch.plans import joins
from tests import samples
from tests.support import assert_rows

LONG_LINE_LENGTH = 200_000


def get_long_line_run_lengths(df: DataFrame) -> list[int]:
    """Return the length of each run of consecutive rows containing the long line within a partition."""
    rows = df.select(F.spark_partition_id(), F.octet_length("context")).collect()
    return [
        len(list(run))
        for (_, n_bytes), run in groupby(rows)
        if n_bytes == LONG_LINE_LENGTH
    ]


@pytest.mark.parametrize("allowance", [0, 2**20], ids=["shuffled", "broadcast"])
def test_consecutive_copies_of_long_line_are_bounded(
    spark, no_broadcasts, monkeypatch, allowance
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", allowance)
    doc = F.col("id").cast("string").alias("doc")
    line_no = F.lit(1).alias("line_no")
    context = F.repeat(
        F.lit("x"), F.when(F.col("id") == 0, LONG_LINE_LENGTH).otherwise(9)
    ).alias("context")
    lines = spark.range(2000).select(doc, line_no, context)
    hits = spark.range(50_000).selectExpr(
        "id AS query_id", "if(id % 50 = 0, 0, id % 2000) AS id"
    )
    run_lengths = get_long_line_run_lengths(
        snippets.with_contexts(hits.select("query_id", doc, line_no), lines)
    )
    assert sum(run_lengths) == 1000 and max(run_lengths) * LONG_LINE_LENGTH < 32 * 2**20


def test_first_lines_are_materialized_only_for_query_terms(
    spark, no_broadcasts, checkpoints
):
    docs = samples.docs(spark, {"a": "\n".join(f"word{n}" for n in range(500))})
    qterms = samples.make_df(
        spark,
        "query_id long, doc string, term string",
        [(1, "a", "word7"), (1, "a", "word9")],
    )
    assert_rows(snippets.find_first_line_numbers(qterms, docs), [(1, "a", 8)])
    assert max(table.count() for _, table in checkpoints) == 2
