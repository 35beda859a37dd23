"""Test that the skew-handling plans match naive results and balance the work across tasks."""

import random
from datetime import timedelta
from itertools import accumulate, chain, pairwise
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsearch.operators.click_graph import document_authority
from shelfsearch.plans import ordering, scratch, sizing
from shelfsearch.plans.graphs import connected_components, page_rank
from shelfsearch.plans.joins import skew_aware_join
from shelfsearch.plans.ordering import concat_ordered_items, add_running_sums
from shelfsearch.plans.timelines import find_value_changes, merge_spans, with_next_event
from shelfsearch.session import override_settings
from tests import samples
from tests.samples import timestamp_at, naive_timestamp_at
from tests.support import assert_rows, get_executed_plan, collect_sorted_rows


@pytest.fixture
def many_tasks(spark):
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join_and_balances_partitions(
    spark, no_broadcasts, many_tasks, how
):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    left = spark.range(6000).withColumn("key", key)
    right = spark.range(3000).select(
        F.col("id").alias("value"), F.expr("int(greatest(id - 20, 0)) AS key")
    )
    joined = skew_aware_join(left, right, "key", spread_by="id", how=how)
    assert_rows(joined, collect_sorted_rows(left.join(right, "key", how)))
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_broadcast_threshold_uses_uncompressed_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 100_000)
    wide_column = F.array(F.struct(F.repeat(F.lit("x"), 5000)))
    spark.range(100).select(wide_column.alias("wide")).write.parquet(
        str(tmp_path / "t")
    )
    df = spark.read.parquet(str(tmp_path / "t"))
    assert sizing.estimate_bytes(df) < 100_000
    assert not sizing.fits_broadcast(scratch.materialize(df))
    assert sizing.fits_broadcast(scratch.materialize(df.limit(10)))


def test_sizes_are_measured_when_observation_times_out(spark, monkeypatch):
    observed_size = scratch.get_measured_size(scratch.materialize(spark.range(5)))
    monkeypatch.setattr(scratch, "_OBSERVATION_WAIT_SECONDS", 0)
    df, total = scratch.materialize_with_metric(spark.range(5), F.sum("id"))
    assert (scratch.get_measured_size(df), total) == (observed_size, 10)


def test_cluster_requires_shared_checkpoint_directory():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_scratch_folder(cluster, "table")


def test_running_sums_and_ordered_lists_continue_across_slices(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 100)
    rng = random.Random(3)
    sizes = {"a": 1, "hot": 900, "z": 80, None: 300}
    groups = {
        name: sorted(rng.sample(range(9999), size)) for name, size in sizes.items()
    }
    df = samples.make_df(
        spark,
        "name string, n long",
        [(name, n) for name in groups for n in groups[name][::-1]],
    )
    expected = [
        (name, n, rank, total)
        for name, values in groups.items()
        for rank, (n, total) in enumerate(zip(values, accumulate(values)), 1)
    ]
    assert_rows(
        add_running_sums(df, ["name"], ["n"], rank=F.lit(1), total=F.col("n")), expected
    )
    expected_descending = [
        (name, n, len(groups[name]) + 1 - rank) for name, n, rank, _ in expected
    ]
    assert_rows(
        add_running_sums(df, ["name"], ["n"], descending=True, rank=F.lit(1)),
        expected_descending,
    )
    expected_lists = [
        (name, len(values), ",".join(map(str, values)))
        for name, values in groups.items()
    ]
    assert_rows(
        concat_ordered_items(df, "name", "n", F.col("n").cast("string"), ","),
        expected_lists,
    )
    chunks = collect_sorted_rows(
        concat_ordered_items(
            df, "name", "n", F.col("n").cast("string"), ",", whole=False
        )
    )
    hot_key_chunks = sorted(
        [int(n) for n in items.split(",")] for name, _, items in chunks if name == "hot"
    )
    assert (
        max(map(len, hot_key_chunks)) < 300
        and list(chain(*hot_key_chunks)) == groups["hot"]
    )


def test_sorting_uses_one_shuffle_with_or_without_slices(spark, monkeypatch):
    df = scratch.materialize(spark.range(1000).withColumn("name", F.col("id") % 50))
    assert (
        get_executed_plan(add_running_sums(df, ["name"], ["id"], rank=F.lit(1))).count(
            "Exchange"
        )
        == 1
    )
    assert (
        get_executed_plan(
            concat_ordered_items(df, "name", "id", F.lit("x"), ",")
        ).count("Exchange")
        == 1
    )

    plans, checkpoint = [], scratch.checkpoint
    monkeypatch.setattr(ordering, "SLICE_ROWS", 100)
    assert (
        get_executed_plan(
            concat_ordered_items(df, "name", "id", F.lit("x"), ",")
        ).count("Exchange hash")
        == 1
    )
    monkeypatch.setattr(
        scratch,
        "checkpoint",
        lambda table: plans.append(get_executed_plan(table)) or checkpoint(table),
    )
    add_running_sums(df, ["name"], ["id"], rank=F.lit(1))
    assert "".join(plans).count("partitioning(") == 1


def test_merge_spans_handles_nested_spans(spark):
    rows = [
        (1, timestamp_at(start), timestamp_at(end), 1)
        for start, end in [(0, 100), (30, 30), (110, 110), (120.000001, 121)]
    ]
    spans = samples.make_df(
        spark, "key long, started_at timestamp, ended_at timestamp, n long", rows
    )
    merged = merge_spans(spans, "key", timedelta(seconds=10), n=F.sum)
    assert_rows(
        merged,
        [
            (1, naive_timestamp_at(0), naive_timestamp_at(110), 3),
            (1, naive_timestamp_at(120.000001), naive_timestamp_at(121), 1),
        ],
    )


def test_value_changes_and_next_events_are_found_across_time_buckets(spark):
    rng = random.Random(4)
    max_gap = timedelta(seconds=700)
    events = sorted(
        (rng.randrange(2), 100 * rng.randrange(500), n, rng.choice("abc"))
        for n in range(300)
    )
    event_rows = [(key, timestamp_at(time), *rest) for key, time, *rest in events]
    events_df = samples.make_df(
        spark, "key long, at timestamp, n long, value string", event_rows
    )

    pairs_within_gap = [
        (a, b) for a, b in pairwise(events) if a[0] == b[0] and b[1] - a[1] <= 700
    ]
    expected_changes = [(a[0], a[3], b[3]) for a, b in pairs_within_gap if a[3] != b[3]]
    assert_rows(
        find_value_changes(events_df, "key", "at", "n", "value", max_gap),
        expected_changes,
    )

    times = range(0, 50_000, 150)
    times_df = samples.make_df(
        spark, "key long, at timestamp", [(1, timestamp_at(time)) for time in times]
    )
    next_ids = [
        next((n for key, t, n, _ in events if key == 1 and 0 <= t - time <= 700), None)
        for time in times
    ]
    actual = with_next_event(times_df, events_df, "key", "at", max_gap).select(
        "at", "next.n"
    )
    assert_rows(actual, zip(map(naive_timestamp_at, times), next_ids))


def test_connected_components_of_chain_and_star_split_across_tasks(
    spark, no_broadcasts
):
    groups = [
        [f"chain{n}" for n in range(400)],
        [f"star{n}" for n in range(200)],
        ["loop"],
    ]
    edges = [
        *pairwise(groups[0]),
        *(("star0", node) for node in groups[1]),
        ("loop", "loop"),
    ]
    random.Random(5).shuffle(edges)
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        labels = connected_components(
            samples.make_df(spark, "source string, target string", edges),
            chunk_edges=30,
        )
    members = (
        labels.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_rows(members, [(sorted(group),) for group in groups])
    assert (
        sizing.estimate_bytes(labels) < 10**500
    ), "size estimates must not compound from step to step"


def test_document_authority_matches_power_iteration(spark, awkward_dir):
    tables = samples.make_edge_case_tables()
    doc_ids = {book[0]: i for i, book in enumerate(tables["books"])}
    opens = sorted(
        {
            (user, time, n, doc)
            for n, time, user, _, doc, _ in tables["result_opens"]
            if user and doc in doc_ids
        }
    )
    transitions = np.zeros((len(doc_ids), len(doc_ids)))
    for a, b in pairwise(opens):
        if a[0] == b[0] and a[3] != b[3] and b[1] - a[1] <= timedelta(minutes=30):
            transitions[doc_ids[a[3]], doc_ids[b[3]]] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    expected = np.full(len(doc_ids), 1 / len(doc_ids))
    for _ in range(20):
        expected = 0.15 / len(doc_ids) + 0.85 * expected @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )

    books, click_log = (
        spark.read.parquet(f"{awkward_dir}/{name}.parquet")
        for name in ("books", "result_opens")
    )
    assert_rows(document_authority(books, click_log), zip(doc_ids, expected.tolist()))


def test_lists_are_formatted_after_shuffle_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(sizing, "FULL_TASK_BYTES", 1000)
    df = scratch.materialize(spark.range(1000).withColumn("name", F.col("id") % 50))
    lists = concat_ordered_items(df, "name", "id", F.hex("id"), ",")
    post_shuffle, pre_shuffle = get_executed_plan(lists).split("Exchange")
    assert (
        "hex(" in post_shuffle
        and "hex(" not in pre_shuffle
        and "collect_list" not in pre_shuffle
    )
    assert lists.rdd.getNumPartitions() == scratch.get_measured_size(df).n_bytes / 1000
    assert_rows(
        lists,
        [
            (name, 20, ",".join(f"{n:X}" for n in range(name, 1000, 50)))
            for name in range(50)
        ],
    )


def test_slice_assignment_avoids_interpreted_lambda_functions(
    spark, monkeypatch, checkpoints
):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 100)
    df = spark.range(1000).withColumn(
        "name", F.struct((F.col("id") % 2).alias("parity"))
    )
    ranked = add_running_sums(df, ["name"], ["id"], rank=F.lit(1))
    assert_rows(ranked.select("id", "rank"), [(n, n // 2 + 1) for n in range(1000)])
    [plan] = [plan for plan, table in checkpoints if "_slice" in table.columns]
    assert "lambdafunction" not in plan


def test_long_lists_are_checkpointed_and_shuffled_before_formatting(
    spark, monkeypatch, checkpoints
):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 100)
    lists = concat_ordered_items(
        spark.range(1000).withColumn("name", F.col("id") % 2),
        "name",
        "id",
        F.hex("id"),
        ",",
    )
    assert_rows(
        lists,
        [
            (name, 500, ",".join(f"{n:X}" for n in range(name, 1000, 2)))
            for name in range(2)
        ],
    )
    assert not any("hex(" in plan for plan, _ in checkpoints)


def test_page_rank_does_not_broadcast_small_ranks_every_iteration(
    spark, monkeypatch, checkpoints
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 5000)
    links = sorted(
        {(n, n * n % 100) for n in range(1, 90)} | {(0, n) for n in range(1, 100)}
    )
    edges = samples.make_df(spark, "source long, target long", links).withColumn(
        "weight", F.lit(1)
    )
    transitions = np.zeros((100, 100))
    ranks = np.full(100, 0.01)
    transitions[tuple(zip(*links))] = transitions[90:] = 1
    for _ in range(3):
        ranks = 0.0015 + 0.85 * ranks @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )
    assert_rows(
        page_rank(spark.range(100).toDF("node"), edges, 3, 0.85),
        enumerate(ranks.tolist()),
    )
    plans = [plan for plan, table in checkpoints if "received" in table.columns]
    assert ["SortMergeJoin" in plan for plan in plans[-2:]] == [True, True]
