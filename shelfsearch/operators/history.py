"""Point-in-time search: evaluate each logged request against the corpus as of its timestamp.

Each distinct query is evaluated once over all documents that ever existed. For each request, the hits that were
absent at request time are then subtracted, and the top remaining hit is selected.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsearch.operators.bitmaps import BLOCK_MEMBERS, hits_in_blocks
from shelfsearch.operators.bulk_search import DEEPENING, SplitQueries
from shelfsearch.operators.requests import numbered_bags, request_bag
from shelfsearch.plans.joins import skew_aware_join, broadcast_if_small
from shelfsearch.plans.ordering import add_running_sums
from shelfsearch.plans.scratch import (
    materialize,
    materialize_with_metric,
    get_measured_size,
)

# Number of top hits initially fetched per query. More are fetched only if all were absent at request time.
FIRST_PAGE_SIZE = 8
# A change row is joined to its document's postings, so it counts as this many requests when sizing timeline blocks.
_CHANGE_ROW_SIZE = 128


def build_validity_intervals(arrivals: DataFrame, removals: DataFrame) -> DataFrame:
    """Return ``(doc, arrived_at, left_at)`` for documents that were not always present. A null bound is open-ended.

    ``arrivals`` is ``(doc, arrived_at)``. The first removal at or after its arrival removes a document permanently.
    """
    arrivals = materialize(arrivals)
    is_effective = F.coalesce(F.col("requested_at") >= F.col("arrived_at"), F.lit(True))
    effective_removals = skew_aware_join(
        removals, arrivals, "doc", spread_by="requested_at"
    ).filter(is_effective)
    first_removals = effective_removals.groupBy("doc").agg(
        F.min("requested_at").alias("left_at")
    )
    intervals = arrivals.join(broadcast_if_small(first_removals), "doc", "left")
    return materialize(intervals.dropna(how="all", subset=["arrived_at", "left_at"]))


def search_as_of(
    postings: DataFrame,
    intervals: DataFrame,
    requests: DataFrame,
    dealt_by_doc: bool = False,
) -> DataFrame:
    """Return ``(request_id, n_hits, top_doc, top_score)`` over the documents present at each ``requested_at``.

    ``postings`` must cover every document, and ``intervals`` comes from ``build_validity_intervals``. Changes with
    the same timestamp as a request are visible to it. Set ``dealt_by_doc`` to skip a shuffle if the postings are
    already partitioned by document.
    """
    request_bags = requests.select("request_id", "requested_at", request_bag())
    bags, query_terms = numbered_bags(request_bags)
    queries = SplitQueries(postings, query_terms, dealt_by_doc)
    query_stats = bags.join(queries.counts(), "query_id", "left").join(
        queries.blend_of, "query_id", "left"
    )
    enriched_requests = materialize(
        skew_aware_join(
            request_bags.distinct(), query_stats, "bag", spread_by="request_id"
        ).drop("bag")
    )
    hit_counts = enriched_requests.join(
        _count_absent_hits(queries, intervals, enriched_requests), "request_id", "left"
    )
    hit_counts = hit_counts.withColumn(
        "n_hits", F.zeroifnull("n_hits") - F.zeroifnull("n_absent")
    )
    top_hits = _get_top_hits(queries, intervals, FIRST_PAGE_SIZE)
    resolved, unresolved = _resolve_by_first_hit(
        hit_counts.drop("blend_id", "n_absent"), top_hits
    )
    best_per_request = _find_best_present_hit(
        queries, intervals, unresolved.filter(F.col("n_hits") > 0), top_hits
    )
    return resolved.unionByName(
        unresolved.join(best_per_request, "request_id", "left")
    ).select(
        "request_id",
        "n_hits",
        F.col("top.doc").alias("top_doc"),
        F.col("top.score").alias("top_score"),
    )


def _count_absent_hits(
    queries: SplitQueries, intervals: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return ``(request_id, n_absent)``: the number of common-term and rare-term hits absent at request time."""
    partial_counts = _count_absent_common_term_hits(queries, intervals, requests).union(
        _count_absent_rare_term_hits(queries, intervals, requests)
    )
    return (
        partial_counts.filter(F.col("n_absent") != 0)
        .groupBy("request_id")
        .agg(F.sum("n_absent").alias("n_absent"))
    )


def _count_absent_common_term_hits(
    queries: SplitQueries, intervals: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return ``(request_id, n_absent)`` for the hits that match each request's common terms.

    All common-term sets share two timelines: arrivals in descending time order and removals in ascending order.
    On either, documents that sort before a request were absent at request time. Their hits are counted with bitmaps,
    over the request's own timeline block and all preceding blocks.
    """

    def stack_timelines(arrival: Column, removal: Column) -> Column:
        return F.stack(F.lit(2), F.lit(0), -arrival, F.lit(1), removal).alias(
            "timeline", "at"
        )

    # Treat a request with a null timestamp as earlier than every change.
    request_time = F.coalesce(F.unix_micros("requested_at"), F.lit(-(2**62)))
    is_change = F.isnull("request_id")
    change_events = intervals.distinct().select(
        "doc", stack_timelines(F.unix_micros("arrived_at"), F.unix_micros("left_at"))
    )
    request_events = requests.select(
        "request_id",
        F.col("blend_id").alias("query_id"),
        stack_timelines(request_time + 1, request_time),
    )
    events = change_events.dropna().unionByName(
        request_events.dropna(), allowMissingColumns=True
    )
    row_weight = F.when(is_change, _CHANGE_ROW_SIZE).otherwise(1)
    block = 2 * F.floor(F.col("place") / (BLOCK_MEMBERS * _CHANGE_ROW_SIZE)) + F.col(
        "timeline"
    )
    positioned = add_running_sums(
        events, ["timeline"], ["at", "request_id", "doc"], place=row_weight
    )
    positioned = materialize(
        positioned.select(
            block.alias("block"), "place", "doc", "request_id", "query_id"
        )
    )

    blocks = materialize(positioned.select("block").distinct())
    changed_docs = positioned.filter(is_change).select(
        "doc", "block", F.col("place").alias("member")
    )
    members = skew_aware_join(
        queries.postings, changed_docs, "doc", spread_by="term"
    ).select("block", "term", "member")
    request_cutoffs = positioned.filter(~is_change).select(
        "block", "query_id", "request_id", F.col("place").alias("last")
    )
    block_queries = queries.blend_terms.crossJoin(F.broadcast(blocks)).unionByName(
        request_cutoffs, allowMissingColumns=True
    )
    block_counts = materialize(
        hits_in_blocks(members, block_queries, max(1, get_measured_size(blocks).n_rows))
    )

    running_hits = F.sum("n_hits").over(
        Window.partitionBy("query_id", F.col("block") % 2).orderBy("block")
    )
    prefix_sums = block_counts.filter(F.isnull("last")).select(
        "query_id", "block", (running_hits - F.col("n_hits")).alias("n_before")
    )
    joined = block_counts.dropna(subset="last").join(
        broadcast_if_small(prefix_sums), ["query_id", "block"]
    )
    return joined.select(
        "request_id", (F.col("n_before") + F.col("n_hits")).alias("n_absent")
    )


def _count_absent_rare_term_hits(
    queries: SplitQueries, intervals: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return ``(request_id, n_absent)`` for the hits that match only rare terms, using one timeline per query."""

    def build_event(event_time: Column, condition: Column, is_removal: bool) -> Column:
        return F.when(
            condition, F.struct(event_time.alias("at"), F.lit(is_removal).alias("goes"))
        )

    rare_only_hits = skew_aware_join(
        queries.rare_hits.filter("lacks_blend"), intervals, "doc", spread_by="query_id"
    )
    arrived_at = F.col("arrived_at")
    left_at = F.col("left_at")
    # A document is absent until it arrives. Model this as a removal with a null timestamp, which sorts first.
    change_events = F.array(
        build_event(
            F.lit(None).cast("timestamp"), arrived_at.isNotNull(), is_removal=True
        ),
        build_event(arrived_at, arrived_at.isNotNull(), is_removal=False),
        build_event(left_at, left_at.isNotNull(), is_removal=True),
    )
    request_events = requests.select(
        "query_id", F.col("requested_at").alias("at"), "request_id"
    )
    events = rare_only_hits.select(
        "query_id", F.inline(F.array_compact(change_events))
    ).unionByName(request_events, allowMissingColumns=True)
    increments = {
        "gone": F.zeroifnull(F.col("goes").cast("int")),
        "come": F.zeroifnull((~F.col("goes")).cast("int")),
    }
    running_totals = add_running_sums(
        events, ["query_id"], ["at", "request_id"], **increments
    ).filter(F.col("request_id").isNotNull())
    return running_totals.select(
        "request_id", (F.col("gone") - F.col("come")).alias("n_absent")
    )


def _get_top_hits(
    queries: SplitQueries, intervals: DataFrame, k: int, only: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` hits per query, joined with their documents' validity intervals."""
    return materialize(
        skew_aware_join(
            queries.ranked(k, only), intervals, "doc", spread_by="query_id", how="left"
        )
    )


def _hit_if_present() -> Column:
    request_time = F.col("requested_at")
    is_absent = F.coalesce(
        (F.col("arrived_at") > request_time) | (F.col("left_at") <= request_time),
        F.lit(False),
    )
    return F.when(~is_absent, F.struct("score", "doc"))


def _resolve_by_first_hit(
    hit_counts: DataFrame, top_hits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split requests into resolved (no hits, or the rank 1 hit was present and becomes ``top``) and unresolved.

    Only unresolved rows need a per-request aggregation and join. They include rows with a null or duplicate ID.
    """
    has_unique_id = F.count("request_id").over(Window.partitionBy("request_id")) == 1
    hit_counts = materialize(hit_counts.withColumn("has_own_id", has_unique_id))
    first_hits = top_hits.filter(F.col("rank") == 1).dropDuplicates(["query_id"])
    candidates = skew_aware_join(
        hit_counts, first_hits, "query_id", spread_by="request_id", how="left"
    )
    has_hits = F.col("n_hits") > 0
    results = materialize(
        candidates.select(
            *hit_counts.columns, F.when(has_hits, _hit_if_present()).alias("top")
        )
    )
    is_resolved = F.col("has_own_id") & (~has_hits | F.isnotnull("top"))
    return results.filter(is_resolved).drop("has_own_id"), results.filter(
        ~is_resolved
    ).drop("has_own_id", "top")


def _find_best_present_hit(
    queries: SplitQueries, intervals: DataFrame, pending: DataFrame, top_hits: DataFrame
) -> DataFrame:
    """Return ``(request_id, top)``, searching past ``top_hits`` if needed. Each request must have a present hit."""
    resolved_batches, k = [], FIRST_PAGE_SIZE
    while True:
        candidates = skew_aware_join(
            pending, top_hits, "query_id", spread_by="request_id"
        )
        best_per_request = candidates.groupBy(
            "request_id", "requested_at", "query_id"
        ).agg(F.max(_hit_if_present()).alias("top"))
        best_per_request, n_pending = materialize_with_metric(
            best_per_request, F.count_if(F.isnull("top"))
        )
        resolved_batches.append(best_per_request.select("request_id", "top").dropna())
        if not n_pending:
            return reduce(DataFrame.union, resolved_batches)
        pending = best_per_request.filter(F.isnull("top")).drop("top")
        k = k * DEEPENING
        top_hits = _get_top_hits(queries, intervals, k, only=pending)
