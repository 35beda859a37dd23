"""Search log analytics.

The logs contain duplicate rows. Rows with the same id are identical, so each operator deduplicates on the id
and only the columns it needs.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsearch.functions import text
from shelfsearch.functions.times import utc_day
from shelfsearch.operators.requests import request_words
from shelfsearch.operators.suggest import get_top_completions
from shelfsearch.plans.joins import skew_aware_join
from shelfsearch.plans.ordering import top_k
from shelfsearch.plans.scratch import materialize
from shelfsearch.plans.timelines import find_value_changes, merge_spans, with_next_event

SESSION_GAP = timedelta(minutes=30)
KEYSTROKE_ATTRIBUTION_WINDOW = timedelta(seconds=60)
TREND_DAYS = 7


def normalize_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return ``request_id``, ``columns`` and the normalized ``query`` for each distinct request that has terms."""
    deduplicated = (
        requests.filter(text.has_terms("query_text"))
        .select("request_id", "query_text", *columns)
        .distinct()
    )
    return deduplicated.withColumn("query", text.joined_terms("query_text")).drop(
        "query_text"
    )


def get_distinct_queries(requests: DataFrame) -> DataFrame:
    """Return distinct normalized queries as ``(query_id, query_text)``, keyed by their lowest request id."""
    return (
        requests.filter(text.has_terms("query_text"))
        .groupBy(text.joined_terms("query_text").alias("query_text"))
        .agg(F.min("request_id").alias("query_id"))
    )


def get_daily_top_queries(requests: DataFrame, k: int = 100) -> DataFrame:
    """Return ``(search_day, rank, query, n_requests, n_visitors)`` for the ``k`` most frequent queries per UTC day."""
    counts = (
        normalize_requests(requests, "requested_at", "visitor_id")
        .groupBy(utc_day("requested_at").alias("search_day"), "query")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("visitor_id").alias("n_visitors"),
        )
    )
    top_queries = top_k(counts, "search_day", [F.desc("n_requests"), "query"], k)
    return top_queries.select("search_day", "rank", "query", "n_requests", "n_visitors")


def find_trending_terms(requests: DataFrame, k: int = 20) -> DataFrame:
    """Return ``(search_day, rank, term, n_requests, n_before, lift)`` for each day's top ``k`` terms by lift.

    ``lift`` is the day's request count divided by the previous week's daily mean, with add-one smoothing on
    both to reduce noise.
    """
    prior_week_window = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("search_day"))
        .rangeBetween(-TREND_DAYS, -1)
    )
    daily_lift = (
        normalize_requests(requests, "requested_at")
        .select(
            utc_day("requested_at").alias("search_day"),
            F.explode(F.array_distinct(F.split("query", " "))).alias("term"),
        )
        .groupBy("search_day", "term")
        .agg(F.count("*").alias("n_requests"))
        .withColumn(
            "n_before",
            F.coalesce(F.sum("n_requests").over(prior_week_window), F.lit(0)),
        )
        .withColumn(
            "lift",
            TREND_DAYS * (F.col("n_requests") + 1) / (F.col("n_before") + TREND_DAYS),
        )
    )
    top_terms = top_k(daily_lift, "search_day", [F.desc("lift"), "term"], k)
    return top_terms.select(
        "search_day", "rank", "term", "n_requests", "n_before", "lift"
    )


def find_zero_hit_queries(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(match_mode, query_text, cause, n_requests, last_at)`` for queries with no hits.

    ``cause`` is ``no_terms``, ``verbatim`` if the normalized query would have matched, or ``unknown_terms``.
    """
    query_stats = materialize(
        requests.select("request_id", "requested_at", "match_mode", "query_text")
        .distinct()
        .fillna("", ["query_text"])
        .groupBy("match_mode", "query_text")
        .agg(
            F.min("request_id").alias("first_request"),
            F.count("*").alias("n_requests"),
            F.max("requested_at").alias("last_at"),
        )
    )
    terms = text.terms("query_text")
    searched_terms = query_stats.select(
        "first_request",
        F.lit(True).alias("was_searched"),
        F.explode(request_words()).alias("term"),
    )
    normalized_terms = query_stats.select(
        "first_request", F.lit(False), F.explode(terms)
    )
    indexed_terms = vocabulary.select("term")
    outcomes = (
        skew_aware_join(
            searched_terms.union(normalized_terms),
            indexed_terms,
            "term",
            spread_by="first_request",
            how="left_semi",
        )
        .groupBy("first_request")
        .agg(F.bool_or("was_searched").alias("has_hits"))
    )
    cause = (
        F.when(F.size(terms) == 0, "no_terms")
        .when(F.isnull("has_hits"), "unknown_terms")
        .otherwise("verbatim")
    )
    return (
        query_stats.join(outcomes, "first_request", "left")
        .filter(~F.col("has_hits").eqNullSafe(True))
        .select(
            "match_mode", "query_text", cause.alias("cause"), "n_requests", "last_at"
        )
    )


def sessionize_requests(
    requests: DataFrame, opens: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each visitor's requests into sessions, splitting on inactivity longer than ``gap``.

    Returns ``(visitor_id, started_at, ended_at, n_requests, n_opened, first_query, last_query)``, where
    ``n_opened`` counts the requests with at least one document open.
    """
    opened_requests = (
        opens.select("request_id").distinct().withColumn("n_opened", F.lit(1))
    )
    request_struct = F.struct("requested_at", "request_id", "query_text")
    spans = (
        requests.filter(F.col("visitor_id").isNotNull())
        .select("request_id", "requested_at", "visitor_id", "query_text")
        .dropDuplicates(["request_id"])
        .join(opened_requests, "request_id", "left")
        .select(
            "visitor_id",
            F.col("requested_at").alias("started_at"),
            F.col("requested_at").alias("ended_at"),
            F.lit(1).alias("n_requests"),
            F.coalesce("n_opened", F.lit(0)).alias("n_opened"),
            request_struct.alias("first_query"),
            request_struct.alias("last_query"),
        )
    )
    sessions = merge_spans(
        spans,
        "visitor_id",
        gap,
        n_requests=F.sum,
        n_opened=F.sum,
        first_query=F.min,
        last_query=F.max,
    )
    return sessions.withColumns(
        {name: F.col(name)["query_text"] for name in ("first_query", "last_query")}
    )


def count_query_reformulations(
    requests: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return ``(from_query, to_query, n_times, n_visitors)`` for changes between consecutive queries in a session."""
    visitor_requests = normalize_requests(
        requests.filter(F.col("visitor_id").isNotNull()), "visitor_id", "requested_at"
    )
    return (
        find_value_changes(
            visitor_requests, "visitor_id", "requested_at", "request_id", "query", gap
        )
        .groupBy(F.col("before").alias("from_query"), F.col("after").alias("to_query"))
        .agg(
            F.count("*").alias("n_times"),
            F.count_distinct("visitor_id").alias("n_visitors"),
        )
    )


def count_document_opens(normalized_requests: DataFrame, opens: DataFrame) -> DataFrame:
    """Return ``(query, doc, n_requests, n_opens)`` for documents opened from the ``(request_id, query)`` requests."""
    opens_per_request = materialize(
        opens.filter(F.col("request_id").isNotNull())
        .groupBy("request_id", "doc")
        .agg(F.count_distinct("open_id").alias("n_opens"))
    )
    return (
        skew_aware_join(
            opens_per_request, normalized_requests, "request_id", spread_by="doc"
        )
        .groupBy("query", "doc")
        .agg(F.count("*").alias("n_requests"), F.sum("n_opens").alias("n_opens"))
    )


def compute_query_success(requests: DataFrame, opens: DataFrame) -> DataFrame:
    """Return click-through metrics per query as ``(query, n_requests, n_opened, mean_reciprocal_rank, top_doc)``."""
    normalized_requests = materialize(normalize_requests(requests))
    best_opened_rank = F.min(F.when(F.col("hit_rank") > 0, F.col("hit_rank")))
    reciprocal_ranks = opens.groupBy("request_id").agg(
        F.coalesce(1 / best_opened_rank, F.lit(0.0)).alias("reciprocal_rank")
    )
    top_docs = (
        count_document_opens(normalized_requests, opens)
        .groupBy("query")
        .agg(F.max(F.struct("n_opens", "doc"))["doc"].alias("top_doc"))
    )
    return (
        normalized_requests.join(reciprocal_ranks, "request_id", "left")
        .groupBy("query")
        .agg(
            F.count("*").alias("n_requests"),
            F.count("reciprocal_rank").alias("n_opened"),
            F.avg(F.coalesce("reciprocal_rank", F.lit(0.0))).alias(
                "mean_reciprocal_rank"
            ),
        )
        .join(top_docs, "query", "left")
    )


def compute_open_rate_by_rank(requests: DataFrame, opens: DataFrame) -> DataFrame:
    """Return ``(match_mode, hit_rank, n_opened, open_rate)`` with the click-through rate per match mode and rank."""
    distinct_requests = materialize(
        requests.select("request_id", "match_mode").distinct()
    )
    totals = distinct_requests.groupBy("match_mode").agg(
        F.count("*").alias("n_requests")
    )
    opened_ranks = (
        opens.filter(F.col("hit_rank") > 0).select("request_id", "hit_rank").distinct()
    )
    return (
        opened_ranks.join(distinct_requests, "request_id")
        .groupBy("match_mode", "hit_rank")
        .agg(F.count("*").alias("n_opened"))
        .join(totals, "match_mode")
        .select(
            "match_mode",
            "hit_rank",
            "n_opened",
            (F.col("n_opened") / F.col("n_requests")).alias("open_rate"),
        )
    )


def compute_suggestion_success(
    keystrokes: DataFrame, requests: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Count how often a suggested completion appears in the visitor's next search, per ``stem_length``.

    ``n_keystrokes`` counts keystrokes, ``n_searched`` those followed by a search within
    ``KEYSTROKE_ATTRIBUTION_WINDOW``, and ``n_helped`` those whose next search used one of the completions.
    """
    has_visitor = F.col("visitor_id").isNotNull()
    deduplicated = (
        keystrokes.filter(has_visitor)
        .select("keystroke_id", "visitor_id", "typed_at", "prefix")
        .distinct()
    )
    with_stems = deduplicated.withColumn(
        "stem", text.partial_term("prefix")
    ).withColumnRenamed("typed_at", "at")
    keystroke_events = materialize(with_stems.drop("prefix")).filter(
        F.col("stem") != ""
    )
    search_events = (
        requests.filter(has_visitor)
        .select(
            "visitor_id", F.col("requested_at").alias("at"), "request_id", "query_text"
        )
        .distinct()
    )
    completions = (
        get_top_completions(keystroke_events, vocabulary, "term", "cf")
        .groupBy("stem")
        .agg(F.collect_list("term").alias("offered"))
    )
    with_next_search = with_next_event(
        keystroke_events,
        search_events,
        "visitor_id",
        "at",
        KEYSTROKE_ATTRIBUTION_WINDOW,
    )
    return (
        skew_aware_join(
            with_next_search, completions, "stem", spread_by="keystroke_id", how="left"
        )
        .groupBy(F.length("stem").cast("long").alias("stem_length"))
        .agg(
            F.count("*").alias("n_keystrokes"),
            F.count("next").alias("n_searched"),
            F.count_if(
                F.arrays_overlap("offered", text.terms("next.query_text"))
            ).alias("n_helped"),
        )
    )
