"""Click graph analysis: document authority and query clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsearch.operators.search_log import (
    SESSION_GAP,
    count_document_opens,
    normalize_requests,
)
from shelfsearch.plans.graphs import connected_components, page_rank
from shelfsearch.plans.joins import skew_aware_join
from shelfsearch.plans.scratch import materialize
from shelfsearch.plans.timelines import find_value_changes

# Node ID prefixes that prevent collisions between a query and a document with the same name.
_QUERY, _DOC = "q", "d"


def document_authority(
    docs: DataFrame, opens: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(doc, authority)``, the PageRank over document-to-document transitions within visitor sessions."""
    visitor_opens = (
        opens.filter(F.col("visitor_id").isNotNull())
        .select("open_id", "opened_at", "visitor_id", "doc")
        .distinct()
    )
    valid_opens = materialize(
        skew_aware_join(
            visitor_opens,
            docs.select("doc"),
            "doc",
            spread_by="open_id",
            how="left_semi",
        )
    )
    transitions = (
        find_value_changes(
            valid_opens, "visitor_id", "opened_at", "open_id", "doc", SESSION_GAP
        )
        .groupBy(F.col("before").alias("source"), F.col("after").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(
        docs.select(F.col("doc").alias("node")), transitions, iterations, damping
    ).toDF("doc", "authority")


def query_groups(
    requests: DataFrame, opens: DataFrame, min_requests: int = 2
) -> DataFrame:
    """Return ``(query, group_query, n_queries, n_docs)``, grouping queries by connected component of the click graph.

    A query is linked to a document if at least ``min_requests`` of its requests opened it. Each group is labelled
    with its lexicographically smallest query.
    """
    links = count_document_opens(normalize_requests(requests), opens).filter(
        F.col("n_requests") >= min_requests
    )
    edges = links.select(
        F.concat(F.lit(_QUERY), "query").alias("source"),
        F.concat(F.lit(_DOC), "doc").alias("target"),
    )
    query = F.when(
        F.col("node").startswith(_QUERY), F.substr("node", F.lit(len(_QUERY) + 1))
    )
    members = materialize(
        connected_components(edges).select("component", query.alias("query"))
    )
    groups = members.groupBy("component").agg(
        F.min("query").alias("group_query"),
        F.count("query").alias("n_queries"),
        F.count_if(F.isnull("query")).alias("n_docs"),
    )
    return skew_aware_join(
        members.dropna(), groups, "component", spread_by="query"
    ).drop("component")
