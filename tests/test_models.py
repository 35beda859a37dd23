"""Test that the models recover known structure in synthetic books and generalize to held-out data."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsearch.models import features, latent, shelves, topics
from shelfsearch.operators.indexing import compute_term_frequency, build_scan_index
from shelfsearch.operators.scoring import extract_query_terms
from shelfsearch.operators.search import batch_search
from shelfsearch.queries import keyword_search, learning
from shelfsearch.sources.keyed import lookup_table
from shelfsearch.sources.tables import read_books, read_table
from tests import brute_force, samples
from tests.support import assert_rows, data_dir, collect_sorted_rows

THEMES = ("sea", "farm", "court")
TEXTS_WITHOUT_TERMS = {"null": None, "marks": "?!"}


def get_theme(name):
    return name.rstrip("0123456789")


@pytest.fixture(scope="module")
def themed():
    """Generate books named after their theme, each mixing common and theme-specific words."""
    rng = random.Random(6)

    def sample_word(theme):
        return (
            f"{theme}{rng.randrange(150)}"
            if rng.random() < 0.6
            else f"common{rng.randrange(10)}"
        )

    return {
        f"{theme}{n}": " ".join(sample_word(theme) for _ in range(60))
        for theme in THEMES
        for n in range(40)
    }


def test_clusters_match_themes(spark, themed):
    shuffled_copy = {"sea99": " ".join(sorted(themed["sea0"].upper().split()))}
    clusters = dict(
        collect_sorted_rows(
            latent.cluster_documents(
                samples.docs(spark, themed | shuffled_copy | TEXTS_WITHOUT_TERMS), k=3
            )
        )
    )
    assert clusters.keys() == (themed | shuffled_copy).keys()
    assert len({(get_theme(doc), cluster) for doc, cluster in clusters.items()}) == 3
    assert set(clusters.values()) == {0, 1, 2}


def test_semantic_search_matches_theme_without_shared_terms(spark, themed):
    query_texts = ("Sea1", "farm2 common1 unknown", "unknown", None)
    index = build_scan_index(samples.docs(spark, themed))
    results = collect_sorted_rows(
        latent.semantic_search(index, samples.queries(spark, *query_texts), k=30)
    )
    assert [row[:2] for row in results] == [
        (query, rank) for query in (1, 2) for rank in range(1, 31)
    ]
    for query, _, doc, _, shares_term in results:
        assert get_theme(doc) == THEMES[query - 1]
        assert shares_term == bool(
            {*brute_force.tokenize(query_texts[query - 1])} & {*themed[doc].split()}
        )
    assert not all(row[-1] for row in results)


def test_semantic_search_has_high_recall_against_exact_cosine_search(spark):
    books = read_books(spark, data_dir("sf0.1"))
    queries = read_table(spark, data_dir("sf0.1"), "saved_queries")
    index = build_scan_index(books)
    embeddings = latent.embed_documents(books)
    names, vectors = zip(*collect_sorted_rows(embeddings))
    vectors = np.array(vectors)
    qterms = extract_query_terms(queries)
    query_vectors = collect_sorted_rows(
        latent.embed_queries(
            embeddings, lookup_table(index.postings, "term", qterms), qterms
        )
    )
    cosines = {
        query: vectors @ vector / np.linalg.norm(vector)
        for query, vector in query_vectors
    }
    hits = collect_sorted_rows(latent.semantic_search(index, queries))
    assert [row[3] for row in hits] == pytest.approx(
        [cosines[row[0]][names.index(row[2])] for row in hits], abs=1e-6
    )
    top_k_thresholds = {
        query: np.sort(scores)[-100] - 1e-6 for query, scores in cosines.items()
    }
    assert sum(row[3] >= top_k_thresholds[row[0]] for row in hits) >= 0.9 * 100 * len(
        query_vectors
    )


def test_semantic_search_finds_top_k_beyond_nearest_cells(spark):
    """Random documents have no themes, so each query's nearest neighbours are spread over many cells."""
    rng = random.Random(9)
    docs = samples.docs(
        spark,
        {
            f"d{n}": " ".join(f"w{rng.randrange(300)}" for _ in range(12))
            for n in range(3000)
        },
    )
    index = build_scan_index(docs)
    queries = samples.queries(
        spark, *(f"w{n} w{n + 100} w{n + 200}" for n in range(20))
    )
    embeddings = latent.embed_documents(docs)
    qterms = extract_query_terms(queries)
    vectors = np.array([vector for _, vector in collect_sorted_rows(embeddings)])
    query_vectors = collect_sorted_rows(
        latent.embed_queries(
            embeddings, lookup_table(index.postings, "term", qterms), qterms
        )
    )
    top_cosines = [
        np.sort(vectors @ vector / np.linalg.norm(vector))[::-1][:50]
        for _, vector in query_vectors
    ]
    hits = collect_sorted_rows(latent.semantic_search(index, queries, k=50))
    assert [row[3] for row in hits] == pytest.approx(
        np.concatenate(top_cosines).tolist(), abs=1e-6
    )


def test_rare_term_themes_are_detected_among_many_frequent_terms(spark):
    rng = random.Random(7)
    filler = " ".join(f"filler{n}" for n in range(9000))
    texts = {f"filler{n}": filler for n in range(30)}
    for theme in THEMES[:2]:
        texts |= {
            f"{theme}{n}": " ".join(
                f"{theme}{word}" for word in rng.sample(range(50), 20)
            )
            for n in range(30)
        }
    docs = samples.docs(spark, texts)
    clusters = {
        (get_theme(doc), cluster)
        for doc, cluster in collect_sorted_rows(latent.cluster_documents(docs, k=3))
    }
    assert sorted(cluster for _, cluster in clusters) == [0, 1, 2]
    hits = collect_sorted_rows(
        latent.semantic_search(
            build_scan_index(docs), samples.queries(spark, "farm3"), k=25
        )
    )
    assert [get_theme(row[2]) for row in hits] == ["farm"] * 25


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_topics_match_themes(spark, themed, n_partitions):
    docs = samples.docs(
        spark, themed | TEXTS_WITHOUT_TERMS | {"plain": "common1"}
    ).repartition(n_partitions)
    model = topics.fit_topics(docs, k=3)
    topic_themes = {
        topic: {get_theme(term) for term in terms.split()}
        for topic, terms in collect_sorted_rows(model.leading_terms)
    }
    assert sorted(map(sorted, topic_themes.values())) == sorted(
        [theme] for theme in THEMES
    )
    assert_rows(
        model.mixes.groupBy("doc").sum("share"),
        [(doc, 1.0) for doc in [*themed, "plain"]],
    )
    main_topics = collect_sorted_rows(model.mixes.filter("share > 0.5"))
    assert {doc: topic_themes[topic] for doc, topic, _ in main_topics} == {
        doc: {get_theme(doc)} for doc in themed
    }


@pytest.mark.parametrize(("shelf", "text"), [(None, "cat"), ("pets", None)])
def test_predict_shelves_with_insufficient_training_data(spark, shelf, text):
    labelled = samples.make_df(spark, "shelf string, text string", [(shelf, text)])
    assert_rows(
        shelves.predict_shelves(labelled, samples.docs(spark, {"x": None})),
        [("x", None, shelf)],
    )


def test_shelf_classifier_is_accurate_on_held_out_books(spark):
    folder = data_dir("sf0.1")
    labels = brute_force.read_column_mapping(folder, "books", "doc", "shelf")
    predictions = collect_sorted_rows(learning.classify_shelves(spark, folder))
    expected = [
        (doc, shelf is not None)
        for doc, shelf in labels.items()
        if shelf is None or len(doc) % 5 == 0
    ]
    assert [row[:2] for row in predictions] == sorted(expected)
    assert {row[2] for row in predictions} <= set(labels.values()) - {None}
    assert (
        np.mean(
            [shelf == labels[doc] for doc, held_out, shelf in predictions if held_out]
        )
        >= 0.8
    )


def test_clusters_have_high_purity_against_unseen_shelf_labels(spark):
    folder = data_dir("sf0.1")
    labels = brute_force.read_column_mapping(folder, "books", "doc", "shelf")
    members = defaultdict(Counter)
    for doc, cluster in collect_sorted_rows(learning.cluster_documents(spark, folder)):
        if labels[doc]:
            members[cluster][labels[doc]] += 1
    assert sum(max(counts.values()) for counts in members.values()) >= 0.7 * sum(
        map(Counter.total, members.values())
    )


def test_learned_ranking_outperforms_baseline_on_held_out_queries(spark):
    folder = data_dir("sf0.1")
    texts = brute_force.read_column_mapping(folder, "books", "doc", "text")
    queries = brute_force.read_column_mapping(
        folder, "saved_queries", "query_id", "query_text"
    )
    index = brute_force.build_inverted_index(texts)
    judgments = read_table(spark, folder, "judgments").filter(
        "query_id % 5 = 0 AND grade BETWEEN 0 AND 3"
    )
    grades = {
        (query, doc): grade
        for query, doc, grade in collect_sorted_rows(judgments)
        if doc in texts and query in queries
    }
    learned = {
        (query, doc): relevance
        for query, doc, relevance in collect_sorted_rows(
            learning.learn_ranking(spark, folder)
        )
    }
    baseline = Counter(
        {
            (query, doc): score
            for query in queries
            for doc, score in brute_force.rank_hits(index, queries[query])
        }
    )
    pairs = [
        (a, b)
        for a, b in permutations(grades, 2)
        if a[0] == b[0] and grades[a] > grades[b]
    ]

    def pairwise_accuracy(scores):
        return np.mean(
            [
                (np.sign(scores[better] - scores[worse]) + 1) / 2
                for better, worse in pairs
            ]
        )

    assert learned.keys() == grades.keys()
    assert pairwise_accuracy(learned) >= pairwise_accuracy(baseline) + 0.04


def test_reranking_reorders_each_page_without_changing_its_hits(spark, awkward_dir):
    reranked = learning.rerank_results(spark, awkward_dir)
    baseline = keyword_search.top_results(spark, awkward_dir)
    assert_rows(
        reranked.drop("rank", "relevance"), collect_sorted_rows(baseline.drop("rank"))
    )
    in_rank_order = [
        (query, -relevance) for query, *_, relevance in collect_sorted_rows(reranked)
    ]
    assert in_rank_order == sorted(in_rank_order)


def test_held_out_labels_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    tables = samples.make_edge_case_tables()
    tables["books"] = [
        (*book[:4], "moved") if book[4] and len(book[0]) % 5 == 0 else book
        for book in tables["books"]
    ]
    tables["judgments"] = [
        (query, doc, 3 - grade if query % 5 == 0 and grade is not None else grade)
        for query, doc, grade in tables["judgments"]
    ]
    for name, rows in tables.items():
        samples.write_rows(tmp_path / f"{name}.parquet", name, rows)
    for job in (learning.classify_shelves, learning.learn_ranking):
        assert_rows(
            job(spark, str(tmp_path)), collect_sorted_rows(job(spark, awkward_dir))
        )


def test_term_matrix_processes_entries_in_bounded_batches(spark):
    words = F.lit(" ".join(f"word{n}" for n in range(1000)))
    docs = (
        spark.range(600, numPartitions=1)
        .select(F.col("id").cast("string"), words)
        .toDF("doc", "text")
    )
    matrix = features.TermMatrix(docs)
    model = np.zeros((2, matrix.n_columns))

    def aggregate_by_row(entries, _):
        return np.array(
            [entries.by_row(entries.count), np.full(entries.n_rows, len(entries.row))]
        )

    def aggregate_by_column(entries, _):
        return np.array([entries.by_column(entries.count), np.ones(entries.n_columns)])

    lengths, batch_sizes = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(
                matrix.per_document(aggregate_by_row, model)
            )
        ]
    ).T
    assert lengths.tolist() == [1000] * 600 and batch_sizes.max() < 270_000
    counts, n_batches = matrix.summed(aggregate_by_column, model)
    assert counts.sum() == 600_000 and set(n_batches) == {3}


@pytest.mark.parametrize(
    ("n_different", "n_cells", "solver"), [(200, 12, "block"), (3, 3, "row")]
)
def test_fit_cells_uses_block_solver_unless_few_vectors_are_distinct(
    spark, n_different, n_cells, solver
):
    angle = F.col("id") % n_different
    model = latent.fit_cells(
        spark.range(200).select(F.array(F.sin(angle), F.cos(angle)).alias("vector")), 12
    )
    assert (len(model.clusterCenters()), model.getSolver()) == (n_cells, solver)
