"""Check that approximate results are within their stated error bounds of brute-force results."""

from collections import defaultdict

import numpy as np
import pytest
from shelfsearch.operators.estimates import estimate_vocabulary_sizes
from tests import brute_force, samples
from tests.support import assert_rows, data_dir


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.01") if request.param == "sample" else awkward_dir


@pytest.fixture(scope="module")
def texts(folder):
    return brute_force.read_column_mapping(folder, "books", "doc", "text")


@pytest.fixture(scope="module")
def index(texts):
    return brute_force.build_inverted_index(texts)


@pytest.fixture(scope="module")
def logged_hits(folder, index):
    query_texts = brute_force.read_column_mapping(
        folder, "search_requests", "request_id", "query_text"
    ).values()
    queries = {" ".join(brute_force.tokenize(text)) for text in query_texts} - {""}
    return {query: brute_force.rank_hits(index, query) for query in queries}


def test_vocabulary_size_is_zero_for_group_without_terms(spark):
    books_df = samples.make_df(
        spark, "account string, text string", [("x", None), ("x", "?!")]
    )
    assert_rows(
        estimate_vocabulary_sizes(books_df), [("account", "x", 0), ("all", "", 0)]
    )


def assert_similar_books(actual_rows, texts, index):
    doc_to_idx = {doc: idx for idx, doc in enumerate(texts)}
    n_docs = len({doc for counts in index.values() for doc in counts})
    vectors = np.zeros((len(doc_to_idx), len(index)))
    for term_idx, counts in enumerate(index.values()):
        vectors[[doc_to_idx[doc] for doc in counts], term_idx] = np.array(
            [*counts.values()]
        ) * np.log(n_docs / len(counts))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    cosine_similarities = vectors @ vectors.T
    np.fill_diagonal(cosine_similarities, 0)

    neighbors = defaultdict(dict)
    for doc, rank, similar_doc, similarity in actual_rows:
        assert 0 < similarity <= min(neighbors[doc].values(), default=2)
        assert similarity == pytest.approx(
            cosine_similarities[doc_to_idx[doc], doc_to_idx[similar_doc]], rel=1e-9
        )
        neighbors[doc][similar_doc] = similarity
        assert rank == len(neighbors[doc]) <= 5
    assert (
        sum(row[3] for row in actual_rows)
        >= 0.9 * np.sort(cosine_similarities)[:, -5:].sum()
    )
