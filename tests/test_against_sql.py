"""Check that every job expressible in SQL returns the same rows as its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfsearch.queries import (
    advanced_search,
    corpus,
    exchange,
    keyword_search,
    maintenance,
    suggestions,
    visitors,
)
from shelfsearch.session import override_settings
from tests.support import NO_BROADCASTS, assert_matches_sql, data_dir

JOBS = [
    (corpus.tokenize, corpus.TOKENS_SQL),
    (corpus.normalize_terms, corpus.TOKEN_REPORT_SQL),
    (corpus.drop_empty_terms, corpus.TERM_OCCURRENCES_SQL),
    (corpus.term_frequency, corpus.POSTINGS_SQL),
    (corpus.posting_lists, corpus.POSTING_LISTS_SQL),
    (corpus.positional_index, corpus.POSITIONAL_INDEX_SQL),
    (corpus.top_documents_per_term, corpus.TERM_PAGES_SQL),
    (corpus.term_dictionary, corpus.TERM_DICTIONARY_SQL),
    (corpus.vocabulary_growth, corpus.VOCABULARY_GROWTH_SQL),
    (corpus.corpus_summary, corpus.CORPUS_SUMMARY_SQL),
    (corpus.document_keywords, corpus.DOCUMENT_KEYWORDS_SQL),
    (keyword_search.search, keyword_search.SEARCH_SQL),
    (keyword_search.search_verbatim, keyword_search.VERBATIM_SEARCH_SQL),
    (keyword_search.search_without_index, keyword_search.DOCUMENT_SEARCH_SQL),
    (keyword_search.batch_search, keyword_search.SAVED_PAGES_SQL),
    (keyword_search.answer_search_requests, keyword_search.REQUEST_ANSWERS_SQL),
    (keyword_search.compare_match_modes, keyword_search.MATCH_MODE_COMPARISON_SQL),
    (keyword_search.term_lookup, keyword_search.TERM_LOOKUP_SQL),
    (keyword_search.query_terms, keyword_search.QUERY_TERMS_SQL),
    (keyword_search.match_postings, keyword_search.MATCHED_POSTINGS_SQL),
    (keyword_search.score_documents, keyword_search.SCORES_SQL),
    (keyword_search.padded_scores, keyword_search.PADDED_SCORES_SQL),
    (keyword_search.top_results, keyword_search.TOP_RESULTS_SQL),
    (keyword_search.rank_results, keyword_search.RANKED_RESULTS_SQL),
    (keyword_search.result_stats, keyword_search.RESULT_STATS_SQL),
    (keyword_search.fetch_top_documents, keyword_search.TOP_DOCUMENTS_SQL),
    (keyword_search.matching_lines, keyword_search.MATCHING_LINES_SQL),
    (keyword_search.first_matching_line, keyword_search.FIRST_MATCHING_LINE_SQL),
    (keyword_search.top_contexts, keyword_search.SAVED_PAGES_SQL),
    (maintenance.document_names, maintenance.DOCUMENT_NAMES_SQL),
    (maintenance.reject_duplicates, maintenance.UPLOAD_STATUSES_SQL),
    (maintenance.add_documents, maintenance.ADD_REPORT_SQL),
    (maintenance.append_documents, maintenance.CORPUS_AFTER_ADD_SQL),
    (maintenance.build_add_search, maintenance.PAGES_AFTER_ADD_SQL),
    (maintenance.result_changes_after_add, maintenance.PAGE_CHANGES_SQL),
    (maintenance.replace_documents, maintenance.UPSERT_REPORT_SQL),
    (maintenance.remove_documents, maintenance.TERMS_AFTER_REMOVAL_SQL),
    (maintenance.merge_index, maintenance.MERGED_TERMS_SQL),
    (maintenance.replay_site_history, maintenance.PAST_ANSWERS_SQL),
    (exchange.export_term_counts, exchange.COUNT_LINES_SQL),
    (exchange.export_index_text, exchange.INDEX_LINES_SQL),
    (exchange.search_index_text, exchange.INDEX_TEXT_SEARCH_SQL),
    (exchange.audit_index, exchange.INDEX_AUDIT_SQL),
    (exchange.results_to_json, exchange.RESULT_DOCUMENTS_SQL),
    (exchange.publish_all_hits, exchange.PUBLISHED_HITS_SQL),
    (exchange.results_from_json, exchange.UNPACKED_RESULTS_SQL),
    (exchange.recover_result_files, exchange.RECOVERED_RESULTS_SQL),
    (advanced_search.search_all_terms, advanced_search.ALL_TERMS_SEARCH_SQL),
    (advanced_search.search_boolean, advanced_search.BOOLEAN_SEARCH_SQL),
    (advanced_search.search_phrase, advanced_search.PHRASE_SEARCH_SQL),
    (advanced_search.search_proximity, advanced_search.PROXIMITY_SEARCH_SQL),
    (advanced_search.search_wildcard, advanced_search.WILDCARD_SEARCH_SQL),
    (advanced_search.search_bm25, advanced_search.BM25_SEARCH_SQL),
    (advanced_search.best_snippets, advanced_search.BEST_SNIPPETS_SQL),
    (advanced_search.search_facets, advanced_search.SHELF_FACETS_SQL),
    (advanced_search.expand_queries, advanced_search.QUERY_EXPANSIONS_SQL),
    (advanced_search.rank_quality, advanced_search.RANK_QUALITY_SQL),
    (suggestions.suggest_terms, suggestions.TERM_SUGGESTIONS_SQL),
    (suggestions.suggest_queries, suggestions.QUERY_SUGGESTIONS_SQL),
    (suggestions.suggest_next_words, suggestions.NEXT_WORDS_SQL),
    (suggestions.related_terms, suggestions.RELATED_TERMS_SQL),
    (suggestions.correct_spelling, suggestions.CORRECTIONS_SQL),
    (suggestions.suggestion_success, suggestions.SUGGESTION_SUCCESS_SQL),
    (visitors.top_queries_daily, visitors.DAILY_TOP_QUERIES_SQL),
    (visitors.trending_terms, visitors.TRENDING_TERMS_SQL),
    (visitors.zero_hit_queries, visitors.ZERO_HIT_QUERIES_SQL),
    (visitors.search_sessions, visitors.SEARCH_SESSIONS_SQL),
    (visitors.query_reformulations, visitors.QUERY_REFORMULATIONS_SQL),
    (visitors.query_success, visitors.QUERY_SUCCESS_SQL),
    (visitors.opens_by_rank, visitors.OPENS_BY_RANK_SQL),
    (visitors.query_groups, visitors.QUERY_GROUPS_SQL),
]


@pytest.fixture(scope="module", params=["sample tables", "odd rows without broadcasts"])
def comparisons(request, spark, awkward_dir):
    """Compare the selected jobs with their SQL concurrently, since tables this small leave most cores idle."""
    input_dir, overrides = data_dir("sf0.01"), {}
    if request.param != "sample tables":
        input_dir, overrides = awkward_dir, NO_BROADCASTS
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(job, sql):
        assert_matches_sql(job(spark, input_dir), sql, input_dir)

    with override_settings(spark, overrides), ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(compare, job, sql)
            for job, sql in JOBS
            if job in selected_jobs
        }


@pytest.mark.parametrize("job", [job for job, _ in JOBS])
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
