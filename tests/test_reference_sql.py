"""Each query against its reference SQL, run by DuckDB over the same tables at sf0.001."""

import pytest

from compare import mismatches
from gristmill.plans import access_logs as A
from gristmill.plans import corpus as C
from gristmill.plans.oracles import ORACLES
from gristmill.streaming import corpus_index, log_streams, point_streams

QUERIES = {
    "access_log_ingest": A.access_log_ingest,
    "streaming_log_ingest": log_streams.streaming_log_ingest,
    "resource_hits_report": A.resource_hits_report,
    "unique_clients_report": A.unique_clients_report,
    "hourly_hits_report": A.hourly_hits_report,
    "agent_hits_report": A.agent_hits_report,
    "ranked_resource_report": A.ranked_resource_report,
    "ranked_unique_clients_report": A.ranked_unique_clients_report,
    "ranked_hourly_report": A.ranked_hourly_report,
    "ranked_agent_report": A.ranked_agent_report,
    "log_report_bundle": A.log_report_bundle,
    "status_counts": A.status_counts,
    "verb_counts": A.verb_counts,
    "client_hits": A.client_hits,
    "referrer_counts": A.referrer_counts,
    "bytes_per_resource": A.bytes_per_resource,
    "bytes_per_hour": A.bytes_per_hour,
    "daily_traffic": A.daily_traffic,
    "unique_clients_per_hour": A.unique_clients_per_hour,
    "peak_hour_per_day": A.peak_hour_per_day,
    "top_resource_per_hour": A.top_resource_per_hour,
    "error_hits_per_resource": A.error_hits_per_resource,
    "crawler_traffic": A.crawler_traffic,
    "agent_os_counts": A.agent_os_counts,
    "page_hits": A.page_hits,
    "malformed_line_summary": A.malformed_line_summary,
    "resource_client_pairs": A.resource_client_pairs,
    "hourly_hits_local": A.hourly_hits_local,
    "top_resources_with_clients": A.top_resources_with_clients,
    "streaming_resource_hits": log_streams.streaming_resource_hits,
    "streaming_hourly_hits": log_streams.streaming_hourly_hits,
    "streaming_unique_clients": log_streams.streaming_unique_clients,
    "streaming_agent_hits": log_streams.streaming_agent_hits,
    "hourly_report_merge": log_streams.hourly_report_merge,
    "visitor_sessions": A.visitor_sessions,
    "ranked_document_search": C.ranked_document_search,
    "corpus_tokens": C.corpus_tokens,
    "corpus_document_count": C.corpus_document_count,
    "term_document_counts": C.term_document_counts,
    "inverted_index_report": C.inverted_index_report,
    "incremental_corpus_index": corpus_index.incremental_corpus_index,
    "sorted_terms_report": C.sorted_terms_report,
    "term_idf": C.term_idf,
    "tfidf_report": C.tfidf_report,
    "tfidf_scores": C.tfidf_scores,
    "top_terms_per_document": C.top_terms_per_document,
    "document_lengths": C.document_lengths,
    "frequent_terms": C.frequent_terms,
    "index_lookup": C.index_lookup,
    "streaming_knn_scoring": point_streams.streaming_knn_scoring,
}


def test_every_statement_has_a_query():
    assert set(ORACLES) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, name):
    root = f"{data_root}/sf0.001"
    assert mismatches(QUERIES[name](spark, root), root, ORACLES[name]) == []
