"""Which reference statement states which query's result.

Streaming and incremental jobs end with the same rows as their batch counterparts, so they
share the batch statement. Approximate queries and the upsert have no exact statement.
"""

from gristmill.plans import access_log_sql as L
from gristmill.plans import classify_sql as K
from gristmill.plans import corpus_sql as C
from gristmill.plans import ledger_sql as D

ORACLES: dict[str, str] = {
    "access_log_ingest": L.TYPED_LOG_TABLE,
    "streaming_log_ingest": L.TYPED_LOG_TABLE,
    "resource_hits_report": L.REQUESTS_PER_RESOURCE,
    "unique_clients_report": L.DISTINCT_CLIENTS_PER_RESOURCE,
    "hourly_hits_report": L.REQUESTS_PER_UTC_HOUR,
    "agent_hits_report": L.REQUESTS_PER_AGENT,
    "ranked_resource_report": L.RANKED_REQUESTS_PER_RESOURCE,
    "ranked_unique_clients_report": L.RANKED_DISTINCT_CLIENTS_PER_RESOURCE,
    "ranked_hourly_report": L.RANKED_REQUESTS_PER_HOUR,
    "ranked_agent_report": L.RANKED_REQUESTS_PER_AGENT,
    "log_report_bundle": L.FOUR_TRAFFIC_REPORTS,
    "status_counts": L.REQUESTS_PER_STATUS,
    "verb_counts": L.REQUESTS_PER_VERB_AND_VERSION,
    "client_hits": L.TRAFFIC_PER_CLIENT,
    "referrer_counts": L.REQUESTS_PER_REFERRER,
    "bytes_per_resource": L.BYTES_PER_RESOURCE,
    "bytes_per_hour": L.BYTES_PER_UTC_HOUR,
    "daily_traffic": L.TRAFFIC_PER_UTC_DAY,
    "unique_clients_per_hour": L.DISTINCT_CLIENTS_PER_UTC_HOUR,
    "peak_hour_per_day": L.BUSIEST_HOURS_PER_DAY,
    "top_resource_per_hour": L.TOP_RESOURCES_PER_HOUR,
    "error_hits_per_resource": L.ERRORS_PER_RESOURCE,
    "crawler_traffic": L.CRAWLER_TRAFFIC,
    "agent_os_counts": L.TRAFFIC_PER_OS_FAMILY,
    "page_hits": L.PAGE_TRAFFIC,
    "malformed_line_summary": L.MALFORMED_LINES_BY_REASON,
    "resource_client_pairs": L.RESOURCE_CLIENT_PAIRS,
    "hourly_hits_local": L.REQUESTS_PER_LOCAL_HOUR,
    "top_resources_with_clients": L.TOP_20_RESOURCES_WITH_CLIENTS,
    "streaming_resource_hits": L.REQUESTS_PER_RESOURCE,
    "streaming_hourly_hits": L.REQUESTS_PER_UTC_HOUR,
    "streaming_unique_clients": L.DISTINCT_CLIENTS_PER_RESOURCE,
    "streaming_agent_hits": L.REQUESTS_PER_AGENT,
    "hourly_report_merge": L.REQUESTS_PER_UTC_HOUR,
    "visitor_sessions": L.VISITS,
    "ranked_document_search": C.TEN_BEST_DOCUMENTS_PER_PHRASE,
    "corpus_tokens": C.TOKENS,
    "corpus_document_count": C.DOCUMENT_COUNT,
    "term_document_counts": C.TERM_FREQUENCIES,
    "inverted_index_report": C.INVERTED_INDEX,
    "incremental_corpus_index": C.INVERTED_INDEX,
    "sorted_terms_report": C.RANKED_MEAN_FREQUENCIES,
    "term_idf": C.INVERSE_DOCUMENT_FREQUENCY,
    "tfidf_report": C.TF_AND_IDF,
    "tfidf_scores": C.TF_IDF,
    "top_terms_per_document": C.TOP_5_TERMS_PER_DOCUMENT,
    "document_lengths": C.DOCUMENT_LENGTHS,
    "frequent_terms": C.TOP_100_TERMS,
    "index_lookup": C.DOCUMENTS_WITH_KA_AND_LO,
    "streaming_knn_scoring": K.MAJORITY_LABELS,
}
