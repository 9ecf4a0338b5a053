"""Reference SQL (DuckDB) for the access-log queries, over a table named ``access_log``.

Each constant is a complete statement that states a query's result independently of the
Spark plan: the same line layout written as one RE2 pattern, DuckDB's own date parser, and
plain GROUP BY. Tests compare the Spark queries with these.
"""

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_QUOTED = r'"((?:[^"\\]|\\"|\\)*)"'
LINE_PATTERN_RE2 = (
    r"^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/(?:" + _MONTHS
    + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "
    + _QUOTED + r" ([0-9]+) ([0-9]+|-) " + _QUOTED + " " + _QUOTED)
LOOSE_PATTERN_RE2 = (
    r"^([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "
    + _QUOTED + r" ([0-9]+) ([0-9]+|-) " + _QUOTED + " " + _QUOTED)
REQUEST_PATTERN_RE2 = r"^([A-Za-z]+) ([^ ]+)(?: HTTP/([^ ]+))?$"

#: Valid lines, each (log_file, line_no) once, typed; hour_utc, day_utc and hour_local
#: (Asia/Shanghai, UTC+8 all year) precomputed.
PARSED_LOGS = f"""
WITH raw AS (
  SELECT DISTINCT ON (log_file, line_no) log_file, line_no, line FROM access_log),
m AS (
  SELECT log_file, line_no, line,
         regexp_extract(line, '{LINE_PATTERN_RE2}',
           ['client_ip','ident','auth','tstext','req','status','bytes','referrer','agent']) AS g
  FROM raw),
t AS (
  SELECT log_file, line_no, g.*, try_strptime(g.tstext, '%d/%b/%Y:%H:%M:%S %z') AS ts,
         regexp_extract(g.req, '{REQUEST_PATTERN_RE2}', ['verb','target','ver']) AS r
  FROM m),
logs AS (
  SELECT log_file, line_no, client_ip, ident, auth, ts,
         nullif(r.verb, '') AS verb, nullif(r.target, '') AS request,
         CASE WHEN r.verb <> '' THEN nullif(r.ver, '') END AS http_version,
         CASE WHEN r.verb = '' THEN req END AS raw_request,
         CAST(status AS INTEGER) AS status,
         CASE WHEN bytes <> '-' THEN CAST(bytes AS BIGINT) END AS bytes,
         referrer, agent,
         strftime(make_timestamp(epoch_us(ts)), '%Y%m%d%H') AS hour_utc,
         strftime(make_timestamp(epoch_us(ts)), '%Y%m%d') AS day_utc,
         strftime(make_timestamp(epoch_us(ts) + CAST(28800000000 AS BIGINT)), '%Y%m%d%H') AS hour_local,
         make_timestamp(epoch_us(ts)) AS ts_utc
  FROM t WHERE ts IS NOT NULL)
"""

_LOWER = "translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

REQUESTS_PER_RESOURCE = PARSED_LOGS + """
SELECT request, count(*) AS count FROM logs WHERE request IS NOT NULL GROUP BY request"""

DISTINCT_CLIENTS_PER_RESOURCE = PARSED_LOGS + """
SELECT request, count(DISTINCT client_ip) AS count FROM logs WHERE request IS NOT NULL
GROUP BY request"""

REQUESTS_PER_UTC_HOUR = PARSED_LOGS + """
SELECT hour_utc AS hour, count(*) AS count FROM logs GROUP BY hour_utc"""

REQUESTS_PER_LOCAL_HOUR = PARSED_LOGS + """
SELECT hour_local AS hour, count(*) AS count FROM logs GROUP BY hour_local"""

REQUESTS_PER_AGENT = PARSED_LOGS + """
SELECT agent, count(*) AS count FROM logs GROUP BY agent"""

RANKED_REQUESTS_PER_RESOURCE = PARSED_LOGS + """
SELECT row_number() OVER (ORDER BY count(*) DESC, request) AS rank, count(*) AS count, request
FROM logs WHERE request IS NOT NULL GROUP BY request"""

RANKED_DISTINCT_CLIENTS_PER_RESOURCE = PARSED_LOGS + """
SELECT row_number() OVER (ORDER BY count(DISTINCT client_ip) DESC, request) AS rank,
       count(DISTINCT client_ip) AS count, request
FROM logs WHERE request IS NOT NULL GROUP BY request"""

RANKED_REQUESTS_PER_HOUR = PARSED_LOGS + """
SELECT row_number() OVER (ORDER BY count(*) DESC, hour_utc) AS rank, count(*) AS count,
       hour_utc AS hour
FROM logs GROUP BY hour_utc"""

RANKED_REQUESTS_PER_AGENT = PARSED_LOGS + """
SELECT row_number() OVER (ORDER BY count(*) DESC, agent) AS rank, count(*) AS count, agent
FROM logs GROUP BY agent"""

FOUR_TRAFFIC_REPORTS = PARSED_LOGS + """
SELECT 'resource_hits' AS report, request AS key, count(*) AS count FROM logs
WHERE request IS NOT NULL GROUP BY request
UNION ALL
SELECT 'unique_clients', request, count(DISTINCT client_ip) FROM logs
WHERE request IS NOT NULL GROUP BY request
UNION ALL
SELECT 'hourly_hits', hour_utc, count(*) FROM logs GROUP BY hour_utc
UNION ALL
SELECT 'agent_hits', agent, count(*) FROM logs GROUP BY agent"""

REQUESTS_PER_STATUS = PARSED_LOGS + """
SELECT status, count(*) AS count FROM logs GROUP BY status"""

REQUESTS_PER_VERB_AND_VERSION = PARSED_LOGS + """
SELECT verb, http_version, count(*) AS count FROM logs WHERE verb IS NOT NULL
GROUP BY verb, http_version"""

TRAFFIC_PER_CLIENT = PARSED_LOGS + """
SELECT client_ip, count(*) AS hits, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       count(DISTINCT request) AS targets, min(ts_utc) AS first_seen, max(ts_utc) AS last_seen
FROM logs GROUP BY client_ip"""

REQUESTS_PER_REFERRER = PARSED_LOGS + """
SELECT referrer, count(*) AS count FROM logs WHERE referrer <> '-' GROUP BY referrer"""

BYTES_PER_RESOURCE = PARSED_LOGS + """
SELECT request, count(*) AS hits, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM logs WHERE request IS NOT NULL GROUP BY request"""

BYTES_PER_UTC_HOUR = PARSED_LOGS + """
SELECT hour_utc AS hour, count(*) AS hits, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM logs GROUP BY hour_utc"""

TRAFFIC_PER_UTC_DAY = PARSED_LOGS + """
SELECT day_utc AS day, count(*) AS hits, count(DISTINCT client_ip) AS clients,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM logs GROUP BY day_utc"""

DISTINCT_CLIENTS_PER_UTC_HOUR = PARSED_LOGS + """
SELECT hour_utc AS hour, count(DISTINCT client_ip) AS clients FROM logs GROUP BY hour_utc"""

BUSIEST_HOURS_PER_DAY = PARSED_LOGS + """
, hourly AS (SELECT hour_utc AS hour, count(*) AS count FROM logs GROUP BY hour_utc)
SELECT substr(hour, 1, 8) AS day, hour, count FROM hourly
QUALIFY count = max(count) OVER (PARTITION BY substr(hour, 1, 8))"""

TOP_RESOURCES_PER_HOUR = PARSED_LOGS + """
, pairs AS (SELECT hour_utc AS hour, request, count(*) AS count FROM logs
            WHERE request IS NOT NULL GROUP BY hour_utc, request)
SELECT hour, request, count FROM pairs
QUALIFY count = max(count) OVER (PARTITION BY hour)"""

ERRORS_PER_RESOURCE = PARSED_LOGS + """
SELECT request, count(*) AS hits,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 599)) / count(*) AS error_share
FROM logs WHERE request IS NOT NULL GROUP BY request"""

CRAWLER_TRAFFIC = PARSED_LOGS + f"""
SELECT agent, count(*) AS hits, count(DISTINCT client_ip) AS clients,
       count(*) / (SELECT count(*) FROM logs) AS share
FROM logs
WHERE {_LOWER.format(x='agent')} LIKE '%bot%' OR {_LOWER.format(x='agent')} LIKE '%crawl%'
   OR {_LOWER.format(x='agent')} LIKE '%spider%'
GROUP BY agent"""

TRAFFIC_PER_OS_FAMILY = PARSED_LOGS + """
SELECT CASE WHEN agent LIKE '%Android%' THEN 'Android'
            WHEN agent LIKE '%iPhone%' OR agent LIKE '%iPad%' THEN 'iOS'
            WHEN agent LIKE '%Windows%' THEN 'Windows'
            WHEN agent LIKE '%Macintosh%' OR agent LIKE '%Mac OS X%' THEN 'macOS'
            WHEN agent LIKE '%Linux%' THEN 'Linux'
            ELSE 'other' END AS os,
       count(*) AS hits, count(DISTINCT client_ip) AS clients
FROM logs GROUP BY 1"""

PAGE_TRAFFIC = PARSED_LOGS + f"""
, pages AS (SELECT split_part(request, '?', 1) AS path, client_ip FROM logs
            WHERE request IS NOT NULL)
SELECT path, count(*) AS hits, count(DISTINCT client_ip) AS clients FROM pages
WHERE NOT regexp_matches({_LOWER.format(x='path')},
                         '\\.(css|js|png|jpg|jpeg|gif|ico|svg|woff|woff2|map)$')
GROUP BY path"""

MALFORMED_LINES_BY_REASON = PARSED_LOGS + f"""
, bad AS (
  SELECT m.log_file,
         CASE WHEN regexp_full_match(m.line, '[ \\t\\n\\x0B\\f\\r]*') THEN 'blank'
              WHEN regexp_matches(m.line, '{LOOSE_PATTERN_RE2}') THEN 'bad_timestamp'
              ELSE 'no_match' END AS reason
  FROM m ANTI JOIN logs USING (log_file, line_no))
SELECT reason, count(*) AS lines, count(DISTINCT log_file) AS files FROM bad GROUP BY reason"""

RESOURCE_CLIENT_PAIRS = PARSED_LOGS + """
SELECT DISTINCT request, client_ip FROM logs WHERE request IS NOT NULL"""

TOP_20_RESOURCES_WITH_CLIENTS = PARSED_LOGS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, request) AS INTEGER) AS rank, request,
       count(*) AS hits, count(DISTINCT client_ip) AS clients
FROM logs WHERE request IS NOT NULL GROUP BY request
ORDER BY hits DESC, request LIMIT 20"""

TYPED_LOG_TABLE = PARSED_LOGS + """
SELECT log_file, line_no, client_ip, ident, auth, ts_utc AS ts, verb, request, http_version,
       raw_request, status, bytes, referrer, agent
FROM logs"""


VISITS = PARSED_LOGS + """
, paused AS (SELECT *, ts_utc > lag(ts_utc) OVER v + INTERVAL 30 MINUTE AS fresh FROM logs
             WINDOW v AS (PARTITION BY client_ip, agent ORDER BY ts_utc)),
numbered AS (SELECT *, sum(CASE WHEN fresh THEN 1 ELSE 0 END)
                       OVER (PARTITION BY client_ip, agent ORDER BY ts_utc) AS visit FROM paused)
SELECT client_ip, agent, min(ts_utc) AS started, max(ts_utc) AS ended, count(*) AS hits,
       first(request ORDER BY ts_utc, log_file, line_no) FILTER (WHERE request IS NOT NULL) AS entry_request,
       last(request ORDER BY ts_utc, log_file, line_no) FILTER (WHERE request IS NOT NULL) AS exit_request
FROM numbered GROUP BY client_ip, agent, visit"""
