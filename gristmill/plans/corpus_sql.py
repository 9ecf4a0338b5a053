"""Reference SQL (DuckDB) for the corpus queries, over a table named ``corpus_files``."""

#: Documents (base names not starting with _ or .), their token lists, and (term, doc, tf).
CORPUS = """
WITH docs AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS doc, body FROM corpus_files
  WHERE NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')),
toks AS (SELECT doc, regexp_extract_all(body, '[^ \\t\\n\\r\\f]+') AS t FROM docs),
tokens AS (SELECT doc, unnest(t) AS term, unnest(generate_series(1, len(t))) AS position
           FROM toks),
tf AS (SELECT term, doc, count(*) AS tf FROM tokens GROUP BY term, doc),
n AS (SELECT count(DISTINCT doc) AS n_docs FROM docs),
idf AS (SELECT term, count(*) AS doc_freq, log10((SELECT n_docs FROM n) / (count(*) + 1)) AS idf
        FROM tf GROUP BY term)
"""

TOKENS = CORPUS + "SELECT doc, CAST(position AS BIGINT) AS position, term FROM tokens"

DOCUMENT_COUNT = CORPUS + "SELECT n_docs FROM n"

TERM_FREQUENCIES = CORPUS + "SELECT term, doc, tf FROM tf"

INVERTED_INDEX = CORPUS + """
SELECT term, CAST(sum(tf) AS BIGINT) AS total, count(*) AS doc_freq,
       ((200 * sum(tf) + count(*)) // (2 * count(*))) / 100.0 AS avg_freq,
       list(struct_pack(doc := doc, tf := tf) ORDER BY doc) AS postings
FROM tf GROUP BY term"""

RANKED_MEAN_FREQUENCIES = CORPUS + """
, idx AS (SELECT term, ((200 * sum(tf) + count(*)) // (2 * count(*))) / 100.0 AS avg_freq
          FROM tf GROUP BY term)
SELECT row_number() OVER (ORDER BY avg_freq, term) AS rank, term, avg_freq FROM idx"""

INVERSE_DOCUMENT_FREQUENCY = CORPUS + "SELECT term, doc_freq, idf FROM idf"

TF_AND_IDF = CORPUS + """
SELECT doc, term, tf, idf FROM tf JOIN idf USING (term)"""

TF_IDF = CORPUS + """
SELECT doc, term, tf, idf, tf * idf AS tfidf FROM tf JOIN idf USING (term)"""

TOP_5_TERMS_PER_DOCUMENT = CORPUS + """
, s AS (SELECT doc, term, tf * idf AS tfidf FROM tf JOIN idf USING (term))
SELECT doc, CAST(row_number() OVER (PARTITION BY doc ORDER BY tfidf DESC, term) AS INTEGER) AS rank,
       term, tfidf
FROM s QUALIFY rank <= 5"""

DOCUMENT_LENGTHS = CORPUS + """
SELECT doc, CAST(len(t) AS BIGINT) AS tokens, CAST(len(list_distinct(t)) AS BIGINT) AS distinct_terms
FROM toks"""

TOP_100_TERMS = CORPUS + """
SELECT CAST(row_number() OVER (ORDER BY sum(tf) DESC, term) AS INTEGER) AS rank, term,
       CAST(sum(tf) AS BIGINT) AS total, count(*) AS doc_freq
FROM tf GROUP BY term ORDER BY total DESC, term LIMIT 100"""

DOCUMENTS_WITH_KA_AND_LO = CORPUS + """
SELECT doc, CAST(sum(tf) AS BIGINT) AS hits FROM tf WHERE term IN ('ka', 'lo')
GROUP BY doc HAVING count(*) = 2"""


TEN_BEST_DOCUMENTS_PER_PHRASE = CORPUS + """
, asked AS (SELECT q AS query, unnest(list_distinct(string_split(q, ' '))) AS term
            FROM (SELECT unnest(['ho tra wo', 'jé mü', 'café']) AS q)),
scored AS (SELECT query, doc, round(sum(tf * idf), 6) AS score
           FROM asked JOIN tf USING (term) JOIN idf USING (term) GROUP BY query, doc)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, doc) AS INTEGER) AS rank,
       doc, score
FROM scored QUALIFY rank <= 10"""
