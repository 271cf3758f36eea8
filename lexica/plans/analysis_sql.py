"""DuckDB SQL that states what the corpus analytics return, used to test them."""

from lexica.plans.corpus_sql import HIDDEN, with_corpus
from lexica.plans.requests_sql import POPULAR_SET, with_requests

DOCUMENT_STATISTICS = with_corpus(
    "SELECT l.doc_id, l.n_files, l.n_lines, coalesce(t.n_tokens, 0) AS n_tokens, coalesce(t.n_terms, 0) AS n_terms "
    "FROM (SELECT doc_id, count(DISTINCT path) AS n_files, count(*) AS n_lines FROM docs GROUP BY doc_id) l "
    "LEFT JOIN (SELECT doc_id, sum(cnt) AS n_tokens, count(*) AS n_terms FROM counts GROUP BY doc_id) t USING (doc_id)"
)

COMMON_TERMS = with_corpus("SELECT term, df, n_docs FROM dfs CROSS JOIN n WHERE 2 * df > n_docs")

FREQUENCY_OF_FREQUENCIES = with_corpus("SELECT cnt, count(*) AS n_pairs FROM counts GROUP BY cnt")

CORPUS_SUMMARY = with_corpus(
    "SELECT (SELECT n_docs FROM n) AS n_docs, (SELECT count(DISTINCT doc_id) FROM docs) AS n_documents, "
    "(SELECT count(DISTINCT path) FROM docs) AS n_files_read, (SELECT count(*) FROM docs) AS n_lines, "
    "(SELECT count(*) FROM terms) AS n_tokens, (SELECT count(DISTINCT term) FROM terms) AS n_terms"
)

MERGED_DOCUMENT_NAMES = with_corpus(
    "SELECT regexp_extract(path, '[^/]*$') AS doc_id, count(*) AS n_paths, list_sort(list(path)) AS paths "
    "FROM visible GROUP BY 1 HAVING count(*) >= 2"
)

FILE_CENSUS = f"""
WITH per_path AS (
    SELECT path, count(*) AS n_rows, count(DISTINCT "offset") AS n_lines FROM corpus_lines GROUP BY path
),
listed AS (SELECT DISTINCT path FROM corpus_files)
SELECT coalesce(l.path, p.path) AS path, l.path IS NOT NULL AS listed,
       (starts_with(regexp_extract(coalesce(l.path, p.path), '[^/]*$'), '_')
        OR starts_with(regexp_extract(coalesce(l.path, p.path), '[^/]*$'), '.')) AS hidden,
       NOT (starts_with(regexp_extract(coalesce(l.path, p.path), '[^/]*$'), '_')
        OR starts_with(regexp_extract(coalesce(l.path, p.path), '[^/]*$'), '.')) AS counted,
       coalesce(p.n_lines, 0) AS n_lines, coalesce(p.n_rows - p.n_lines, 0) AS n_repeated
FROM listed l FULL OUTER JOIN per_path p ON l.path = p.path
"""

DAILY_TERM_COUNTS = with_corpus(
    "SELECT CAST(d.read_day AS DATE) AS day, t.term, count(*) AS cnt FROM terms t JOIN "
    f"(SELECT DISTINCT path, \"offset\", CAST(timezone('UTC', read_at) AS DATE) AS read_day FROM corpus_lines "
    f" WHERE NOT {HIDDEN}) d ON d.path = t.path AND d.\"offset\" = t.\"offset\" GROUP BY 1, 2"
)

DOCUMENT_VECTOR_NORMS = with_corpus(
    "SELECT doc_id, count(*) AS n_terms, sqrt(sum(tfidf * tfidf)) AS norm FROM weights GROUP BY doc_id"
)

TOP_TERMS_PER_DOCUMENT = with_corpus(
    "SELECT doc_id, CAST(rank AS INTEGER) AS rank, term, tfidf FROM "
    "(SELECT doc_id, term, tfidf, row_number() OVER (PARTITION BY doc_id ORDER BY tfidf DESC, term ASC) AS rank "
    " FROM weights) WHERE rank <= 10"
)

PSEUDO_RELEVANCE_FEEDBACK = with_requests(
    "SELECT doc_id, score, row_number() OVER (ORDER BY round(score, 6) DESC, doc_id DESC) AS position FROM "
    "(SELECT doc_id, sum(tfidf) AS score FROM weights WHERE term IN ("
    f"  SELECT unnest({POPULAR_SET}) UNION "
    "   SELECT term FROM (SELECT doc_id, term, row_number() OVER (PARTITION BY doc_id ORDER BY tfidf DESC, term) AS r "
    "     FROM weights WHERE doc_id IN (SELECT doc_id FROM ("
    "       SELECT doc_id, row_number() OVER (ORDER BY round(score, 6) DESC, doc_id DESC) AS position FROM ("
    f"        SELECT doc_id, sum(tfidf) AS score FROM weights WHERE list_contains({POPULAR_SET}, term) GROUP BY doc_id"
    "       )) WHERE position <= 3)) WHERE r <= 5"
    ") GROUP BY doc_id)"
)

SIMILAR_DOCUMENTS = with_corpus(
    "SELECT doc_id, CAST(rank AS INTEGER) AS rank, neighbor, cosine FROM ("
    " SELECT doc_id, neighbor, cosine,"
    "  row_number() OVER (PARTITION BY doc_id ORDER BY round(cosine, 9) DESC, neighbor ASC) AS rank FROM ("
    "  SELECT d.doc_id, d.neighbor, d.dot / (na.norm * nb.norm) AS cosine FROM ("
    "   SELECT a.doc_id, b.doc_id AS neighbor, sum(a.tfidf * b.tfidf) AS dot FROM weights a JOIN weights b"
    "   ON a.term = b.term AND a.doc_id <> b.doc_id GROUP BY 1, 2) d"
    "  JOIN (SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS norm FROM weights GROUP BY 1) na ON na.doc_id = d.doc_id"
    "  JOIN (SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS norm FROM weights GROUP BY 1) nb ON nb.doc_id = d.neighbor"
    " ) WHERE cosine > 0) WHERE rank <= 5"
)
