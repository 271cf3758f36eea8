"""DuckDB SQL that states what the request-log jobs return, used to test them."""

from lexica.plans.corpus_sql import CORPUS_CTES, LOWER_PIECE

# Each request once, with its lower-cased, de-duplicated, sorted query set.
REQUEST_CTES = f"""
requests AS (SELECT DISTINCT ON (query_id) * FROM search_requests),
request_sets AS (
    SELECT query_id, submitted_at, index_path,
           list_sort(list_distinct(list_transform(coalesce(terms, []::VARCHAR[]), lambda piece: {LOWER_PIECE})))
               AS query_terms
    FROM requests
),
popular AS (
    SELECT query_terms FROM request_sets WHERE len(query_terms) > 0
    GROUP BY query_terms ORDER BY count(*) DESC, min(query_id) LIMIT 1
),
set_terms AS (SELECT query_id, unnest(query_terms) AS term FROM request_sets)
"""


def with_requests(select: str, corpus: bool = True, extra: str = "") -> str:
    """A full query: corpus and request definitions, ``extra`` definitions, then ``select``."""
    ctes = f"{CORPUS_CTES}, {REQUEST_CTES}" if corpus else REQUEST_CTES
    if extra:
        ctes = f"{ctes}, {extra}"
    return f"WITH {ctes} {select}"


# The query set logged most often, as a list expression.
POPULAR_SET = "(SELECT query_terms FROM popular)"

NORMALIZED_REQUESTS = with_requests(
    "SELECT query_id, submitted_at, index_path, query_terms FROM request_sets", corpus=False
)

POPULAR_QUERY_TERMS = with_requests(
    "SELECT t.term, count(*) AS n_requests, min(r.submitted_at) AS first_submitted "
    "FROM set_terms t JOIN request_sets r USING (query_id) GROUP BY t.term",
    corpus=False,
)

UNKNOWN_QUERY_TERMS = with_requests(
    "SELECT term, count(*) AS n_requests FROM set_terms "
    "WHERE term NOT IN (SELECT term FROM dfs) GROUP BY term"
)

REQUESTS_PER_HOUR = with_requests(
    "SELECT date_trunc('hour', submitted_at) AS hour, count(*) AS n_requests, "
    "count(*) FILTER (WHERE len(coalesce(terms, []::VARCHAR[])) = 0) AS n_empty "
    "FROM requests GROUP BY 1",
    corpus=False,
)

_BATCH_SCORES = (
    "batch AS (SELECT s.query_id, w.doc_id, sum(w.tfidf) AS score "
    "FROM set_terms s JOIN weights w USING (term) GROUP BY s.query_id, w.doc_id), "
    "ranked AS (SELECT query_id, doc_id, score, row_number() OVER "
    "(PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_id DESC) AS position FROM batch)"
)

BATCH_SEARCH_CORPUS = with_requests("SELECT query_id, doc_id, score, position FROM ranked", extra=_BATCH_SCORES)

TOP_HITS_PER_REQUEST = with_requests(
    "SELECT query_id, position, doc_id, score FROM ranked WHERE position <= 10", extra=_BATCH_SCORES
)

ZERO_HIT_REQUESTS = with_requests(
    "SELECT query_id, submitted_at, CAST(len(query_terms) AS INTEGER) AS n_terms FROM request_sets "
    "WHERE query_id NOT IN (SELECT s.query_id FROM set_terms s JOIN dfs USING (term))"
)

_JUDGED = (
    "gains AS (SELECT query_id, doc_name, avg(grade) AS gain FROM (SELECT DISTINCT * FROM judgments) "
    "          GROUP BY query_id, doc_name HAVING avg(grade) IS NOT NULL), "
    "ideal AS (SELECT query_id, sum((pow(2.0, gain) - 1) / log2(r + 1)) AS idcg FROM "
    "          (SELECT query_id, gain, row_number() OVER (PARTITION BY query_id ORDER BY gain DESC) AS r FROM gains) "
    "          WHERE r <= 10 GROUP BY query_id), "
    "judged AS (SELECT query_id, count(*) AS n_judged FROM gains GROUP BY query_id)"
)

SEARCH_QUALITY_AT_10 = with_requests(
    "SELECT j.query_id, j.n_judged, coalesce(p.n_relevant, 0) / 10.0 AS p_at_10, "
    "CASE WHEN i.idcg > 0 THEN coalesce(p.dcg, 0) / i.idcg END AS ndcg_at_10 "
    "FROM judged j LEFT JOIN ideal i USING (query_id) LEFT JOIN per_hit p USING (query_id)",
    extra=_BATCH_SCORES + ", " + _JUDGED + ", "
    "hit_gains AS (SELECT r.query_id, r.position, g.gain FROM ranked r "
    "          LEFT JOIN gains g ON g.query_id = r.query_id AND g.doc_name = r.doc_id WHERE r.position <= 10), "
    "per_hit AS (SELECT query_id, count(*) FILTER (WHERE gain >= 2) AS n_relevant, "
    "          sum(coalesce((pow(2.0, gain) - 1) / log2(position + 1), 0)) AS dcg FROM hit_gains GROUP BY query_id)",
)

RANKING_FORMULAS = with_requests(
    "SELECT f.formula, count(*) AS n_requests, avg(coalesce(p.n_relevant, 0) / 10.0) AS p_at_10, "
    "avg(CASE WHEN i.idcg > 0 THEN coalesce(p.dcg, 0) / i.idcg END) AS ndcg_at_10 "
    "FROM judged j CROSS JOIN (SELECT unnest(['tfidf', 'cosine', 'bm25']) AS formula) f "
    "LEFT JOIN ideal i USING (query_id) LEFT JOIN per_hit p ON p.query_id = j.query_id AND p.formula = f.formula "
    "GROUP BY f.formula",
    extra=_JUDGED + ", "
    "measured AS (SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS norm, sum(cnt) AS length FROM weights GROUP BY doc_id), "
    "mean_length AS (SELECT (SELECT sum(cnt) FROM counts) / count(DISTINCT doc_id) AS a FROM docs), "
    "sums AS (SELECT s.query_id, w.doc_id, sum(w.tfidf) AS tfidf, sum(w.tfidf / m.norm) AS cosine, "
    "          sum(ln(1 + (n_docs - df + 0.5) / (df + 0.5)) * 2.2 * cnt / (cnt + 1.2 * (0.25 + 0.75 * length / a))) AS bm25 "
    "          FROM set_terms s JOIN weights w USING (term) JOIN measured m USING (doc_id) CROSS JOIN n CROSS JOIN mean_length "
    "          GROUP BY s.query_id, w.doc_id), "
    "scored AS (UNPIVOT sums ON tfidf, cosine, bm25 INTO NAME formula VALUE score), "
    "placed AS (SELECT *, row_number() OVER (PARTITION BY formula, query_id ORDER BY round(score, 6) DESC, doc_id DESC) AS position "
    "          FROM scored), "
    "per_hit AS (SELECT formula, p.query_id, count(*) FILTER (WHERE gain >= 2) AS n_relevant, "
    "          sum(coalesce((pow(2.0, gain) - 1) / log2(position + 1), 0)) AS dcg "
    "          FROM placed p LEFT JOIN gains g ON g.query_id = p.query_id AND g.doc_name = p.doc_id "
    "          WHERE position <= 10 GROUP BY formula, p.query_id)",
)

HIT_SNIPPETS = with_requests(
    'SELECT query_id, position, doc_id, path, "offset", line, CAST(n AS INTEGER) AS n_terms FROM ('
    ' SELECT *, row_number() OVER (PARTITION BY query_id, position ORDER BY n DESC, path, "offset") AS place FROM held) '
    'JOIN lines USING (path, "offset") WHERE place = 1',
    extra=_BATCH_SCORES + ", "
    'held AS (SELECT r.query_id, r.position, r.doc_id, t.path, t."offset", count(DISTINCT t.term) AS n '
    "          FROM ranked r JOIN set_terms s USING (query_id) JOIN terms t ON t.doc_id = r.doc_id AND t.term = s.term "
    "          WHERE r.position <= 10 GROUP BY ALL)",
)

# Searches for the most requested query set.
MATCHED_POPULAR_TERMS = with_requests(
    f"SELECT term, doc_id, tfidf FROM weights WHERE list_contains({POPULAR_SET}, term)"
)

POPULAR_SEARCH_SCORES = with_requests(
    f"SELECT doc_id, sum(tfidf) AS score FROM weights WHERE list_contains({POPULAR_SET}, term) GROUP BY doc_id"
)

POPULAR_SEARCH_RANKED = with_requests(
    "SELECT doc_id, score, row_number() OVER (ORDER BY round(score, 6) DESC, doc_id DESC) AS position FROM "
    f"(SELECT doc_id, sum(tfidf) AS score FROM weights WHERE list_contains({POPULAR_SET}, term) GROUP BY doc_id)"
)

LEARNED_QUERY_TERM_WEIGHTS = with_requests(
    "SELECT term, n_judged, n_relevant, n_holding, n_relevant_holding, "
    "ln(((n_relevant_holding + 0.5) * (n_judged - n_holding - n_relevant + n_relevant_holding + 0.5)) / "
    "((n_holding - n_relevant_holding + 0.5) * (n_relevant - n_relevant_holding + 0.5))) AS weight FROM ("
    " SELECT s.term, count(*) AS n_judged, CAST(sum(l.label) AS BIGINT) AS n_relevant,"
    "        count(c.term) AS n_holding, count(c.term) FILTER (WHERE l.label = 1) AS n_relevant_holding"
    " FROM (SELECT query_id, doc_name, CASE WHEN avg(grade) >= 2 THEN 1 ELSE 0 END AS label"
    "       FROM (SELECT DISTINCT * FROM judgments) GROUP BY query_id, doc_name HAVING avg(grade) IS NOT NULL) l"
    " JOIN set_terms s USING (query_id)"
    " LEFT JOIN counts c ON c.term = s.term AND c.doc_id = l.doc_name"
    " GROUP BY s.term)"
)
