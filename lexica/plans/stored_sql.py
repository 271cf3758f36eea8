"""DuckDB SQL that states what the stored-run jobs return, used to test them."""

from lexica.plans.corpus_sql import LOWER_PIECE
from lexica.plans.requests_sql import REQUEST_CTES

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL = r"^[+-]?(NaN|Infinity)$"

# Every stored index line once, split into key and raw value, parsed and classified.
STORED_CTES = rf"""
ilines AS (SELECT DISTINCT path, line_no, line FROM index_lines),
isplit AS (
    SELECT path, line_no, line, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
           CASE WHEN strpos(line, chr(9)) > 0 THEN regexp_extract(line, '(?s)^(.*)\t[^\t]*$', 1) END AS key,
           CASE WHEN strpos(line, chr(9)) > 0 THEN regexp_extract(line, '\t([^\t]*)$', 1) END AS raw
    FROM ilines
),
ikeyed AS (
    SELECT *, coalesce(strpos(key, '#####') > 0
                       AND strpos(regexp_extract(key, '(?s)^(.*)#####(.*)$', 2), chr(9)) = 0, false) AS parsed,
           regexp_extract(key, '(?s)^(.*)#####(.*)$', 1) AS piece
    FROM isplit
),
iparsed AS (
    SELECT path, line_no, line, folder, parsed,
           CASE WHEN parsed THEN {LOWER_PIECE} END AS term,
           CASE WHEN parsed THEN regexp_extract(key, '(?s)^(.*)#####(.*)$', 2) END AS doc_id,
           CASE WHEN parsed AND (regexp_matches(trim(raw, ' '), '{_DECIMAL}') OR regexp_matches(trim(raw, ' '), '{_SPECIAL}'))
                THEN CAST(trim(raw, ' ') AS DOUBLE) END AS value,
           CASE WHEN parsed THEN raw END AS raw
    FROM ikeyed
),
istatus AS (
    SELECT *, CASE WHEN line = '' THEN 'empty' WHEN NOT parsed THEN 'malformed'
                   WHEN value IS NULL THEN 'bad_value' ELSE 'ok' END AS status
    FROM iparsed
),
ilines_f AS (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder FROM ilines),
folder_sizes AS (
    SELECT folder, regexp_extract(folder, '[^/]*$') AS kind, count(*) AS n FROM ilines_f GROUP BY folder
),
slines AS (SELECT DISTINCT path, line_no, line FROM score_lines),
sparsed AS (
    SELECT path, line_no, line, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
           string_split(line, chr(9)) AS fields
    FROM slines WHERE line <> ''
),
scored AS (
    SELECT path, line_no, line, folder, fields[1] AS doc_id,
           NOT coalesce(len(fields) >= 2 AND regexp_matches(trim(fields[2], ' '), '{_DECIMAL}'), false) AS malformed,
           CASE WHEN len(fields) >= 2 AND regexp_matches(trim(fields[2], ' '), '{_DECIMAL}')
                THEN CAST(trim(fields[2], ' ') AS DOUBLE) END AS score
    FROM sparsed
),
score_folders AS (
    SELECT folder, count(*) AS n, bool_or(malformed) AS bad FROM scored GROUP BY folder
),
good_score_folder AS (SELECT folder FROM score_folders WHERE NOT bad ORDER BY n DESC, folder LIMIT 1),
index_folder AS (
    SELECT index_path AS folder FROM requests WHERE index_path IS NOT NULL
    GROUP BY index_path ORDER BY count(*) DESC, index_path LIMIT 1
),
index_query AS (
    SELECT query_terms FROM request_sets WHERE len(query_terms) > 0
      AND index_path = (SELECT folder FROM index_folder)
    GROUP BY query_terms ORDER BY count(*) DESC, min(query_id) LIMIT 1
),
largest_tf AS (SELECT folder FROM folder_sizes WHERE kind = 'tf' ORDER BY n DESC, folder LIMIT 1),
largest_wordcount AS (SELECT folder FROM folder_sizes WHERE kind = 'wordcount' ORDER BY n DESC, folder LIMIT 1),
tfidf_a AS (SELECT folder FROM folder_sizes WHERE kind = 'tfidf' ORDER BY n DESC, folder LIMIT 1),
tfidf_b AS (SELECT folder FROM folder_sizes WHERE kind = 'tfidf' ORDER BY n DESC, folder LIMIT 1 OFFSET 1)
"""


def with_stored(select: str) -> str:
    return f"WITH {REQUEST_CTES}, {STORED_CTES} {select}"


READ_TERM_TABLE = with_stored("SELECT path, line_no, term, doc_id, value, raw FROM iparsed WHERE parsed")

VALIDATED_INDEX_LINES = with_stored("SELECT path, line_no, status FROM istatus")

STORED_RUN_SUMMARY = with_stored(
    "SELECT folder, regexp_extract(folder, '[^/]*$') AS kind, count(*) AS n_lines, "
    "count(*) FILTER (WHERE status = 'ok') AS n_ok, count(*) FILTER (WHERE status = 'bad_value') AS n_bad_value, "
    "count(*) FILTER (WHERE status IN ('empty', 'malformed')) AS n_skipped, "
    "count(DISTINCT term) AS n_terms, count(DISTINCT doc_id) AS n_docs FROM istatus GROUP BY folder"
)

REJECTED_WEIGHTS = with_stored(
    "SELECT path, line_no, doc_id, raw FROM iparsed WHERE parsed AND value IS NULL "
    "AND folder = (SELECT folder FROM index_folder) AND list_contains((SELECT query_terms FROM index_query), term)"
)

STORED_SEARCH_SCORES = with_stored(
    "SELECT doc_id, coalesce(sum(value), 0.0) AS score FROM iparsed WHERE parsed "
    "AND folder = (SELECT folder FROM index_folder) AND list_contains((SELECT query_terms FROM index_query), term) "
    "GROUP BY doc_id"
)

READ_SCORES = with_stored(
    "SELECT path, line_no, doc_id, score FROM scored WHERE folder = (SELECT folder FROM good_score_folder)"
)

RANKED_SCORES = with_stored(
    "SELECT row_number() OVER (ORDER BY score DESC, doc_id DESC) AS position, doc_id, score FROM scored "
    "WHERE folder = (SELECT folder FROM good_score_folder)"
)

RANKED_SCORE_RUNS = with_stored(
    "SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY score DESC, doc_id DESC) AS position, "
    "doc_id, score FROM scored WHERE folder IN (SELECT folder FROM score_folders WHERE NOT bad)"
)

TFIDF_FROM_STORED_TF = with_stored(
    "SELECT path, line_no, term, doc_id, value * log10(1 + (n.n // d.df)) AS tfidf "
    "FROM (SELECT * FROM iparsed WHERE parsed AND folder = (SELECT folder FROM largest_tf)) r "
    "JOIN (SELECT term, count(*) AS df FROM iparsed WHERE parsed AND folder = (SELECT folder FROM largest_tf) "
    "      GROUP BY term) d USING (term) "
    "CROSS JOIN (SELECT greatest(count(DISTINCT doc_id), 1) AS n FROM iparsed WHERE parsed "
    "      AND folder = (SELECT folder FROM largest_tf)) n"
)

TERM_FREQUENCY_FROM_COUNTS = with_stored(
    "SELECT path, line_no, term, doc_id, CASE WHEN value >= 1 AND value = floor(value) AND NOT isinf(value) "
    "AND NOT isnan(value) THEN 1 + log10(value) END AS tf FROM iparsed "
    "WHERE parsed AND folder = (SELECT folder FROM largest_wordcount)"
)

INDEX_RUN_DIFF = with_stored(
    "SELECT coalesce(a.term, b.term) AS term, coalesce(a.doc_id, b.doc_id) AS doc_id, a.value AS value_a, "
    "b.value AS value_b, CASE WHEN a.term IS NULL THEN 'added' WHEN b.term IS NULL THEN 'removed' "
    "WHEN a.value IS NOT DISTINCT FROM b.value THEN 'same' ELSE 'changed' END AS change FROM "
    "(SELECT term, doc_id, sum(value) AS value FROM iparsed WHERE parsed AND folder = (SELECT folder FROM tfidf_a) "
    " GROUP BY term, doc_id) a FULL OUTER JOIN "
    "(SELECT term, doc_id, sum(value) AS value FROM iparsed WHERE parsed AND folder = (SELECT folder FROM tfidf_b) "
    " GROUP BY term, doc_id) b ON a.term = b.term AND a.doc_id = b.doc_id"
)
