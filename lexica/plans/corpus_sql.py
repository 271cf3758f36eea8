"""DuckDB SQL that states what the corpus jobs return, used to test them.

Each constant is a complete query over views named like the tables
(``corpus_lines``, ``corpus_files``, ...).  DuckDB's regular expressions and
``lower`` differ from Java's in a few places, so the SQL spells out the
tokenizer classes and emulates the full Unicode lower-casing that Spark applies
(a dotted capital I becomes ``i`` plus U+0307; a final capital sigma becomes
``ς``).
"""

from lexica.functions.text import TOKEN_PATTERN

# Lower-case a term like Spark does.  Applied to a column named ``piece``.
LOWER_PIECE = (
    "lower(regexp_replace(regexp_replace(piece, 'İ', 'i̇', 'g'), "
    "'([\\p{Lu}\\p{Ll}\\p{Lt}]\\p{Mn}*)Σ(\\p{Mn}*)([^\\p{Lu}\\p{Ll}\\p{Lt}\\p{Mn}]|$)', "
    "'\\1ς\\2\\3', 'g'))"
)

HIDDEN = "(starts_with(regexp_extract(path, '[^/]*$'), '_') OR starts_with(regexp_extract(path, '[^/]*$'), '.'))"

# Shared definitions: visible lines, terms, counts, N, df and weights.
CORPUS_CTES = f"""
lines AS (
    SELECT DISTINCT path, "offset", line FROM corpus_lines WHERE NOT {HIDDEN}
),
docs AS (
    SELECT path, "offset", regexp_extract(path, '[^/]*$') AS doc_id, line FROM lines
),
pieces AS (
    SELECT path, "offset", doc_id, regexp_extract_all(line, '{TOKEN_PATTERN}') AS toks FROM docs
),
raw_terms AS (
    SELECT path, "offset", doc_id, unnest(toks) AS piece, generate_subscripts(toks, 1) AS ordinal FROM pieces
),
terms AS (
    SELECT path, "offset", CAST(ordinal AS INTEGER) AS ordinal, doc_id, {LOWER_PIECE} AS term FROM raw_terms
),
counts AS (
    SELECT term, doc_id, count(*) AS cnt FROM terms GROUP BY term, doc_id
),
visible AS (
    SELECT DISTINCT path FROM (SELECT path FROM corpus_files UNION ALL SELECT path FROM corpus_lines)
    WHERE NOT {HIDDEN}
),
n AS (SELECT count(*) AS n_docs FROM visible),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
weights AS (
    SELECT c.term, c.doc_id, c.cnt, 1 + log10(c.cnt) AS tf, d.df,
           log10(1 + n.n_docs // d.df) AS idf,
           (1 + log10(c.cnt)) * log10(1 + n.n_docs // d.df) AS tfidf
    FROM counts c JOIN dfs d USING (term) CROSS JOIN n
)
"""


def with_corpus(select: str) -> str:
    """A full query: the shared definitions followed by ``select``."""
    return f"WITH {CORPUS_CTES} {select}"


READ_CORPUS = with_corpus('SELECT path, "offset", doc_id, line FROM docs')

TOKENS = with_corpus('SELECT path, "offset", ordinal, doc_id, term FROM terms')

CORPUS_SIZE = with_corpus("SELECT n_docs FROM n")

TERM_COUNTS = with_corpus("SELECT term, doc_id, cnt FROM counts")

TERM_FREQUENCIES = with_corpus("SELECT term, doc_id, tf FROM weights")

DOCUMENT_FREQUENCIES = with_corpus("SELECT term, df FROM dfs")

INVERSE_DOCUMENT_FREQUENCIES = with_corpus("SELECT DISTINCT term, df, idf FROM weights")

TFIDF_INDEX = with_corpus("SELECT term, doc_id, tf, df, idf, tfidf FROM weights")

STORED_INDEX = with_corpus("SELECT term, doc_id, tf, tfidf FROM weights")

TERM_STATISTICS = with_corpus(
    "SELECT term, count(*) AS df, sum(cnt) AS cf, log10(1 + any_value(n_docs) // count(*)) AS idf "
    "FROM counts CROSS JOIN n GROUP BY term"
)

POSTINGS = with_corpus(
    "SELECT term, list(struct_pack(doc_id := doc_id, tf := tf) ORDER BY doc_id) AS postings "
    "FROM weights GROUP BY term"
)


def query_set_sql(terms) -> str:
    """SQL list literal of a query set, lower-cased like the tokenizer."""
    quoted = ", ".join("'" + t.replace("'", "''") + "'" for t in terms)
    return f"(SELECT list_distinct(list_transform([{quoted}]::VARCHAR[], lambda piece: {LOWER_PIECE})))"


def matched_terms(terms) -> str:
    """Index rows of the query terms."""
    return with_corpus(
        f"SELECT term, doc_id, tfidf FROM weights WHERE list_contains({query_set_sql(terms)}, term)"
    )


def search_scores(terms) -> str:
    """Summed weights of the query terms per document."""
    return with_corpus(
        f"SELECT doc_id, sum(tfidf) AS score FROM weights "
        f"WHERE list_contains({query_set_sql(terms)}, term) GROUP BY doc_id"
    )


def ranked_search(terms) -> str:
    """Scores ranked by rounded score descending, then doc_id descending."""
    return with_corpus(
        f"SELECT doc_id, score, row_number() OVER (ORDER BY round(score, 6) DESC, doc_id DESC) AS position "
        f"FROM (SELECT doc_id, sum(tfidf) AS score FROM weights "
        f"WHERE list_contains({query_set_sql(terms)}, term) GROUP BY doc_id)"
    )
