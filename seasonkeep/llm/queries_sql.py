"""DuckDB SQL reference implementations of the corpus queries that have exactly defined results."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DEDUP_SQL = r"""
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS key
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY key) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(key) AS text_sha256
FROM squeezed
WINDOW best AS (PARTITION BY key ORDER BY size DESC, doc_id NULLS LAST)
"""

NEAR_DEDUP_SQL = rf"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents
),
sets AS (
    SELECT doc_id, CASE WHEN len(w) < 2 THEN w ELSE list_distinct(
        list_transform(list_zip(w[:-2], w[2:]), lambda pair: pair[1] || ' ' || pair[2])
    ) END AS shingles
    FROM words
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
),
components AS (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN components USING (doc_id)
"""

LINE_DEDUP_SQL = rf"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
),
keyed AS MATERIALIZED (
    SELECT *, regexp_replace({_LOWER_TEXT}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM (SELECT row, doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS n FROM split)
),
shared AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
    SELECT *, coalesce(owner != doc_id, false) AS goes FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY n) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY row, doc_id
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS w FROM benchmark),
windows AS (
    SELECT item, least(len(w), 13) AS size, array_to_string(w[i:i + 12], ' ') AS phrase
    FROM items, generate_series(1, greatest(len(w) - 12, 1)) AS starts(i) WHERE len(w) > 0
),
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents
),
onward AS (
    SELECT row, i, list(word) OVER (
        PARTITION BY row ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS w
    FROM (SELECT row, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM texts)
),
phrases AS (
    SELECT row, i, size, array_to_string(w[:size], ' ') AS phrase
    FROM onward, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT row, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS names
    FROM (SELECT row, item, unnest(range(i, i + size)) AS place
          FROM phrases JOIN windows USING (size, phrase))
    GROUP BY row
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(names, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(w), false) AS contaminated
FROM texts LEFT JOIN hits USING (row)
"""
