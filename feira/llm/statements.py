"""Reference DuckDB SQL queries for some of the reports.

The queries favour readability over scalability and share no optimizations with the operators.
The tests compare the results of both implementations.
"""

_ASCII_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

JACCARD_GROUPS_SQL = rf"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id
FROM documents
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words FROM benchmark WHERE item NOTNULL),
passages AS (
    SELECT item, least(len(words), 10) AS width, unnest(
        [array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]
    ) AS passage
    FROM items WHERE len(words) > 0
),
worded AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, {_WORDS_SQL} AS words FROM documents
),
windows AS (
    SELECT number, width, unnest(range(len(words))) AS place, unnest(
        [array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words))]
    ) AS passage
    FROM worded, (SELECT DISTINCT width FROM passages)
),
hits AS (
    SELECT number, item, unnest(range(place, place + width)) AS word
    FROM windows JOIN passages USING (width, passage)
),
found AS (
    SELECT number, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hit NOTNULL AS contaminated
FROM worded LEFT JOIN found USING (number)
"""
