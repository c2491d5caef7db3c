"""Brute-force DuckDB reference queries for the jobs that have an exact result.

The queries use no sketches or hashing, and are written to be easy to verify rather than to scale. They read views named
after the input tables and assume every document has a unique id. The tests compare each job with its reference query.
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH items AS (
    SELECT row_number() OVER (ORDER BY item_id, words) AS id, item_id, words, least(len(words), 5) AS width
    FROM (SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM benchmark)
    WHERE len(words) >= 3
), texts AS (
    SELECT true AS is_item, id, words, width FROM items
    UNION ALL
    SELECT false, doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+'),
        unnest((SELECT list(DISTINCT width) FROM items))
    FROM documents
), shingles AS (
    SELECT DISTINCT is_item, id, string_agg(word, ' ') OVER onward AS shingle
    FROM (SELECT is_item, id, width, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY is_item, id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
    QUALIFY count(*) OVER onward = width
), leaks AS (
    SELECT doc.id AS doc_id, item.id, count(*) / size AS containment
    FROM (SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item) AS item
    JOIN shingles AS doc ON doc.shingle = item.shingle AND NOT doc.is_item
    GROUP BY doc.id, item.id, size
    HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(id) > 0 AS contaminated, count(id) AS n_items, coalesce(max(containment), 0) AS containment,
    first(item_id ORDER BY containment DESC, item_id NULLS FIRST) AS item_id
FROM documents LEFT JOIN leaks USING (doc_id) LEFT JOIN items USING (id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER onward AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER onward = 3 OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT one.doc_id AS member, other.doc_id AS neighbour
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, neighbour FROM reached JOIN links USING (member)
)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
