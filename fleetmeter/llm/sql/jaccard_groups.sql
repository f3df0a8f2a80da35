WITH RECURSIVE texts AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
            lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS n_shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.doc_id, partner
    FROM shared
    JOIN sizes AS one ON one.doc_id = shared.doc_id
    JOIN sizes AS other ON other.doc_id = partner
    WHERE 100 * n_shared >= 80 * (one.n_shingles + other.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS member FROM sizes
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member
)
SELECT doc_id, n_shingles,
    (SELECT min(member) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
