-- What is left of each text without the 50-byte strings of earlier documents, byte by byte.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS digits FROM documents
),
bytes AS (
    SELECT doc_id, unnest(digits) AS byte, generate_subscripts(digits, 1) AS place FROM texts
),
strings AS (
    SELECT *, string_agg(byte, '') OVER next_fifty AS string
    FROM bytes
    WINDOW next_fifty AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    )
),
repeats AS (
    SELECT doc_id, place, byte,
        length(string) = 2 * 50 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS is_repeat
    FROM strings
),
covered AS (
    SELECT *,
        bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed
    FROM repeats
),
runs AS (
    SELECT *, lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows_removed
    FROM covered
)
SELECT
    doc_id,
    count(byte) AS n_bytes,
    count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (is_removed AND NOT follows_removed) AS n_spans,
    sha256(
        unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), ''))
    ) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
