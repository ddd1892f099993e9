"""Brute-force DuckDB implementations of the corpus reports that SQL can fully express. For small tables only."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT wanted.vec_id AS query_id, other.vec_id, list_inner_product(wanted.steps, other.steps)::BIGINT AS score
    FROM vectors wanted JOIN vectors other ON wanted.vec_id <> other.vec_id
    WHERE wanted.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

REPEATED_SUBSTRINGS = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents
), windows AS (
    SELECT doc_id, start, bytes[start + 1 : start + 50] AS content
    FROM (SELECT doc_id, bytes, unnest(range(n_bytes - 49)) AS start FROM texts)
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), gaps AS (
    -- What lies before each repeated window, and before the end of the text, back to the previous repeated window.
    SELECT doc_id, start AS gap_end, lag(start + 50) OVER (PARTITION BY doc_id ORDER BY start) AS gap_start
    FROM (SELECT doc_id, start FROM repeats UNION ALL SELECT doc_id, n_bytes FROM texts)
), remains AS (
    SELECT
        doc_id,
        n_bytes,
        count(*) FILTER (gap_end < n_bytes) AS n_spans,
        unhex(string_agg(hex(bytes[coalesce(gap_start, 0) + 1 : gap_end]), '' ORDER BY gap_end)) AS kept
    FROM gaps JOIN texts USING (doc_id)
    WHERE gap_start IS NULL OR gap_start < gap_end OR gap_end = n_bytes
    GROUP BY doc_id, n_bytes
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256 FROM remains
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), sequences AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM sequences JOIN letters ON NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * list_unique(words) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), steps AS (
    SELECT part, quality, toxic, fails, filter_order, letter, strpos(filter_order, letter)::INT AS step,
        coalesce(list_filter(range(1, 6), lambda place: contains(fails, filter_order[place]))[1], 6) AS removed_at
    FROM judged, sequences, letters
    WHERE length(filter_order) = 5
)
SELECT
    part,
    filter_order,
    step,
    count(*) FILTER (removed_at > step) AS kept,
    count(*) FILTER (removed_at = step) AS removed,
    count(*) FILTER (removed_at < step AND contains(fails, letter)) AS redundant,
    count(*) FILTER (fails = letter) AS unique_fails,
    count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
    count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM steps
GROUP BY part, filter_order, step, letter
"""
