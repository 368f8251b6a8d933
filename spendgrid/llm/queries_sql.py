"""DuckDB SQL reference implementations of the corpus queries that have exact expected results."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_CASE_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_CASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_WORDS_SQL = rf"regexp_extract_all({_LOWER_CASE_SQL}, '[^\x20\x09-\x0D]+')"

ARCHIVED_RECORDS = """
    SELECT page_id, strlen(payload)::BIGINT AS payload_bytes,
        array_to_string([
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[5 * i + 1 : 5 * i + 5])::INT]
            FOR i IN range(32)], '') AS payload_digest,
        if(page_id = last, 'response', 'revisit') AS record_type, nullif(last, page_id) AS refers_to
    FROM (
        SELECT page_id, payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
            max(page_id) OVER (PARTITION BY payload) AS last
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""

CONTAMINATED_WORDS = f"""
    WITH docs AS MATERIALIZED (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
    windows AS MATERIALIZED (
        SELECT item_id, n, unnest([words[i + 1 : i + n] FOR i IN range(len(words) - n + 1)]) AS run
        FROM (SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark)
        WHERE n > 0),
    runs AS (
        SELECT doc_id, unnest(range(len(words) - n + 1)) AS start,
            unnest([words[i + 1 : i + n] FOR i IN range(len(words) - n + 1)]) AS run
        FROM docs, (SELECT DISTINCT n FROM windows)),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, list(DISTINCT item_id::VARCHAR) AS items
        FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS place
            FROM runs JOIN windows USING (run))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
        items IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""

DUPLICATE_GROUPS = f"""
    WITH RECURSIVE sets AS MATERIALIZED (
        SELECT doc_id, list_distinct([
            array_to_string(words[i + 1 : i + 2], ' ')
            FOR i IN range(if(len(words) = 1, 1, len(words) - 1))]) AS shingles
        FROM (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents)),
    members AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM members AS a JOIN members AS b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
    reachable(origin, doc_id) AS (
        SELECT doc_id, doc_id FROM sets
        UNION SELECT origin, other FROM reachable JOIN links USING (doc_id))
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reachable GROUP BY doc_id)
    USING (doc_id)"""
