"""Reference implementations of selected corpus plans in DuckDB SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

WORDS_OUTSIDE_REPEATS = f"""
    WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS k FROM texts),
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 33)) AS k,
               unnest([md5(array_to_string(words[i:i + 34], ' '))
                       FOR i IN range(1, len(words) - 33)]) AS name
        FROM texts),
    repeats AS (
        (SELECT doc_id, k, name, 35 AS n FROM windows QUALIFY count(*) OVER (PARTITION BY name) > 1)
        UNION ALL
        SELECT a.doc_id, a.k, md5(a.name || b.name), 2 * a.n
        FROM repeats a JOIN repeats b ON b.doc_id = a.doc_id AND b.k = a.k + a.n
        QUALIFY count(*) OVER (PARTITION BY a.name, b.name) > 1),
    covered AS (SELECT DISTINCT doc_id, k + unnest(range(35)) AS k FROM repeats WHERE n = 35),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY k) AS text
        FROM words ANTI JOIN covered USING (doc_id, k) GROUP BY doc_id),
    longest AS (SELECT doc_id, max(n) AS n FROM repeats GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(text, '')) AS kept_sha256, coalesce(n, 0)::BIGINT AS repeat_length
    FROM texts LEFT JOIN kept USING (doc_id) LEFT JOIN longest USING (doc_id)"""

SHINGLE_COMPONENTS = f"""
    WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS.format(_LOWERCASE_TEXT)} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i:i + 4], ' ')
                       FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM texts WHERE len(words) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2),
    links AS (
        SELECT one, other
        FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)),
    reached AS (
        SELECT doc_id, doc_id AS one FROM texts
        UNION SELECT doc_id, other FROM reached JOIN links USING (one))
    SELECT doc_id, n AS n_shingles, min(one) AS component_id
    FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2"""

ARCHIVED_RECORDS = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest
        FROM pages),
    originals AS (
        SELECT *, CASE WHEN payload_bytes >= 100
                       THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
                  END AS refers_to
        FROM payloads)
    SELECT page_id, payload_bytes, payload_digest,
           CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM originals"""
