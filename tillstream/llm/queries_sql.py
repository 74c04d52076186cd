"""Brute-force reference implementations of the deduplication queries in DuckDB SQL."""

_LOWERED_CTE = r"""
    lowered AS (
        SELECT doc_id, text, translate(coalesce(text, ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
        FROM documents)"""

EXACT_DEDUP = f"""
    WITH {_LOWERED_CTE}
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
    FROM lowered WINDOW copies AS (PARTITION BY lowered)"""

NEAR_DEDUP = rf"""
    WITH RECURSIVE {_LOWERED_CTE},
    words AS (SELECT doc_id, regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS w FROM lowered),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(w) - 2, 2)),
            lambda i: array_to_string(w[i:i + 3], ' '))) AS shingle
        FROM words WHERE len(w) > 0),
    sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
    common AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT one, other FROM common
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
    reachable(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached)
    SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id,
        doc_id = min(reached) AS kept, count(*) AS component_size
    FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""

LINE_DEDUP = rf"""
    WITH {_LOWERED_CTE},
    lines AS (
        SELECT doc_id, generate_subscripts(string_split(text, chr(10)), 1) - 1 AS line_no,
            unnest(string_split(text, chr(10))) AS line,
            list_distinct(regexp_extract_all(
                unnest(string_split(lowered, chr(10))), '[^\x20\x09-\x0D]+')) AS tokens
        FROM lowered WHERE text != ''),
    uses AS (SELECT doc_id, line_no, len(tokens) AS n, unnest(tokens) AS token FROM lines),
    repeats AS (
        SELECT DISTINCT a.doc_id, a.line_no, true AS removed
        FROM uses a JOIN uses b ON a.token = b.token
            AND (b.doc_id < a.doc_id OR b.doc_id = a.doc_id AND b.line_no < a.line_no)
        GROUP BY a.doc_id, a.line_no, a.n, b.doc_id, b.line_no, b.n
        HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
    cleaned AS (
        SELECT doc_id, count(*) AS n_lines,
            string_agg(line, chr(10) ORDER BY line_no) FILTER (removed IS NULL) AS kept,
            list(line_no ORDER BY line_no) FILTER (removed) AS removed_lines
        FROM lines LEFT JOIN repeats USING (doc_id, line_no) GROUP BY doc_id)
    SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(kept, '') END AS text,
        coalesce(n_lines, 0) AS n_lines, coalesce(removed_lines, []) AS removed_lines
    FROM documents LEFT JOIN cleaned USING (doc_id)"""
