"""DuckDB SQL reference implementations of two corpus queries, independent of the Spark code."""

URL_VERDICTS = r"""
WITH rules(domain, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS passage
    FROM placed
), judged AS (
    SELECT *, place + 13 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM windows
), kept AS (
    SELECT doc_id, place, word FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING)
), texts AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN texts USING (doc_id)
"""
