"""DuckDB reference queries that reproduce each result, or the subset of its columns that needs no model."""

EXACT_GROUPS = """
SELECT doc_id,
       max(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       doc_id = max(doc_id) OVER equal_texts AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal_texts AS (PARTITION BY coalesce(text, ''))
"""

URL_RULE_MATCHES = """
WITH rules(host, path) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, arg_max(rules.host || rules.path, length(rules.host || rules.path)) AS rule
FROM urls
LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
GROUP BY ALL
"""

WORD_FREQUENCY_SCORES = r"""
WITH RECURSIVE checksums(doc_id, digits, step, crc) AS (
    SELECT doc_id, doc_id::VARCHAR, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, digits, step + 1, xor(fed >> 1, (fed & 1) * 3988292384)
    FROM (SELECT *, xor(crc, if(step % 8 = 0, ascii(digits[step // 8 + 1]), 0)) AS fed FROM checksums)
    WHERE step < 8 * length(digits)
),
tokens AS (
    SELECT doc_id,
           xor(crc, 4294967295) % 5 = 1 AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM documents JOIN checksums USING (doc_id)
    WHERE step = 8 * length(digits)
),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT sum(n) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(n, 0) + 0.5) / (SELECT sum(n) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
