"""Reference SQL for queries on raw JSON landing files."""

from topicloom.plans.sql.fragments import json_lines

_STORY_LINES = json_lines("starts_with(path, 'web_stories/')")

READ_STORY_FILES = f"""
    SELECT path, record IS NOT NULL AS ok, record ->> 'title' AS title, record ->> 'summary' AS summary,
        record ->> 'site' AS site, CASE WHEN NOT ok THEN line END AS raw_line
    FROM {_STORY_LINES}
"""

INFER_STORY_SCHEMA = f"""
    SELECT field,
        CASE WHEN type = 'varchar' THEN 'string' WHEN type IN ('boolean', 'array', 'object', 'null') THEN type
            ELSE 'number' END AS kind,
        count(*) AS n_records, count(DISTINCT path) AS n_files
    FROM (
        SELECT path, field, lower(json_type(record -> field)) AS type
        FROM (SELECT path, record, unnest(json_keys(record)) AS field FROM {_STORY_LINES})
    )
    GROUP BY ALL
"""

READ_POST_PAGES = f"""
    SELECT path, try_cast(post ->> 'id' AS BIGINT) AS post_id,
        try_cast(record ->> 'account_id' AS BIGINT) AS account_id,
        try_cast(post ->> 'created_at' AS TIMESTAMPTZ) AS created_at,
        try_cast(record ->> 'fetched_at' AS TIMESTAMPTZ) AS fetched_at, post ->> 'text' AS text
    FROM (SELECT *, unnest(json_extract(record, '$.data[*]')) AS post FROM {json_lines("starts_with(path, 'posts/')")})
    WHERE post_id IS NOT NULL AND account_id IS NOT NULL AND fetched_at IS NOT NULL
"""

MERGE_POST_PAGES = f"""
    SELECT post_id, account_id, created_at, landed_at, text,
        CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER (PARTITION BY post_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
    FROM (
        SELECT *, true AS stored FROM posts
        UNION ALL BY NAME SELECT *, fetched_at AS landed_at, false AS stored FROM ({READ_POST_PAGES})
    )
    QUALIFY row_number() OVER (
        PARTITION BY post_id
        ORDER BY landed_at DESC, stored DESC, text DESC NULLS LAST, created_at DESC NULLS LAST, account_id DESC
    ) = 1
"""
