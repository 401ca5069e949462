from collections import Counter

from tests.by_hand import (
    as_text,
    first_non_null,
    group_by,
    split_nonblank_lines,
    read_json,
    parse_csv_records,
)
from tests.comparing import assert_rows
from topicloom.plans import landing

STORED_POST_SCHEMA = "post_id bigint, account_id bigint, created_at timestamp, landed_at timestamp, text string, outcome string"


def assert_quarantined(spark, folder, lines):
    quarantine_df = spark.read.json(
        f"{folder}/quarantine", "path string, raw_line string"
    ).select("path", "raw_line")
    assert_rows(
        quarantine_df, [(line.path, line.line) for line in lines if line.record is None]
    )


def test_read_story_files(spark, world):
    expected = [
        (
            (line.path, False, None, None, None, line.line)
            if line.record is None
            else (
                line.path,
                True,
                *(
                    as_text(line.record.get(name))
                    for name in ("title", "summary", "site")
                ),
                None,
            )
        )
        for line in world.json_lines("web_stories/.*")
    ]
    schema = "path string, ok boolean, title string, summary string, site string, raw_line string"
    assert_rows(landing.read_story_files(spark, world.folder), expected, schema)


def test_infer_story_schema(spark, world):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    fields = [
        (field, json_types.get(type(value), "null"), line.path)
        for line in world.json_lines("web_stories/.*")
        for field, value in (line.record or {}).items()
    ]
    expected = [
        (*key, len(group), len(set(group)))
        for key, group in group_by(fields, lambda entry: entry[:2]).items()
    ]
    schema = "field string, kind string, n_records bigint, n_files bigint"
    assert_rows(landing.infer_story_schema(spark, world.folder), expected, schema)


def test_read_headline_files(spark, world):
    schema = "source string, path string, published string, headline string"
    assert_rows(
        landing.read_headline_files(spark, world.folder), world.headlines, schema
    )


def test_read_post_pages(spark, world, tmp_path):
    assert_rows(
        landing.read_post_pages(spark, world.folder, str(tmp_path)),
        [tuple(vars(post).values()) for post in world.polled],
        "path string, post_id bigint, account_id bigint, created_at timestamp, fetched_at timestamp, text string",
    )
    assert_quarantined(spark, tmp_path, world.json_lines("posts/.*"))


def test_build_corpus_from_files(spark, world, tmp_path):
    expected = [("web_stories", *story) for story in world.story_articles]
    expected += [
        (source, path, headline)
        for source, path, _, headline in world.headlines
        if headline is not None
    ]
    corpus_df = landing.build_corpus_from_files(spark, world.folder, str(tmp_path))
    assert_rows(corpus_df, expected, "source string, path string, article string")
    assert_quarantined(spark, tmp_path, world.json_lines("web_stories/.*"))
    assert spark.read.json(f"{tmp_path}/corpus").select(
        "record_id"
    ).distinct().count() == len(expected)


def test_audit_landed_files(spark, world):
    file_stats = {}
    for file in world.files(r"(web_stories|posts)/.*|corpus/[^/]*\.json"):
        malformed_counts = Counter(
            read_json(line, dict) is None for line in split_nonblank_lines(file.content)
        )
        file_stats[file.path] = (
            "json_lines",
            malformed_counts[False],
            malformed_counts[True],
        )
    for file in world.files(
        "(feed_titles|radio_headlines|press_articles|city_headlines)/.*"
    ):
        header, *records = parse_csv_records(file.content) or [[]]
        file_stats[file.path] = (
            "csv",
            len(records),
            sum(len(record) != len(header) for record in records),
        )
    for file in world.files("(accounts|catalog)/.*"):
        elements = read_json(file.content, list)
        file_stats[file.path] = (
            "json_array",
            len(elements or []),
            int(elements is None),
        )
    expected = []
    for file in world.files(".*"):
        file_format, *counts = file_stats.get(file.path, ("ignored", 0, 0))
        expected.append((file.path, file_format, len(file.content.encode()), *counts))
    schema = "path string, kind string, n_bytes bigint, n_records bigint, n_bad bigint"
    assert_rows(landing.audit_landed_files(spark, world.folder), expected, schema)


def test_merge_post_pages_upserts_idempotently(spark, world, tmp_path):
    store = {
        post.post_id: (
            post.post_id,
            post.account_id,
            post.created_at,
            post.landed_at,
            post.text,
            "kept",
        )
        for post in world.posts
    }
    for post_id, account_id, created_at, fetched_at, text, _ in world.latest_polled():
        if post_id not in store or fetched_at > store[post_id][3]:
            outcome = "updated" if post_id in store else "inserted"
            store[post_id] = (
                post_id,
                account_id,
                created_at,
                fetched_at,
                text,
                outcome,
            )

    assert_rows(
        landing.merge_post_pages(spark, world.folder, str(tmp_path)),
        store.values(),
        STORED_POST_SCHEMA,
    )
    rerun_df = landing.merge_post_pages(spark, world.folder, str(tmp_path))
    assert_rows(rerun_df, [(*post[:-1], "kept") for post in store.values()])
    assert_quarantined(spark, tmp_path, world.json_lines("posts/.*"))


def test_merge_account_lists_upserts_idempotently(spark, world, tmp_path):
    files = {
        file.path: read_json(file.content, list) for file in world.files("accounts/.*")
    }
    entries = [
        (path, entry)
        for path, elements in files.items()
        for entry in elements or []
        if isinstance(entry, dict)
    ]
    incoming = group_by(
        [pair for pair in entries if type(pair[1].get("id")) is int],
        lambda pair: pair[1]["id"],
    )
    existing = group_by(
        sorted(world.table("accounts"), key=lambda row: row.list_pos),
        lambda row: row.account_id,
    )
    expected = []
    for account in {*incoming, *existing}:
        handles = [
            (path, entry["handle"])
            for path, entry in incoming[account]
            if entry.get("handle") is not None
        ]
        handle = first_non_null(
            *(handle for _, handle in sorted(handles)[::-1]),
            *(row.handle for row in existing[account]),
        )
        list_pos = first_non_null(*(row.list_pos for row in existing[account]))
        expected.append((account, handle, list_pos, not existing[account]))

    for _ in range(2):
        merged_df = landing.merge_account_lists(spark, world.folder, str(tmp_path))
        assert_rows(
            merged_df,
            expected,
            "account_id bigint, handle string, list_pos bigint, is_new boolean",
        )
    quarantine_df = spark.read.json(f"{tmp_path}/quarantine", "path string")
    assert_rows(
        quarantine_df, [(path,) for path, elements in files.items() if elements is None]
    )
