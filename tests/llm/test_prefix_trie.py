"""All chat turns in these tests are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, nullifzero, regexp_count

from tests.comparing import assert_rows
from tests.llm.documents import with_conflicting_columns
from topicloom.llm.prefix_trie import build_prefix_trie
from topicloom.llm.ternary_tree import ROOT, TernaryTree
from topicloom.sources.files import create_local_dataframe

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"


def reference_trie(chats, size_of=lambda text: len(text.encode())):
    """Build the expected trie rows using a prefix dictionary. ``chats`` maps IDs to lists of (role, text)."""
    node_ids = {None: 0}
    members = defaultdict(list)
    terminal_ids = defaultdict(list)
    for conv_id, turns in sorted(chats.items()):
        members[node := 0].append(conv_id)
        for depth, turn in enumerate(turns, start=1):
            members[
                node := node_ids.setdefault((node, depth, turn), len(node_ids))
            ].append(conv_id)
        terminal_ids[node].append(conv_id)
    rows = []
    child_counts = Counter()
    leaf_counts = Counter()
    savings = Counter()
    for edge, node in reversed(node_ids.items()):
        parent, depth, (_, text) = edge or (None, 0, ("", ""))
        leaf_counts[node] = leaf_counts[node] or 1
        savings[node] += (len(members[node]) - 1) * size_of(text)
        digest = hashlib.sha256(
            ",".join(map(str, terminal_ids[node])).encode()
        ).hexdigest()
        stats = (
            len(members[node]),
            child_counts[node],
            leaf_counts[node],
            savings[node],
            digest,
            len(terminal_ids[node]),
        )
        rows.append(
            (
                members[node][0],
                depth,
                edge and members[parent][0],
                *stats,
                size_of(text),
            )
        )
        child_counts[parent] += 1
        leaf_counts[parent] += leaf_counts[node]
        savings[parent] += savings[node]
    return rows


def create_turns_df(spark, chats):
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    return create_local_dataframe(
        spark, random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA
    )


def create_conversations_df(spark, ids):
    return create_local_dataframe(
        spark, [(conv_id,) for conv_id in ids], "conv_id bigint"
    )


def branching_chats():
    """Generate conversations where a third are identical, some are empty and most share a prefix."""
    rng = random.Random(0)

    def generate_chat():
        texts = rng.choices(
            ["yes", "nö", "", "maybe so"], [8, 2, 1, 1], k=rng.randrange(8)
        )
        return [(rng.choice(["user"] * 9 + ["tool"]), text) for text in texts]

    ids = rng.sample(range(-50, 2_000), 450)
    return {
        conv_id: [("user", "yes")] * 3 if i % 3 == 0 else generate_chat()
        for i, conv_id in enumerate([2**62, *ids])
    }


@pytest.mark.parametrize("shard_turns", [4, 37, 100_000])
def test_trie_is_independent_of_shard_size(spark, shard_turns):
    chats = branching_chats()
    turns_df = with_conflicting_columns(
        create_turns_df(spark, chats), "depth", "size", "digest"
    )
    assert_rows(
        build_prefix_trie(
            turns_df, create_conversations_df(spark, chats), shard_turns=shard_turns
        ),
        reference_trie(chats),
    )


@pytest.mark.parametrize(("band_turns", "shard_turns"), [(1, 100_000), (2, 9), (3, 60)])
def test_trie_is_independent_of_band_size(spark, band_turns, shard_turns):
    chats = branching_chats()
    turns_df = with_conflicting_columns(
        create_turns_df(spark, chats), "band", "number", "path"
    )
    trie_df = build_prefix_trie(
        turns_df,
        create_conversations_df(spark, chats),
        shard_turns=shard_turns,
        band_turns=band_turns,
    )
    assert_rows(trie_df, reference_trie(chats))


def test_skewed_conversation_is_built_across_bands_and_shards(spark):
    turns = [("user", str(i % 3)) for i in range(3_000)]
    # Identical bands form distinct prefixes when reordered or preceded by a different first turn.
    chats = {
        5: turns,
        4: turns[:640],
        3: [*turns[20:40], *turns[:20], *turns[40:99]],
        2: [("tool", "0"), *turns[1:99]],
    }
    assert_rows(
        build_prefix_trie(create_turns_df(spark, chats), shard_turns=30, band_turns=20),
        reference_trie(chats),
    )


def test_custom_size_column_without_broadcast_joins(spark, nothing_fits):
    chats = {conv_id: turns for conv_id, turns in branching_chats().items() if turns}
    turns = create_turns_df(spark, chats).withColumn(
        "n_words", nullifzero(regexp_count("text", lit(r"\S+")))
    )
    expected = reference_trie(chats, size_of=lambda text: len(text.split()))
    assert_rows(build_prefix_trie(turns, size_col="n_words", shard_turns=50), expected)


def test_edge_case_turns(spark):
    long_text = "wörd " * 100_000
    rows = [
        *[
            (1, 5, None, None),
            (1, None, "system", long_text),
            (1, 7, "b", "a"),
            (1, 7, "a", "z"),
            (1, 7, "a", "b"),
        ],
        *[
            (2, 0, "system", long_text),
            (2, 1, "", ""),
            (2, 2, "a", "b"),
            (2, 2, "a", "b"),
        ],
        *[(3, 0, "ab", "c"), (4, 0, "a", "bc"), (None, 0, "user", "lost")],
    ]
    prefix = [("system", long_text), ("", ""), ("a", "b")]
    chats = {
        1: [*prefix, ("a", "z"), ("b", "a")],
        2: [*prefix, ("a", "b")],
        3: [("ab", "c")],
        4: [("a", "bc")],
        9: [],
    }
    assert_rows(
        build_prefix_trie(
            create_local_dataframe(spark, rows, TURNS_SCHEMA),
            create_conversations_df(spark, [9, 9, 1, None]),
        ),
        reference_trie(chats),
    )


def test_very_long_conversations(spark):
    turns = [("user", str(i % 7)) for i in range(5_000)]
    chats = {
        1: turns,
        2: turns[:4_000],
        3: [*turns[:2_500], ("user", "other")],
        4: turns,
    }
    assert_rows(
        build_prefix_trie(create_turns_df(spark, chats), shard_turns=1_000),
        reference_trie(chats),
    )


def test_empty_input_yields_at_most_a_root_node(spark):
    assert build_prefix_trie(create_turns_df(spark, {})).collect() == []
    chats = dict.fromkeys(range(12), [])
    assert_rows(
        build_prefix_trie(
            create_turns_df(spark, chats),
            create_conversations_df(spark, chats),
            shard_turns=2,
        ),
        reference_trie(chats),
    )


@settings(deadline=None)
@given(st.sets(st.lists(st.integers(0, 4), max_size=5).map(tuple), min_size=1))
def test_ternary_tree_traverses_prefixes_in_sorted_order(keys):
    tree = TernaryTree(sorted(keys))
    prefixes = {ROOT: ()}
    for node, parent, depth in tree.walk():
        prefixes[node] = (*prefixes[parent], tree.symbols[node])
        assert len(prefixes[node]) == depth
    assert list(prefixes.values()) == sorted(
        {key[:length] for key in keys for length in range(len(key) + 1)}
    )
    assert [prefixes[node] for node in tree.ends] == sorted(keys)


def test_median_insertion_balances_siblings():
    tree = TernaryTree([(symbol,) for symbol in range(1_023)])
    level, height = [tree.equal[ROOT]], 0
    while level:
        level, height = [
            child
            for node in level
            for child in (tree.lower[node], tree.higher[node])
            if child
        ], height + 1
    assert height == 10
