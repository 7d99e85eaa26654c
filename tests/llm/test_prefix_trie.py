"""Test the prefix trie against a dict-based reference implementation. All conversations are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size, split

from chartlake.llm.prefix_trie import build_prefix_trie, sort_paths
from tests.helpers import values
from tests.llm.samples import with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "n_ends",
)


def build_reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> tuple[list[tuple], dict]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    children = {
        prefix: [other for other in ids_by_prefix if other and other[:-1] == prefix]
        for prefix in ids_by_prefix
    }
    nodes, endings = [], {}
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        n_leaves = sum(not children[other] for other in subtree)
        saved_tokens = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
            for other in subtree
            if other
        )
        if ending_ids := [
            conv_id for conv_id in ids if len(conversations[conv_id]) == len(prefix)
        ]:
            endings[ids[0], len(prefix)] = ending_ids
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                len(children[prefix]),
                n_leaves,
                saved_tokens,
                len(ending_ids),
            )
        )
    return sorted(nodes), endings


def assert_matches_reference_trie(trie, conversations) -> None:
    endings = defaultdict(list)
    for conv_id, depth, ending_ids in values(trie.endings):
        endings[conv_id, depth] += ending_ids
    assert (values(trie.nodes, *NODE_COLUMNS), endings) == build_reference_trie(
        conversations
    )


def build_trie(spark, conversations: dict, **options):
    rows = [
        (conv_id, turn_no, *turn)
        for conv_id, turns in conversations.items()
        for turn_no, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    return build_prefix_trie(
        spark.createDataFrame(rows, TURNS_SCHEMA), conv_ids_df, **options
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 2), max_size=9), min_size=1, max_size=12),
    st.integers(1, 200),
)
def test_sort_paths_is_independent_of_matrix_size_limit(paths, max_cells):
    order, common_prefix_lengths = sort_paths(
        np.array(sum(paths, []), np.int32), np.array(list(map(len, paths))), max_cells
    )
    assert order.tolist() == sorted(range(len(paths)), key=paths.__getitem__)
    for prev_path, path, prefix_length in zip(
        [[], *sorted(paths)], sorted(paths), common_prefix_lengths
    ):
        assert prefix_length == max(
            depth for depth in range(len(path) + 1) if prev_path[:depth] == path[:depth]
        )


@pytest.mark.parametrize("shard_turns", [1, 17, 2**19])
def test_merges_nodes_that_span_shards(spark, many_partitions, shard_turns):
    rng = random.Random(shard_turns)
    sample_turns = [("user", "hi"), ("assistant", "hi"), ("user", "é😀!")]
    conversations = {
        rng.randrange(-50, 500): rng.choices(
            sample_turns, [5, 2, 1], k=rng.randrange(7)
        )
        for _ in range(120)
    }
    assert_matches_reference_trie(
        build_trie(spark, conversations, shard_turns=shard_turns), conversations
    )


def test_distributes_duplicate_conversations_across_shards(spark):
    greeting = [("user", "hello"), ("assistant", "hello there")]
    conversations = {
        conv_id: greeting + [("user", str(conv_id))] * (conv_id % 2)
        for conv_id in range(300)
    }
    trie = build_trie(spark, conversations, shard_turns=60)
    assert_matches_reference_trie(trie, conversations)
    assert max(values(trie.endings, size("ends"))) == 20


def test_compares_long_conversations_and_texts_without_truncation(spark):
    long_conversation = [("user", str(i)) for i in range(600)]
    long_text = "word " * 200_000
    conversations = {
        1: long_conversation,
        2: [*long_conversation[:-1], ("user", "other")],
        3: long_conversation[:300],
        4: [],
    }
    conversations |= {
        5: [("user", long_text + "a")],
        6: [("user", long_text + "b")],
        7: [("user", long_text + "a")],
    }
    assert_matches_reference_trie(build_trie(spark, conversations), conversations)


def test_handles_nulls_ties_duplicates_and_clashing_columns(spark):
    rows = [
        (1, 5, "b", "x"),
        (1, None, None, None),
        (1, 5, "a", "y"),
        (None, 0, "a", "nobody"),
    ]
    rows += [
        (2, 0, "", ""),
        (2, 1, "a", "y"),
        (2, 1, "a", "y"),
        (3, 0, "a b", "c"),
        (4, 0, "a", "b c"),
    ]
    turns_df = with_clashing_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).withColumns({"step": lit(1), "shard": lit(2)})
    expected = {
        1: [("", ""), ("a", "y"), ("b", "x")],
        2: [("", ""), ("a", "y"), ("a", "y")],
    }
    assert_matches_reference_trie(
        build_prefix_trie(turns_df), expected | {3: [("a b", "c")], 4: [("a", "b c")]}
    )


def test_saved_tokens_use_custom_size_expression(spark):
    turns_df = spark.createDataFrame(
        [(conv_id, 0, "user", "two words") for conv_id in range(4)], TURNS_SCHEMA
    )
    nodes_df = build_prefix_trie(turns_df, size=size(split("text", " "))).nodes
    assert values(nodes_df, "depth", "turn_tokens", "saved_tokens") == [
        (0, 0, 6),
        (1, 2, 6),
    ]


def test_empty_input_produces_no_nodes(spark):
    assert_matches_reference_trie(build_trie(spark, {}), {})
