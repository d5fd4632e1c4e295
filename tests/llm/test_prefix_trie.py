"""Test the prefix trie against a reference that enumerates every prefix. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from pagesift.llm.conversation_paths import build_band_paths, normalize_turns
from pagesift.llm.prefix_trie import (
    build_prefix_trie,
    compute_ending_digests,
    with_last_turn,
)
from pagesift.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests.comparing import collect_sorted_rows
from tests.conditions import session_settings
from tests.llm.corpora import table, with_conflicting_columns
from tests.scans import stored_frames


def make_conversations_df(spark, rows):
    conflicting_columns = {
        name: lit("clash")
        for name in ("band", "depth", "path", "number", "tie", "turn_digest")
    }
    turns_df = table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_conflicting_columns(turns_df).withColumns(conflicting_columns)


def group_members_by_prefix(rows, turnless=()):
    turns_by_id = {conv_id: [] for conv_id in turnless}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id.setdefault(conv_id, []).append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    paths = {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in sorted(turns_by_id.items())
    }
    members = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    return paths, members


def assert_trie_matches_reference(trie, rows, turnless=()):
    paths, members = group_members_by_prefix(rows, turnless)
    children = defaultdict(list)
    for prefix in filter(None, members):
        children[prefix[:-1]].append(prefix)

    def get_subtree(prefix):
        return [
            prefix,
            *(node for child in children[prefix] for node in get_subtree(child)),
        ]

    expected_nodes, expected_digests = [], []
    for prefix, conv_ids in members.items():
        num_leaves = sum(not children[node] for node in get_subtree(prefix))
        saved_bytes = sum(
            (len(members[node]) - 1) * len(node[-1][1].encode())
            for node in get_subtree(prefix)
            if node
        )
        parent_id = members[prefix[:-1]][0] if prefix else None
        expected_nodes.append(
            (
                conv_ids[0],
                len(prefix),
                parent_id,
                len(conv_ids),
                len(children[prefix]),
                num_leaves,
                saved_bytes,
            )
        )
        if ending_ids := ",".join(
            str(conv_id) for conv_id in conv_ids if paths[conv_id] == prefix
        ):
            expected_digests.append(
                (
                    conv_ids[0],
                    len(prefix),
                    hashlib.sha256(ending_ids.encode()).hexdigest(),
                )
            )
    assert collect_sorted_rows(trie.nodes.drop("turn_digest")) == sorted(expected_nodes)
    assert collect_sorted_rows(compute_ending_digests(trie.endings)) == sorted(
        expected_digests
    )


def make_branching_conversations(count):
    """Generate conversations of up to nine turns, each extending a prefix of an earlier one. A third are identical."""
    rng = random.Random(count)
    paths = [["é", "bb", "a", "a"]]
    for index in range(1, count):
        new_turns = rng.choices(["a", "bb", "é", ""], k=rng.randint(1, 4))
        paths.append(
            paths[0]
            if index % 3 == 0
            else (rng.choice(paths)[: rng.randint(0, 9)] + new_turns)[:9]
        )
    conv_ids = rng.sample(range(-count, 50 * count), count)
    return [
        (conv_id, turn, "user", text)
        for conv_id, path in zip(conv_ids, paths)
        for turn, text in enumerate(path)
    ]


@pytest.mark.parametrize(
    ("band_turns", "limits"),
    [(64, {}), (2, {BROADCAST_BYTES: "-1", ROWS_PER_TASK: "200"})],
    ids=["one band", "many bands and shards"],
)
def test_trie_matches_reference_regardless_of_banding_and_sharding(
    spark, band_turns, limits
):
    rows = make_branching_conversations(900)
    with session_settings(spark, limits), stored_frames() as stored_dfs:
        trie = build_prefix_trie(
            make_conversations_df(spark, rows), band_turns=band_turns
        )
        assert_trie_matches_reference(trie, rows)
    assert not any(
        "string" in dtype for df in stored_dfs for _, dtype in df.dtypes
    ), "texts must not be stored"
    ending_counts_df = trie.endings.groupBy("conv_id", "depth").agg(
        F.sum(size("conv_ids")).alias("ids"), F.count("*")
    )
    ((_, _, _, num_runs),) = ending_counts_df.filter("ids >= 300").collect()
    assert num_runs >= 2, "equal conversations must be split over shards"


def test_handles_nulls_ties_duplicates_long_texts_and_empty_conversations(spark):
    long_text = "x" * 3_000_000
    rows = [
        *(
            (1, None, None, None),
            (1, 5, "user", "b"),
            (1, 5, "user", "a"),
            (1, 5, "user", "a"),
        ),
        *(
            (2, -3, "", ""),
            (2, 0, "user", "a"),
            (2, 7, "user", "a"),
            (2, 2**40, "user", "b"),
        ),
        *(
            (3, None, "user", "z"),
            (3, None, "bot", "zz"),
            (4, 0, "bot", "zz"),
            (5, 0, "botz", "z"),
        ),
        *(
            (10, 0, "user", long_text),
            (9, 0, "user", long_text),
            (2**63 - 1, 0, "user", long_text + "!"),
        ),
        (None, 0, "user", "nobody's"),
    ]
    turns_df = make_conversations_df(spark, rows)
    conv_ids_df = table(spark, [(0,), (0,), (1,), (77,), (None,)], "conv_id bigint")
    trie = build_prefix_trie(turns_df, conv_ids_df)
    assert_trie_matches_reference(trie, rows, turnless=[0, 77])
    _, members = group_members_by_prefix(rows, [0, 77])
    last_turns = [
        (conv_ids[0], len(prefix), *(prefix[-1] if prefix else (None, None)))
        for prefix, conv_ids in members.items()
    ]
    assert collect_sorted_rows(
        with_last_turn(trie.nodes, turns_df), "conv_id", "depth", "role", "text"
    ) == sorted(last_turns)


def test_splits_long_conversation_across_rows(spark):
    turns_df = spark.range(20_000).selectExpr(
        "7L AS conv_id", "id AS turn", "'user' AS role", "'again' AS text"
    )
    with session_settings(spark, {ROWS_PER_TASK: "5000"}):
        paths = build_band_paths(normalize_turns(turns_df), None, 64).toArrow()
    assert max(map(len, paths["sizes"].to_pylist())) == 65
    assert (
        len(paths["path"].unique()) == paths.num_rows == 313
        and sum(paths["is_last"].to_pylist()) == 1
    )


def test_empty_input_produces_no_nodes(spark):
    assert_trie_matches_reference(
        build_prefix_trie(make_conversations_df(spark, [])), []
    )
