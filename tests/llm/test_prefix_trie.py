"""Test the conversation trie and tree contraction against pure Python references. All conversations are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from guildbook.llm import queries, tree_contraction
from guildbook.llm.corpus import CONVERSATIONS
from guildbook.llm.prefix_trie import build_trie, with_end_digests
from guildbook.sources.scratch import stage
from tests.llm.support import (
    LONG_TEXT,
    sort_rows,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    create_dataframe,
    simulate_executor_loss,
    collect_sorted_tuples,
)


def brute_force_trie_nodes(
    turns: list[tuple], turnless: tuple[int, ...] = ()
) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        _, turn, role, text = row
        return (
            turn is not None,
            turn,
            role or "",
            hashlib.sha256((text or "").encode()).digest(),
        )

    paths = defaultdict(tuple, dict.fromkeys(turnless, ()))
    for conv_id, _, role, text in sorted(
        (row for row in turns if row[0] is not None), key=sort_key
    ):
        paths[conv_id] += ((role or "", text or ""),)
    members = defaultdict(list)
    for conv_id in sorted(paths):
        for depth in range(len(paths[conv_id]) + 1):
            members[paths[conv_id][:depth]].append(conv_id)
    child_counts = Counter(path[:-1] for path in members if path)
    word_counts = {
        path: len(split_words(path[-1][1])) if path else 0 for path in members
    }

    def build_node_row(path: tuple) -> tuple:
        subtree = [other for other in members if other[: len(path)] == path]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in members[path] if paths[conv_id] == path
        )
        return (
            members[path][0],
            len(path),
            members[path[:-1]][0] if path else None,
            len(members[path]),
            child_counts[path],
            sum(not child_counts[other] for other in subtree),
            sum((len(members[other]) - 1) * word_counts[other] for other in subtree),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
            word_counts[path],
        )

    return sort_rows(map(build_node_row, members))


def collect_trie_nodes(trie) -> list[tuple]:
    return sort_rows(collect_sorted_tuples(with_end_digests(trie)))


@pytest.fixture
def written_rounds(monkeypatch) -> list:
    """Capture the DataFrame staged in each tree contraction round."""
    round_dfs = []

    def stage_spy(df):
        staged_df = stage(df)
        round_dfs.extend([staged_df] if "is_spliced" in df.columns else [])
        return staged_df

    monkeypatch.setattr(tree_contraction, "stage", stage_spy)
    return round_dfs


def test_subtree_totals_for_forest_with_chain_star_and_random_tree(
    spark, written_rounds
):
    rng = random.Random(0)
    parents = dict.fromkeys([0, 100, 200, 500]) | {
        node: node - 1 for node in range(1, 100)
    }
    parents |= {node: 100 for node in range(101, 200)}
    parents |= {
        node: rng.randint(max(200, node - 6), node - 1) for node in range(201, 500)
    }
    values = {node: rng.randint(-9, 99) for node in parents}
    sums, sizes = Counter(), Counter()
    for node, value in values.items():
        while node is not None:
            sums[node], sizes[node], node = (
                sums[node] + value,
                sizes[node] + 1,
                parents[node],
            )

    child_counts = Counter(parents.values())
    rows = [
        (node, parent, child_counts[node], values[node], 1)
        for node, parent in parents.items()
    ]
    nodes_df = create_dataframe(
        spark,
        "node bigint, parent bigint, n_children bigint, value bigint, size int",
        rows,
    )
    totals_df = tree_contraction.compute_subtree_totals(nodes_df, ["value", "size"])
    assert collect_sorted_tuples(totals_df) == sorted(
        (node, sums[node], sizes[node]) for node in parents
    )
    assert len(written_rounds) < 16 and sum(
        df.count() for df in written_rounds
    ) < 3 * len(rows)


def test_trie_matches_brute_force_on_skewed_conversations(spark, as_if_large):
    rng = random.Random(1)
    conv_ids = rng.sample(range(-5000, 50_000), 240)
    turns = [
        (conv_id, turn, "user", "the same")
        for conv_id in conv_ids[:80]
        for turn in range(3)
    ]
    turns += [
        (
            conv_id,
            10 * turn,
            rng.choice(["user", "user", "tool"]),
            rng.choice(["the same", "the same", "a b c"]),
        )
        for conv_id in conv_ids[80:]
        for turn in range(rng.randint(1, 7))
    ]
    rng.shuffle(turns)
    trie = build_trie(create_dataframe(spark, CONVERSATIONS, turns).repartition(4))
    simulate_executor_loss(spark)
    assert collect_trie_nodes(trie) == brute_force_trie_nodes(turns)
    assert collect_sorted_tuples(trie.ends, "member_id", "depth") == sorted(
        Counter(conv_id for conv_id, *_ in turns).items()
    )


def test_long_conversation_contracts_in_logarithmic_rounds(spark, written_rounds):
    turns = [
        (conv_id, turn, "user", f"turn {turn}")
        for conv_id, length in [(1, 250), (2, 77)]
        for turn in range(length)
    ]
    turns.append((2, 77, "user", "goes another way"))
    assert collect_trie_nodes(
        build_trie(create_dataframe(spark, CONVERSATIONS, turns))
    ) == brute_force_trie_nodes(turns)
    assert len(written_rounds) <= 9


def test_different_turn_order_or_role_text_boundary_creates_distinct_nodes(spark):
    paths = {1: ["a:x", "b:y"], 2: ["b:y", "a:x"], 3: ["ax:", "b:y"], 4: [":ax", "b:y"]}
    turns = [
        (conv_id, turn, *message.split(":"))
        for conv_id, path in paths.items()
        for turn, message in enumerate(path)
    ]
    assert collect_sorted_tuples(
        build_trie(create_dataframe(spark, CONVERSATIONS, turns)).nodes, "n_convs"
    ) == [*[(1,)] * 8, (4,)]


def test_handles_edge_case_rows_and_empty_conversations(spark):
    turns = [
        *[
            (1, None, None, None),
            (1, 0, "user", LONG_TEXT),
            (1, 1, "user", "again"),
            (1, 1, "user", "again"),
        ],
        *[(2, -3, "", ""), (2, 5, "user", LONG_TEXT), (2, 6, "user", "again")],
        *[(3, 0, "", ""), (3, 1, "user", LONG_TEXT + ".")],
        *[
            (conv_id, 0, role, text)
            for conv_id in (2**62, -4)
            for role, text in [("b", "x"), ("a", "z"), ("a", "y")]
        ],
        (None, 0, "user", "lost"),
    ]
    conv_ids_df = create_dataframe(
        spark, "conv_id bigint", [(1,), (10,), (9,), (9,), (None,)]
    )
    trie = build_trie(
        with_conflicting_columns(create_dataframe(spark, CONVERSATIONS, turns)),
        with_conflicting_columns(conv_ids_df),
    )
    assert collect_trie_nodes(trie) == brute_force_trie_nodes(turns, turnless=(9, 10))


def test_handles_empty_input(spark):
    assert (
        collect_trie_nodes(build_trie(create_dataframe(spark, CONVERSATIONS, []))) == []
    )
    root_only_trie = build_trie(
        create_dataframe(spark, CONVERSATIONS, []),
        create_dataframe(spark, "conv_id bigint", [(5,)]),
    )
    assert collect_trie_nodes(root_only_trie) == brute_force_trie_nodes(
        [], turnless=(5,)
    )


def test_conversation_trie_query_matches_brute_force(spark, sample_dir):
    turns = [
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    ]
    assert sort_rows(
        collect_sorted_tuples(queries.conversation_trie(spark, sample_dir))
    ) == brute_force_trie_nodes(turns)
