# All conversations in this file are synthetic test data.
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from sessionlens.llm.chat import Template, format_conversations
from sessionlens.llm.reply_trees import best_branches, chain_replies, turns_as_messages
from sessionlens.sources.folders import list_folder, get_shared_root
from tests.llm.corpus import make_df, with_conflicting_columns

MESSAGE_SCHEMA = {
    "conv_id": "int64",
    "message_id": "int64",
    "parent_id": "int64",
    "score": "double",
    "role": "string",
    "text": "string",
}
TURN_SCHEMA = {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}


def collect_paths(steps_df) -> dict[tuple, list[int]]:
    paths = defaultdict(list)
    for step in steps_df.orderBy("depth").collect():
        assert step.depth == len(paths[step.conv_id, step.branch])
        paths[step.conv_id, step.branch].append(step.message_id)
    return paths


def round_trip_turns(turns_df, template: Template = Template()) -> dict:
    messages_df = turns_as_messages(turns_df)
    text = col("formatted")
    mask = col("loss_mask")
    conversations = format_conversations(
        messages_df, chain_replies(messages_df), template=template
    )
    conversations = conversations.select(
        "conv_id", template.parse(text), template.trained_text(text, mask), text
    ).collect()
    return {
        conv_id: ([tuple(turn) for turn in turns], *rest)
        for conv_id, turns, *rest in conversations
    }


@pytest.mark.parametrize("branches", [2, None])
def test_best_branches_match_brute_force_traversal(spark, branches):
    rng, rows, expected = random.Random(9), [], {}
    for conv_id, (size, lookback) in enumerate(
        [(1, 1), (70, 1), (60, 3), (60, 60), (17, 1)]
    ):
        parents = [
            None,
            *(
                rng.randint(max(0, node - lookback), node - 1)
                for node in range(1, size)
            ),
        ]
        scores = [rng.randint(0, 2) for _ in parents]
        rows += [(conv_id, node, parents[node], scores[node]) for node in range(size)]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, rank): path for rank, path in enumerate(paths[:branches], 1)
        }

    assert (
        collect_paths(best_branches(make_df(spark, MESSAGE_SCHEMA, rows), branches))
        == expected
    )


def test_orphans_become_roots_and_cycles_are_dropped(spark):
    rows = [
        (1, 1, 99),
        (1, 2, 1),
        (1, 2, 1),
        (1, 3, 2),
        (1, None, 3),
        (None, 1, None),
        (None, 2, 1),
    ]
    rows += [(2, 1, 2), (2, 2, 1), (2, 3, 2), (3, 1, 1), (3, 5, None)]

    paths = collect_paths(
        best_branches(
            with_conflicting_columns(
                make_df(spark, MESSAGE_SCHEMA, rows), "node", "depth"
            ),
            None,
        )
    )

    assert paths == {(1, 1): [1, 2, 3], (None, 1): [1, 2], (3, 1): [5]}


def test_long_conversation_is_chained_across_partitions(spark, like_a_cluster):
    message_ids = list(range(-1_000_000, 2_000_000, 30_000))
    rows = [(None, message_id) for message_id in message_ids] * 2 + [(1, 7)]

    chained = (
        chain_replies(make_df(spark, MESSAGE_SCHEMA, rows))
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert sorted((row.message_id, row.parent_id) for row in chained) == sorted(
        [*zip(message_ids, [None, *message_ids]), (7, None)]
    )
    assert len({row.task for row in chained if row.conv_id is None}) > 4


def test_formats_highest_scoring_reply_with_loss_mask(spark):
    rows = [
        (1, 1, None, 0, "user", "2+2?"),
        (1, 2, 1, 1, "assistant", "5"),
        (1, 3, 1, 9, "assistant", "😀 4"),
    ]

    (row,) = format_conversations(
        with_conflicting_columns(
            make_df(spark, MESSAGE_SCHEMA, rows), "branch", "turns"
        )
    ).collect()

    assert (
        row.formatted == "<turn>user<text>2+2?</turn><turn>assistant<text>😀 4</turn>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_mask] == ["😀 4"]


def test_salting_large_tree_preserves_branches(spark, like_a_cluster):
    rows = [
        (1, node, node // 2 or None, node % 3, "user", str(node))
        for node in range(1, 32)
    ] + [(2, 1, None, 0, "user", "a")]
    messages_df = make_df(spark, MESSAGE_SCHEMA, rows)

    unsalted, salted = (
        format_conversations(
            messages_df, branches=16, messages_per_task=limit
        ).collect()
        for limit in (100, 4)
    )

    assert sorted(unsalted) == sorted(salted)
    paths = [
        ["a"],
        *([leaf >> shift for shift in range(4, -1, -1)] for leaf in range(16, 32)),
    ]
    expected = [
        "".join(f"<turn>user<text>{text}</turn>" for text in path) for path in paths
    ]
    assert sorted(row.formatted for row in salted) == sorted(expected)


@pytest.mark.parametrize(
    "template", [Template(), Template("<|start|>", "<|say|>", "<|end|>")]
)
def test_arbitrary_text_round_trips_without_turn_injection(spark, template):
    rng = random.Random(10)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        ">",
        "<\\/turn>",
        "turn>",
        "\n",
        "\r",
        "$1",
        "😀",
        "assistant",
    ]

    def generate_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = {
        conv_id: [
            (rng.choice(["assistant", generate_random_text()]), generate_random_text())
            for _ in range(3)
        ]
        for conv_id in range(150)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]

    actual = round_trip_turns(make_df(spark, TURN_SCHEMA, rows), template)

    for conv_id, chat in chats.items():
        turns, trained_text, formatted = actual[conv_id]
        assert turns == chat
        assert trained_text == "".join(
            text for role, text in chat if role == "assistant"
        )
        assert [
            formatted.count(control_token) for control_token in template.controls
        ] == [3, 3, 3]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "long " * 400_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        *[(1, 5, "user", "a")] * 2,
        (1, 0, None, None),
    ]

    actual = round_trip_turns(
        make_df(spark, TURN_SCHEMA, [*rows, (None, 0, "assistant", long_text)])
    )

    assert actual[1][:2] == (
        [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        "",
    )
    assert actual[None][:2] == ([("assistant", long_text)], long_text)


def test_empty_input_returns_no_conversations(spark):
    assert round_trip_turns(make_df(spark, TURN_SCHEMA, [])) == {}


def test_scratch_table_count_is_independent_of_tree_depth(spark):
    def count_new_scratch_tables(depth: int) -> int:
        scratch_dir = f"{get_shared_root(spark)}/sessionlens"
        existing_tables = set(list_folder(spark, scratch_dir))
        chain_df = make_df(
            spark,
            MESSAGE_SCHEMA,
            [(1, node, node - 1, 0.0, "user", "hi") for node in range(depth)],
        )
        assert format_conversations(chain_df).first().formatted.count("hi") == depth
        return len(set(list_folder(spark, scratch_dir)) - existing_tables)

    assert count_new_scratch_tables(9) == count_new_scratch_tables(1)
