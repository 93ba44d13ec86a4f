"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from bylines.llm.chat_format import Template, format_conversations, format_reply_trees
from bylines.llm.recipe import export_conversations
from bylines.llm.reply_trees import select_best_paths
from tests.llm.corpus import with_clashing_columns
from tests.support.comparison import to_sorted_tuples

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, score double, role string, text string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def table(spark, rows: list[tuple], schema: str):
    columns = [field.split()[0] for field in schema.split(", ")]
    padded_rows = [dict.fromkeys(columns) | dict(zip(columns, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(padded_rows) if rows else [], schema
    )
    clashing_df = with_clashing_columns(
        df.selectExpr("struct(*) AS own", "0 AS rank", "0 AS node")
    )
    return clashing_df.drop(*columns).select("*", "own.*").repartition(3)


def brute_force(rows: list[tuple], branches: int) -> list[tuple]:
    result = []
    for tree_id in {row[0] for row in rows}:
        messages, paths = {row[1]: row[2:] for row in rows if row[0] == tree_id}, []
        for leaf_id in messages.keys() - {
            parent_id for parent_id, _ in messages.values()
        }:
            path = [leaf_id]
            while messages[path[0]][0] in messages:
                path.insert(0, messages[path[0]][0])
            scores = [
                messages[message_id][1]
                for message_id in path
                if messages[message_id][1] is not None
            ]
            paths.append(
                (round(sum(scores) / len(scores), 9) if scores else None, path)
            )
        paths.sort(key=lambda p: (p[0] is None, -(p[0] or 0), -len(p[1]), p[1][-1]))
        for rank, (score, path) in enumerate(paths[:branches], 1):
            result += [
                (tree_id, rank, path[-1], score, *step) for step in enumerate(path)
            ]
    return sorted(result)


def test_best_paths_match_brute_force_for_wide_deep_and_skewed_trees(spark):
    rng, rows = random.Random(0), []
    shapes = [(rng.randint(1, 25), rng.randint(1, 6)) for _ in range(40)] + [
        (64, 1),
        (90, 2),
    ]
    for tree_id, (size, max_parent_offset) in enumerate(shapes):
        for message_id in range(size):
            parent_id = message_id - rng.randint(1, max_parent_offset)
            parent_id = None if parent_id < 0 and tree_id % 2 else parent_id
            rows.append(
                (
                    tree_id,
                    message_id,
                    parent_id,
                    rng.choice([None, -1.0, 0.5, 0.5, 2.0]),
                )
            )
    rows += [
        (99, message_id, 0 if message_id else None, message_id % 7 / 2)
        for message_id in range(400)
    ]
    assert to_sorted_tuples(
        select_best_paths(table(spark, rows, MESSAGE_SCHEMA), branches=3)
    ) == brute_force(rows, 3)


def test_formats_each_selected_branch_with_loss_spans_on_assistant_turns(spark):
    rows = [(1, 10, None, None, "user", "Hi"), (1, 11, 10, 0.2, "assistant", "No.")]
    rows += [(1, 12, 10, 0.9, "assistant", "😀!"), (1, 13, 12, None, "user", "</s>")]
    rows += [
        (1, 14, 13, 0.7, "assistant", "Yes"),
        (1, 15, 10, 0.1, "assistant", "Worst"),
    ]
    prefix = "<s><|role|>user<|text|>Hi<|end|><|role|>assistant<|text|>"
    suffix = "😀!<|end|><|role|>user<|text|><\\/s><|end|><|role|>assistant<|text|>Yes<|end|></s>"
    assert to_sorted_tuples(
        format_reply_trees(table(spark, rows, MESSAGE_SCHEMA), branches=2)
    ) == [
        (1, 1, 14, 0.8, 4, prefix + suffix, [(57, 59), (123, 126)]),
        (1, 2, 11, 0.2, 2, prefix + "No.<|end|></s>", [(57, 60)]),
    ]


def test_handles_edge_case_trees(spark):
    nan = float("nan")
    cycles = [(1, 1, 2), (1, 2, 3), (1, 3, 1), (1, 4, 3), (1, 5, 5), (1, 6, None, nan)]
    duplicates = [(2, 1, None, 1.0), (2, 2, 1, 1.0), (2, 2, 7, 3.0)]
    null_ids = [(None, 1, None, 1.0), (None, None, 1, float("inf"))]
    assert to_sorted_tuples(
        select_best_paths(
            table(spark, cycles + duplicates + null_ids, MESSAGE_SCHEMA), branches=9
        )
    ) == [
        *[(None, 1, None, 1.0, 0, 1), (None, 1, None, 1.0, 1, None)],
        (1, 1, 6, None, 0, 6),
        *[(2, 1, 2, 2.0, 0, 1), (2, 1, 2, 2.0, 1, 2)],
    ]
    assert format_reply_trees(table(spark, [], MESSAGE_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    "template", [Template(), Template("^B", "$R", "(T", "😀E", ".Z", ["aa"])]
)
def test_adversarial_texts_round_trip_without_injecting_markers(spark, template):
    rng = random.Random(1)
    control_strings = template.control_strings
    fragments = [
        part
        for c in control_strings
        for cut in range(len(c))
        for part in (c[:cut], c[cut:])
    ]
    parts = [
        *control_strings,
        *fragments,
        *["\\"] * 9,
        "\n",
        "$1",
        "\ufeff",
        "😀",
        "%s",
        " ",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(parts, k=rng.randint(0, 8)))

    def make_turn() -> tuple[str, str]:
        return (
            rng.choice(["user", "assistant", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )

    chats = [[make_turn() for _ in range(rng.randint(1, 4))] for _ in range(300)]
    rows = [
        (i, 3 * n, *turn) for i, chat in enumerate(chats) for n, turn in enumerate(chat)
    ]
    formatted = format_conversations(
        table(spark, rng.sample(rows, len(rows)), TURN_SCHEMA), template
    )
    columns = (
        "conv_id",
        "text",
        template.turns_of("text"),
        template.text_under("text", "loss_spans"),
    )
    control_pattern = re.compile(f"(?=({'|'.join(map(re.escape, control_strings))}))")
    begin, *turn_markers, end = template.markers
    for chat, (_, text, turns, loss_text) in zip(
        chats, to_sorted_tuples(formatted, *columns), strict=True
    ):
        assert control_pattern.findall(text) == [begin, *turn_markers * len(chat), end]
        assert list(map(tuple, turns)) == chat
        assert loss_text == "".join(
            content for role, content in chat if role == "assistant"
        )


@pytest.mark.parametrize("marker", ["\n", "<\\end>", "##", ">end"])
def test_rejects_injectable_markers(marker):
    with pytest.raises(ValueError):
        Template(turn_end=marker)


def test_handles_edge_case_turns(spark):
    long_text = "long " * 400_000
    rows = [(1, None, "assistant", "last"), (1, 2, None, None), (1, -5, "user", "b")]
    rows += [(1, -5, "user", "a"), *[(1, 7, "assistant", "twice")] * 2]
    rows += [(None, 0, "assistant", long_text)]
    expected_turns = (
        "user\na\nuser\nb\n\n\n" + "assistant\ntwice\n" * 2 + "assistant\nlast\n"
    )

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert [
        row[:5]
        for row in to_sorted_tuples(
            export_conversations(table(spark, rows, TURN_SCHEMA))
        )
    ] == [
        (
            None,
            1,
            digest(f"assistant\n{long_text}\n"),
            len(long_text),
            digest(long_text),
        ),
        (1, 6, digest(expected_turns), 14, digest("twicetwicelast")),
    ]
    assert export_conversations(table(spark, [], TURN_SCHEMA)).isEmpty()
