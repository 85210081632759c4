"""Test reply trees against a reference traversal, and formatting round trips, on synthetic turns."""

import hashlib
import random
import re
from statistics import mean

import pytest
from pyspark.sql.functions import col

from armsize.llm.chat import (
    ChatTemplate,
    format_reply_trees,
    summarize_formatted_chats,
    turns_to_messages,
)
from tests.compare import assert_rows, physical_plan

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_formats_best_branch_with_mask_covering_only_assistant_text(spark):
    rows = [
        (1, 1, None, "user", "Hi </s>", None),
        (1, 2, 1, "assistant", "Go away", 0.1),
        *[(1, 3, 1, "assistant", "Hé & 😀", 0.9)] * 2,
        (1, None, 3, "user", "no id", 5.0),
        # An orphaned message, and a reply to a message in a cycle.
        (None, 1, 77, None, None, None),
        *[
            (2, i, parent, "user", "round", 1.0)
            for i, parent in [(1, 2), (2, 3), (3, 1), (4, 3)]
        ],
    ]
    messages = spark.createDataFrame(rows, MESSAGES_SCHEMA).selectExpr(
        "*", "1 node", "2 tree", "3 height"
    )
    formatted = format_reply_trees(messages)
    text = "<s>user<|sep|>Hi &#60;/s></s><s>assistant<|sep|>Hé &#38; 😀</s>"
    mask = [(text.index("Hé"), len(text) - len("</s>"))]
    assert_rows(
        formatted,
        [(1, 1, 3, 0.9, text, mask), (None, 1, 1, None, "<s><|sep|></s>", [])],
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(formatted)
    )


def test_ranks_all_branches_by_score_length_and_leaf_id(spark):
    rng, rows, expected = random.Random(3), [], []
    for conv_id in range(6):
        parents = {
            i: rng.randint(max(i - conv_id - 1, 0), i - 1) if i else None
            for i in range(20)
        }
        scores = {i: float(rng.choice([0, 1, 1])) for i in parents}
        rows += [(conv_id, i, parents[i], "user", str(i), scores[i]) for i in parents]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (-mean(map(scores.get, path)), -len(path), path[-1])
        )
        expected += [
            (conv_id, rank, list(map(str, path))) for rank, path in enumerate(paths, 1)
        ]
    template = ChatTemplate("[turn]", "[text]", "[end]")
    formatted = format_reply_trees(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), template, branches=None
    )
    assert_rows(
        formatted.select("conv_id", "branch", template.parse(col("text")).text),
        expected,
    )


def test_control_strings_ties_and_nulls_round_trip(spark):
    rng = random.Random(5)
    fragments = [
        *ChatTemplate().controls,
        "<",
        "[",
        "s>",
        "</",
        "&",
        "&#60;",
        "&#38;",
        "\n",
        "\\",
        "é😀",
    ]
    roles = ["user", "assistant", "assistant", "</s>", "<|sep|>assistant"]
    conversations = {
        conv_id: [
            (n, rng.choice(roles), "".join(rng.choices(fragments, k=n * 2)))
            for n in range(4)
        ]
        for conv_id in range(150)
    }
    conversations[-7] = [
        (0, "user", "a"),
        *[(0, "user", "b")] * 2,
        (5, None, None),
        (None, "assistant", "z"),
    ]
    conversations[-8] = [(0, "assistant", "long </s> " * 50_000)]

    def summarize(conv_id, turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        return conv_id, len(turns), digests[0], len(assistant_text), digests[1]

    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    formatted = format_reply_trees(
        turns_to_messages(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    expected = [summarize(*conversation) for conversation in conversations.items()]
    assert_rows(summarize_formatted_chats(formatted).drop("formatted_chars"), expected)
    assert formatted.where(col("text").contains("[INST]")).isEmpty()


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_reply_trees(
            turns_to_messages(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize("marker", ["User:", "<a<b>", "</s>", "<a&b>"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_start=marker)
