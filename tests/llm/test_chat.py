"""Test reply trees and the chat template on synthetic conversations."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cartilha.llm.chat.audit import compute_formatted_digests
from cartilha.llm.chat.reply_trees import select_top_branches
from cartilha.llm.chat.template import ChatTemplate
from tests.builders import get_final_plan, create_df
from tests.comparison import assert_rows_equal

MESSAGE_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_best_branches(spark, rows, per_tree):
    messages_df = create_df(spark, MESSAGE_SCHEMA, rows).withColumns(
        dict.fromkeys(["node", "turn", "length"], F.lit("mine"))
    )
    return [
        (*row[:4], [turn.text for turn in row.turns])
        for row in select_top_branches(messages_df, per_tree).collect()
    ]


def create_conversation_df(spark, conversations):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    turns = F.sort_array(
        F.collect_list(F.struct("turn", F.struct("role", "text").alias("said")))
    )["said"]
    return (
        create_df(spark, TURN_SCHEMA, rows).groupBy("conv_id").agg(turns.alias("turns"))
    )


def test_top_branches_match_brute_force_search(spark, any_size):
    rng, rows, expected = random.Random(0), [], []
    for tree_id in range(12):
        parents = [None] + [
            rng.randrange(max(0, node_id - 3), node_id)
            for node_id in range(1, 3 * tree_id + 1)
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        rows += [
            (tree_id, node_id, parent, "user", str(node_id), scores[node_id])
            for node_id, parent in enumerate(parents)
        ]
        paths = []
        for node_id, parent in enumerate(parents):
            paths.append([node_id] if parent is None else [*paths[parent], node_id])
        scored_paths = [
            (sum(scores[node] for node in path) / len(path), path)
            for path in paths
            if path[-1] not in parents
        ]
        top_paths = sorted(
            scored_paths, key=lambda item: (-item[0], -len(item[1]), item[1][-1])
        )[:3]
        expected += [
            (tree_id, rank, path[-1], score, list(map(str, path)))
            for rank, (score, path) in enumerate(top_paths, 1)
        ]
    assert_rows_equal(collect_best_branches(spark, rows, per_tree=3), expected)


def test_treats_orphans_as_roots_skips_cycles_and_deduplicates_messages(spark):
    rows = [
        (None, 1, 99, None, None, None),
        (None, 2, 1, "assistant", "worse", 1.0),
        (None, 2, 1, "assistant", "better", 3.0),
        (None, None, 1, "assistant", "nameless", float("nan")),
        (7, 1, 2, "user", "round", 9.0),
        (7, 2, 1, "user", "and round", 9.0),
        (7, 3, 2, "user", "below the cycle", 9.0),
        (7, 4, 4, "user", "itself", 9.0),
    ]
    assert_rows_equal(
        collect_best_branches(spark, rows, per_tree=5),
        [(None, 1, 2, 1.5, ["", "better"]), (None, 2, None, 0.0, ["", "nameless"])],
    )


def test_template_delimits_turns_and_loss_mask_covers_only_assistant_text(spark):
    row = (
        ChatTemplate()
        .apply(
            create_conversation_df(
                spark, [[("user", "😀 ### a\\"), ("assistant", "</turn>")]]
            )
        )
        .first()
    )
    assert (
        row.formatted
        == "### user\n😀 #\\## a\\\\</turn>\n### assistant\n<\\/turn></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_mask] == ["<\\/turn>"]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>")]
)
def test_template_escapes_delimiters_and_round_trips(spark, template):
    rng = random.Random(1)
    fragments = [
        template.opening,
        template.closing,
        template.closing[:-1],
        *"\\\\\n\r#< $😀\ufeff",
        "assistant",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (rng.choice(["assistant", make_random_text()]), make_random_text())
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(400)
    ]
    formatted_df = template.apply(create_conversation_df(spark, conversations))
    parsed_col = template.parse(F.col("formatted"))
    masked_col = template.under_mask(F.col("formatted"), F.col("loss_mask"))
    for conv_id, text, turns, masked_texts in formatted_df.select(
        "conv_id", "formatted", parsed_col, masked_col
    ).collect():
        assert turns == conversations[conv_id]
        assert masked_texts == [
            content for role, content in conversations[conv_id] if role == "assistant"
        ]
        assert (
            text.count(template.opening) == text.count(template.closing) == len(turns)
        )


def test_linear_conversations_keep_every_row_in_order(spark):
    def build_expected_row(conv_id, turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, assistant_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        return (
            conv_id,
            len(turns),
            transcript_digest,
            len(assistant_text),
            assistant_digest,
            len(transcript) + len("### </turn>") * len(turns),
        )

    long_conversation = [
        (("user", "assistant")[turn % 2], f"é{turn}" * 300) for turn in range(1_030)
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(long_conversation)]
    rows += [
        (None, None, "user", "last"),
        (None, 5, "assistant", "b"),
        (None, 5, "assistant", "b"),
        (None, 0, None, None),
    ]
    result_df = compute_formatted_digests(create_df(spark, TURN_SCHEMA, rows[::-1]))
    edge_case_conversation = [
        ("", ""),
        ("assistant", "b"),
        ("assistant", "b"),
        ("user", "last"),
    ]
    assert_rows_equal(
        result_df,
        [
            build_expected_row(1, long_conversation),
            build_expected_row(None, edge_case_conversation),
        ],
    )
    assert "Python" not in get_final_plan(result_df)


def test_empty_input_returns_no_conversations(spark):
    assert compute_formatted_digests(create_df(spark, TURN_SCHEMA, [])).collect() == []
