"""Tests for building per-speaker chat training examples. All conversations are synthetic."""

from collections import defaultdict

from sessionworth.llm.chat import ChatTemplate, build_examples_per_speaker
from sessionworth.llm.plans import chat_perspectives
from sessionworth.operators.small import create_small_dataframe
from sessionworth.sources.tables import read_table
from tests.llm.samples import with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def build_expected_examples(rows: list[tuple], max_turns: int) -> dict:
    conversations = defaultdict(set)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            speaker = "unknown" if role is None else role
            conversations[conv_id].add(
                (turn is not None, turn or 0, speaker, text or "")
            )
    examples = {}
    for conv_id, turns in conversations.items():
        for part, offset in enumerate(range(0, len(turns), max_turns)):
            part_turns = [
                turn[2:] for turn in sorted(turns)[offset : offset + max_turns]
            ]
            for speaker in {role for role, _ in part_turns} - {"system"}:
                text, spans = "", []
                for role, content in part_turns:
                    user_header = f"user name={role.replace(' ', '_')}"
                    header = {speaker: "assistant", "system": "system"}.get(
                        role, user_header
                    )
                    start = len(text := f"{text}<|im_start|>{header}\n")
                    text += f"{content}<|im_end|>\n"
                    spans += [(start, len(text) - 1)] * (role == speaker)
                mask = [role == speaker for role, _ in part_turns]
                examples[conv_id, part, speaker] = (len(part_turns), text, mask, spans)
    return examples


def collect_examples(df) -> dict:
    rows = df.collect()
    assert len({row[:3] for row in rows}) == len(rows)
    return {row[:3]: row[3:] for row in rows}


def test_renders_each_speaker_as_assistant_once(spark):
    rows = [
        (1, 0, "system", "Hi"),
        (1, 1, "ann", "🙂?"),
        (1, 2, "bo", "No"),
        (1, 3, "cy", "Yes"),
    ]
    template = ChatTemplate("S: ", "A: ", "U({name}): ", ".", " ")
    examples = collect_examples(
        build_examples_per_speaker(
            create_small_dataframe(spark, rows, TURN_SCHEMA), template
        )
    )
    assert sorted(examples) == [(1, 0, "ann"), (1, 0, "bo"), (1, 0, "cy")]
    _, text, mask, spans = examples[1, 0, "bo"]
    assert text == "S: Hi. U(ann): 🙂?. A: No. U(cy): Yes. "
    assert mask == [False, False, True, False]
    assert [text[start:end] for start, end in spans] == ["No."]


def test_handles_edge_case_rows_and_splits_long_conversations(crowded):
    rows = [
        (None, 0, "user", "lost"),
        (1, 0, "system", "alone"),
        (2, None, "user", "undated"),
        (2, 1, None, None),
        (2, 1, "dr who", "x" * 100_000),
        (2, 1, "dr who", "x" * 100_000),
        *((3, 10 * turn, f"p{turn % 3}", f"t{turn}") for turn in range(23)),
        *((4, 7, "user", f"tied {i}") for i in range(12)),
        *[(5, 0, "user", "")] * 30,
    ]
    result = build_examples_per_speaker(
        with_conflicting_columns(create_small_dataframe(crowded, rows, TURN_SCHEMA)),
        max_turns=5,
    )
    assert collect_examples(result) == build_expected_examples(rows, 5)


def test_chat_perspectives_renders_every_conversation(spark, tiny_dir):
    rows = read_table(spark, tiny_dir, "conversations").collect()
    assert collect_examples(
        chat_perspectives(spark, tiny_dir)
    ) == build_expected_examples(rows, 512)
