import random
from itertools import groupby

from pyspark.sql.functions import col

from tests.comparison import assert_same_rows
from tests.llm.brute_force import sha256
from tests.llm.corpora import create_docs_df, table
from tierforge.llm import queries
from tierforge.llm.chat_format import (
    PART_FIELDS,
    escape,
    format_conversations,
    read_turns,
    unescape,
)
from tierforge.llm.queries import conversation_digests

# All conversations in this file are synthetic test data.
TEXT_TURN_SCHEMA = "conv_id long, turn long, role string, text string"
PART_SCHEMA = ", ".join(f"{name}: {dtype}" for name, dtype in PART_FIELDS.items())
MULTIPART_TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)
CONTROL_TOKENS = [
    "<|end|>\n",
    "<|turn|>",
    "<|content|>",
    "<|image|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
]


def generate_adversarial_texts(count: int) -> list[str]:
    rng = random.Random(6)
    fragments = [*CONTROL_TOKENS, *"<[\\\\|>$\n😀", "s>", "INST]"]
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


def expected_digests(rows: list[tuple]) -> list[tuple]:
    turns = [(id_, turn, role or "", text or "") for id_, turn, role, text in rows]
    turns.sort(key=lambda row: (str(row[0]), row[1] is None, row[1] or 0, *row[2:]))
    expected = []
    for conv_id, group in groupby(turns, key=lambda row: row[0]):
        messages = [row[2:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    return expected


def test_formats_parts_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "Compare <|image|>"},
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
        {"type": "document", "uri": "c.pdf", "pages": 2},
    ]
    answer = [
        {"text": "Here 😀"},
        {"type": "image"},
        {"type": "video", "uri": "d"},
        None,
    ]
    turns = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, None, None)]
    (row,) = format_conversations(
        create_docs_df(spark, turns, MULTIPART_TURN_SCHEMA)
    ).collect()
    text = row["formatted"]
    assert text == (
        "<|turn|>user<|content|>Compare <\\|image|>\n<|image|>\n<|audio|>\n<|document|><|end|>\n"
        "<|turn|>assistant<|content|>Here 😀\n<|image|>\n<|document|>\n<|end|>\n"
        "<|turn|><|content|><|end|>\n"
    )
    assert [(text[start:end], *rest) for start, end, *rest in row["attachments"]] == [
        ("<|image|>", "image", "a.png", 4 * 256),
        ("<|audio|>", "audio", "b.wav", 3 * 25),
        ("<|document|>", "document", "c.pdf", 2 * 600),
        ("<|image|>", "image", None, 256),
        ("<|document|>", "video", "d", 600),
    ]
    assert [text[start:end] for start, end in row["loss_spans"]] == ["Here 😀", ""]
    assert (row["n_turns"], row["n_tokens"]) == (
        3,
        1024 + 75 + 1200 + 256 + 600 + 4 + 9,
    )


def test_escape_round_trips_and_leaves_no_control_tokens(spark):
    texts = [*generate_adversarial_texts(2000), "if a < b[0]: print('\\n')"]
    escaped = escape(col("text"))
    rows = (
        create_docs_df(spark, enumerate(texts))
        .select(escaped, unescape(escaped))
        .collect()
    )
    assert [row[1] for row in rows] == texts and rows[-1][0] == texts[-1]
    assert not any(token in row[0] for row in rows for token in CONTROL_TOKENS)


def test_adversarial_and_edge_case_conversations_round_trip(spark):
    texts = generate_adversarial_texts(900)
    rows = [
        (1, n - 300, ("user", "assistant", texts[-n])[n % 3], t)
        for n, t in enumerate(texts)
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, 0, None, None),
        (2, 1, "assistant", ""),
    ]
    rows += [
        (2, 2, "assistant", "b"),
        (2, 2, "assistant", "a"),
        (2, 2, "assistant", "a"),
    ]
    rows += [(None, 0, "user", "no id"), (3, 0, "assistant", "long </s> " * 200_000)]
    report = conversation_digests(
        create_docs_df(spark, rows[::-1], TEXT_TURN_SCHEMA)
    ).collect()
    assert_same_rows([row[:5] for row in report], expected_digests(rows))


def test_splits_long_conversation_into_bounded_segments(spark):
    turns = [(1, n, "user", []) for n in range(25)]
    output = format_conversations(
        create_docs_df(spark, turns, MULTIPART_TURN_SCHEMA), turns_per_segment=10
    )
    assert sorted(output.select("segment", "n_turns").collect()) == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]


def test_splits_duplicate_and_null_turn_numbers_into_bounded_sections(spark):
    turns = [(1, 3, "user", [{"text": "same"}])] * 25 + [(2, 0, "user", [])]
    turns += [(None, None, "user", [{"text": f"{n:02d}"}]) for n in range(12)]
    output = format_conversations(
        create_docs_df(spark, turns[::-1], MULTIPART_TURN_SCHEMA), turns_per_segment=10
    )
    rows = output.select(
        "conv_id", "section", read_turns(col("formatted"))["text"]
    ).collect()
    assert {row[:2]: row[2] for row in rows} == {
        (1, 0): ["same"] * 10,
        (1, 1): ["same"] * 10,
        (1, 2): ["same"] * 5,
        (2, 0): [""],
        (None, 0): [f"{n:02d}" for n in range(10)],
        (None, 1): ["10", "11"],
    }


def test_conversation_with_many_duplicate_turn_numbers_round_trips_in_order(spark):
    texts = enumerate(generate_adversarial_texts(1500))
    rows = [
        (1, (None, 7, 300)[n % 3], ("user", "assistant")[n % 2], text)
        for n, text in texts
    ]
    report = conversation_digests(
        create_docs_df(spark, rows, TEXT_TURN_SCHEMA)
    ).collect()
    assert_same_rows([row[:5] for row in report], expected_digests(rows))


def test_hashes_long_conversations_without_aggregating_into_one_row(
    spark, monkeypatch, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = [
        (
            (1, 2, None)[n % 3],
            (n, n, n, 7, None)[n % 5],
            ("user", "assistant")[n % 2],
            text,
        )
        for n, text in enumerate(generate_adversarial_texts(4500))
    ]
    rows.append((3, 0, "assistant", "short"))
    turns = create_docs_df(spark, rows[::-1], TEXT_TURN_SCHEMA)
    expected = conversation_digests(turns).collect()
    calls, original = [], queries._gathered_digests
    monkeypatch.setattr(
        queries, "_gathered_digests", lambda df: calls.append(df) or original(df)
    )
    report = conversation_digests(turns, gather_chars=1000).collect()
    assert_same_rows([row[:5] for row in report], expected_digests(rows))
    assert_same_rows(report, expected)
    assert calls[0].select("conv_id").collect() == [(3,)]


def test_digests_match_reference_and_handle_empty_input(spark, medium_dir):
    rows = table(medium_dir, "conversations", "conv_id", "turn", "role", "text")
    report = conversation_digests(
        create_docs_df(spark, rows, TEXT_TURN_SCHEMA)
    ).collect()
    assert_same_rows([row[:5] for row in report], expected_digests(rows))
    assert (
        conversation_digests(create_docs_df(spark, [], TEXT_TURN_SCHEMA)).count() == 0
    )
