import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from faultdesk.llm.chat import ChatTemplate, format_conversations
from faultdesk.llm.queries import chat_round_trip
from tests.llm.corpus import get_physical_plan, requires_python_workers

# All conversations in this file are synthetic test data.


def table(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_sorts_turns_and_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 3, "assistant", "Yes"),
        (1, 0, "user", "Hi 🙂"),
        (1, 2, "assistant", "Hello"),
        (1, 1, "user", "Anyone?"),
    ]
    result = format_conversations(table(spark, rows))
    (row,) = result.collect()
    assert row.formatted == (
        "<s><|role|>user<|text|>Hi 🙂<|next|>Anyone?<|end|>"
        "<|role|>assistant<|text|>Hello<|next|>Yes<|end|></s>"
    )
    assert row.n_messages == 2
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Hello",
        "Yes",
    ]
    assert not requires_python_workers(result)


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[B]", "[R]", "$:", "[+]", "[E]", "[Z]", ("zz",))],
)
def test_escaping_removes_control_tokens_and_is_reversible(spark, template):
    control_tokens = [
        *template.reserved,
        template.role,
        template.text,
        template.message_end,
        template.conversation_end,
    ]
    fragments = [
        *control_tokens,
        "&",
        "#",
        "&#38;",
        "&#60;",
        "&#91;",
        "#60;",
        "<",
        "<|",
        "|>",
        "[",
        "z",
        "\\",
        "\n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=n % 9)) for n in range(600)]
    escaped_col = template.escape(F.col("text"))
    rows = (
        table(spark, [(0, 0, "", text) for text in texts])
        .select(escaped_col, template.unescape(escaped_col))
        .collect()
    )
    assert [unescaped for _, unescaped in rows] == texts
    assert not any(
        re.search("|".join(map(re.escape, control_tokens)), escaped)
        for escaped, _ in rows
    )


@pytest.mark.parametrize(
    "change", [{"role": ""}, {"role": "<s>x"}, {"text": "|>"}, {"reserved": ("###",)}]
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)


def test_edge_case_conversations_round_trip(spark):
    ordered_turns_by_id = {
        1: [
            (0, "user", "a<|"),
            (1, "assistant", "<|end|></s>"),
            (2, "assistant", None),
            (None, "user", "last"),
        ],
        2: [
            (0, None, "no role"),
            (0, "assistant", "tie"),
            (0, "assistant", "tie"),
            (0, "user", ""),
        ],
        3: [
            (-1, "<|text|>", "🙂"),
            (5, "assistant", "\N{ZERO WIDTH NO-BREAK SPACE}é&#60;\n"),
        ],
        4: [(0, "assistant", "long 🙂 " * 200_000)],
        5: [
            (n, ("user", "assistant", "assistant")[n % 3], f"turn {n}")
            for n in range(5000)
        ],
        None: [(0, "user", "nobody's")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns_by_id.items()
        for turn in reversed(turns)
    ]
    conflicting_columns = dict.fromkeys(
        ["turns", "part", "formatted", "loss_spans"], F.lit(1)
    )
    result = chat_round_trip(
        table(spark, rows).withColumns(conflicting_columns)
    ).collect()
    assert len(result) == len(ordered_turns_by_id)
    for row in result:
        turns = [
            (role or "", text or "")
            for _, role, text in ordered_turns_by_id[row.conv_id]
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert row[1:5] == (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
        assert row.formatted_chars > len(transcript)


def test_splits_long_conversation_into_parts(spark):
    turns_df = table(spark, [(1, n, "assistant", str(n)) for n in range(5)])
    parts = sorted(format_conversations(turns_df, turns_per_part=2).collect())
    assert [(row.part, len(row.loss_spans)) for row in parts] == [
        (0, 2),
        (1, 2),
        (2, 1),
    ]


def test_short_conversation_is_one_part_regardless_of_turn_numbers(spark):
    turn_numbers = [-(2**62), -5000, 0, 1_700_000_000_000, 2**62, None]
    turns_df = table(
        spark,
        [(1, turn, "assistant", str(n)) for n, turn in enumerate(turn_numbers)][::-1],
    )
    (row,) = format_conversations(turns_df).collect()
    assert (row.part, row.n_parts) == (0, 1)
    assert (
        "".join(row.formatted[start:end] for start, end in row.loss_spans) == "012345"
    )


def test_part_size_is_bounded_with_duplicate_and_null_turn_numbers(spark):
    ordered_turns_by_id = {
        1: [(0, "assistant", "again")] * 2500,
        2: [(None, "assistant", f"{n:04}") for n in range(2048)],
        3: [(7, "assistant", "just fits")] * 1024,
        None: [
            *((n, "assistant", str(n)) for n in range(1024)),
            (None, "assistant", "last"),
        ],
    }
    turns_df = table(
        spark,
        [
            (conv_id, *turn)
            for conv_id, turns in ordered_turns_by_id.items()
            for turn in turns[::-1]
        ],
    )
    parts_df = format_conversations(turns_df).select(
        "conv_id", "part", "n_parts", F.size("loss_spans")
    )
    assert set(parts_df.collect()) == {
        *[
            (1, 0, 3, 1024),
            (1, 1, 3, 1024),
            (1, 2, 3, 452),
            (2, 0, 2, 1024),
            (2, 1, 2, 1024),
        ],
        *[(3, 0, 1, 1024), (None, 0, 2, 1024), (None, 1, 2, 1)],
    }
    digests = dict(chat_round_trip(turns_df).select("conv_id", "loss_sha256").collect())
    assert digests == {
        conv_id: sha256("".join(t[2] for t in turns))
        for conv_id, turns in ordered_turns_by_id.items()
    }


def test_round_trip_shuffles_short_conversations_once(spark):
    turns_df = spark.range(100).selectExpr(
        "id % 7 conv_id", "id turn", "'user' role", "'Hi' text"
    )
    assert get_physical_plan(chat_round_trip(turns_df)).count("Exchange") == 1


def test_empty_input_returns_no_conversations(spark):
    assert chat_round_trip(table(spark, [])).collect() == []
