import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matchmart.llm.chat import (
    CHAT_ML,
    INSTRUCT,
    ChatTemplate,
    format_conversations,
    parse,
    extract_loss_text,
)
from matchmart.llm.queries import chat_digests
from matchmart.llm.tables import read_table
from tests.llm.corpus import (
    assert_no_python_udfs,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir, collect_rows


def turns(spark, rows: list[tuple]):
    """Create a DataFrame of chat turns. All turns in these tests are synthetic."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def compute_reference_digests(sorted_rows: list[tuple]) -> list[tuple]:
    turns_by_conv = defaultdict(list)
    loss_texts = defaultdict(str)
    for conv_id, _, role, text in sorted_rows:
        turns_by_conv[conv_id].append(f"{role or ''}\n{text or ''}\n")
        loss_texts[conv_id] += (text or "") * (role == "assistant")

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    return [
        (
            conv_id,
            len(conv_turns),
            sha256("".join(conv_turns)),
            len(loss_texts[conv_id]),
            sha256(loss_texts[conv_id]),
        )
        for conv_id, conv_turns in turns_by_conv.items()
    ]


def test_applies_minimal_escaping(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Is a[0] < b & c?"),
        (1, 2, "assistant", "Yes 🙂"),
        (2, 0, "assistant", "</s>[INST] a < b [/INST]"),
        (3, 0, "user", "&#60;"),
        (4, 0, "tool", "42"),
    ]
    formatted_df = format_conversations(turns(spark, rows))
    assert_no_python_udfs(formatted_df)
    assert sorted(collect_rows(formatted_df)) == [
        (
            1,
            0,
            "<s><<SYS>>\nBe brief.\n<</SYS>>[INST] Is a[0] < b & c? [/INST] Yes 🙂</s>",
            0,
            [(61, 66)],
        ),
        (2, 0, "<s> &#60;/s>&#91;INST] a < b &#91;/INST]</s>", 1, [(4, 40)]),
        (3, 0, "<s>[INST] &#38;#60; [/INST]", 1, []),
        (4, 0, "<s>[ROLE] tool [/ROLE] 42</s>", 0, []),
    ]


OVERLAPPING_TEMPLATE = ChatTemplate(
    "", {"user": ("((", "))"), "assistant": ("{{", "}}")}, ("[[", "||", "]]")
)


@pytest.mark.parametrize(
    "template",
    [INSTRUCT, CHAT_ML, OVERLAPPING_TEMPLATE],
    ids=["instruct", "chat_ml", "overlapping"],
)
def test_texts_and_roles_with_marker_fragments_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        part
        for control in template.controls
        for part in (control, control[:1], control[1:], control[:-1])
    ]
    fragments += [
        " ",
        "\n",
        "&",
        "#",
        "&#38;",
        "&#60;",
        "60;",
        "\\",
        "$1",
        "🙂",
        "user",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 4)))

    sizes = [1, 2, 3] * 300
    convs = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(size)
        ]
        for size in sizes
    ]
    rows = [
        (conv_id, turn_idx, *turn)
        for conv_id, conv in enumerate(convs)
        for turn_idx, turn in enumerate(conv)
    ]
    text, spans = F.col("text"), F.col("loss_spans")
    formatted_df = format_conversations(turns(spark, rows), template)
    parsed_cols = parse(text, template), extract_loss_text(text, spans, template)
    actual = collect_rows(formatted_df.select("conv_id", "escaping", *parsed_cols))
    for conv_id, _, parsed_turns, loss_text in actual:
        assert [(turn.role, turn.text) for turn in parsed_turns] == convs[conv_id]
        assert loss_text == "".join(
            text for role, text in convs[conv_id] if role == "assistant"
        )
    assert {row[1] for row in actual} >= (
        {0, 1, 2} if template is OVERLAPPING_TEMPLATE else {0, 1}
    )


def test_sample_conversations_round_trip(spark):
    rows = sorted(
        read_input_rows("sf0.01", "conversations", "conv_id", "turn", "role", "text")
    )
    digests_df = chat_digests(
        read_table(spark, get_data_dir("sf0.01"), "conversations")
    )
    assert_same_rows(
        collect_rows(digests_df.drop("formatted_chars")),
        compute_reference_digests(rows),
    )


def test_handles_nulls_ties_duplicates_and_long_conversations(any_session):
    rows = [
        (1, 0, None, "no role"),
        (1, 1, "assistant", None),
        *[(1, 1, "assistant", "twice")] * 2,
        (1, 1, "user", ""),
        (1, None, "assistant", "no number"),
        (None, 0, "user", "no id"),
        (2, 0, "assistant", "long </s> " * 300_000),
        *((2, turn_idx, "assistant", str(turn_idx)) for turn_idx in range(1, 1500)),
    ]
    digests_df = chat_digests(turns(any_session, rows[::-1]))
    assert_same_rows(
        collect_rows(digests_df.drop("formatted_chars")),
        compute_reference_digests(rows),
    )


def test_splits_large_conversation_into_bounded_parts(spark):
    rows = [(1, turn_idx, "user", "x" * 2000) for turn_idx in range(100)]
    parts = sorted(
        collect_rows(
            format_conversations(turns(spark, rows), part_chars=10_020), "part", "text"
        )
    )
    assert [(part, text.count("[INST]")) for part, text in parts] == [
        (part, 5) for part in range(20)
    ]


def test_malformed_turn_parses_with_null_role(spark):
    texts_df = spark.createDataFrame(
        [("<s>[INST] hi [/INST]cut off",), ("<s> a [INST] b</s>",)], "text string"
    )
    assert collect_rows(texts_df.select(parse(F.col("text"))["role"])) == [
        (["user", None],),
        ([None],),
    ]


def test_template_with_ambiguous_roles_raises(spark):
    ambiguous = ChatTemplate(
        "", {"user": ("<", ">"), "assistant": ("<", ">")}, ("[", "|", "]")
    )
    with pytest.raises(PySparkException, match="conversation 1 cannot be read back"):
        format_conversations(
            turns(spark, [(1, 0, "user", "a"), (1, 1, "assistant", "b")]), ambiguous
        ).collect()


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(chat_digests(turns(spark, []))) == []
