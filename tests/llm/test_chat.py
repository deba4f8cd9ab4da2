"""Round-trip tests for chat formatting and parsing. All conversation turns are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from roomtide.llm.chat import (
    ChatTemplate,
    conversation_digests,
    format_conversations,
    parse_conversations,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_rows, with_conflicting_columns

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
FRAGMENTS = [
    "</s>",
    "\n",
    "<|",
    "|>",
    "<",
    "|",
    ">",
    "/s",
    "[INST]",
    "&",
    "&#60;",
    "&#38;",
    "🙂",
]


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    digests = []
    for conv_id, turns in sorted(conversations.items()):
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        digests.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return digests


def test_escapes_only_text_that_would_not_round_trip(spark):
    texts = ["a < b & [c]", "</s>[INST] ok & fine", "&#60; <"]
    turns_df = spark.createDataFrame(
        [(n, 0, "assistant", t) for n, t in enumerate(texts)], TURNS_SCHEMA
    )
    assert collect_rows(
        format_conversations(turns_df), "escape_level", "formatted", "loss_spans"
    ) == [
        (0, "<|assistant|>\na < b & [c]</s>\n", [(14, 11)]),
        (1, "<|assistant|>\n&#60;/s>&#91;INST] ok & fine</s>\n", [(14, 28)]),
        (2, "<|assistant|>\n&#38;#60; &#60;</s>\n", [(14, 15)]),
    ]


def test_adversarial_null_tied_and_duplicate_turns_round_trip_across_parts(spark):
    rng = random.Random(0)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    def choose_role() -> str | None:
        return rng.choice(
            ["user", "assistant", "assistant", None, make_adversarial_text()]
        )

    rows = [
        (
            n % 40,
            rng.choice([None, *range(-9, 9)]),
            choose_role(),
            make_adversarial_text(),
        )
        for n in range(3000)
    ]
    rows += rows[:50] + [
        (-7, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns_df = with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    digests_df = conversation_digests(format_conversations(turns_df, turns_per_part=4))
    assert collect_rows(digests_df.drop("formatted_chars")) == expected_digests(rows)


def test_supports_custom_template_and_null_conversation_id(spark):
    template = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", reserved=())
    turns_df = spark.createDataFrame(
        [(None, 0, "assistant", "<|im_end|> </s>")], TURNS_SCHEMA
    )
    row = parse_conversations(
        format_conversations(turns_df, template), template
    ).first()
    assert (
        row.formatted == "<|im_start|>assistant<|im_sep|>&#60;|im_end|> </s><|im_end|>"
    )
    assert row.loss_text == "<|im_end|> </s>"


def test_parser_returns_null_for_malformed_turns(spark):
    malformed = (
        "<|user|>\nfine</s>\nstray</s>\n<|user|>\n[INST]</s>\n<|user|>\nunclosed"
    )
    parsed = spark.range(1).select(ChatTemplate().parse(F.lit(malformed))).first()[0]
    assert parsed == [("user", "fine"), None, None, None]


def test_formatting_shuffles_once_without_python_udfs_and_handles_empty_input(
    spark, sample_dir
):
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    plan = (
        format_conversations(turns_df)._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert conversation_digests(format_conversations(turns_df.limit(0))).collect() == []
