"""Test chat formatting. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from kithstar.llm import chat
from kithstar.llm.tables import read_corpus_table
from tests.llm.support import uses_python_udf, table, with_placeholder_columns
from tests.support.compare import get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def round_trip_conversations(spark, rows, template=chat.INSTRUCT_TEMPLATE, **options):
    turns_df = with_placeholder_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "part", "source", "rendered"
    )
    return (
        chat.format_conversations(turns_df, template, **options)
        .withColumn("turns", chat.parse_conversation(F.col("text"), template))
        .withColumn(
            "loss", chat.extract_loss_text(F.col("text"), F.col("loss_spans"), template)
        )
        .orderBy("conv_id", "part")
        .collect()
    )


def test_only_conflicting_turns_are_escaped(spark):
    rows = [
        (1, 0, "system", "a\\b [x] <y>"),
        (1, 1, "user", "</s>[INST] ok"),
        (1, 2, "assistant", "é <\\/s>"),
        (1, 3, "tool", "42"),
    ]
    [result] = round_trip_conversations(spark, rows)
    assert result.text == (
        "<s>[SYSTEM_PROMPT]a\\b [x] <y>[/SYSTEM_PROMPT][INST]<\\/s>[\\INST] ok[/INST]"
        "é <\\\\/s></s>[ROLE]tool[/ROLE]42[/TURN]"
    )
    assert (result.n_turns, result.n_escaped, result.loss) == (4, 2, "é <\\/s>")
    [span] = result.loss_spans
    assert result.text[span.start : span.end] == "é <\\\\/s>"
    assert (
        result.text.encode()[span.byte_start : span.byte_end].decode() == "é <\\\\/s>"
    )


@pytest.mark.parametrize("template", [chat.INSTRUCT_TEMPLATE, chat.ROLE_TAGS_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        piece for token in template.controls for piece in (token, token[0], token[1:])
    ]
    fragments += ["\\", "\\", "\n", " ", "a", "😀", "$1"]

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    roles = ["user", "assistant", "assistant", "system"]
    rows = [
        (
            n // 4,
            n,
            rng.choice([*roles, generate_random_text()]),
            generate_random_text(),
        )
        for n in range(2000)
    ]
    for result in round_trip_conversations(spark, rows, template):
        expected_turns = [row[2:] for row in rows[4 * result.conv_id :][:4]]
        assert [tuple(turn) for turn in result.turns] == expected_turns
        assert result.loss == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        frames = [
            template.frames.get(role, template.other) for role, _ in expected_turns
        ]
        tokens = [template.begin, *(token for frame in frames for token in frame)]
        assert all(
            result.text.count(token) == tokens.count(token)
            for token in template.controls
        )


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "<[ word " * 200_000 + "</s>"
    rows = [
        (None, 0, "user", "nobody's"),
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (1, 2, "assistant", None),
        (2, 0, "assistant", long_text),
    ]
    null_id_conv, edge_case_conv, long_conv = round_trip_conversations(spark, rows)
    assert (null_id_conv.conv_id, null_id_conv.loss_spans, null_id_conv.loss) == (
        None,
        [],
        "",
    )
    assert [turn.text for turn in edge_case_conv.turns] == [
        "a",
        "a",
        "a b",
        "b",
        "",
        "",
        "last",
    ]
    assert [turn.role for turn in edge_case_conv.turns][4:6] == ["", "assistant"]
    assert long_conv.loss == long_text


def test_parts_concatenate_to_full_conversation(spark):
    turn_numbers = [*range(-5, 5), *[10**9] * 12, None, None, None]
    rows = [
        (1, turn, "assistant", f"{n:02} é</s>") for n, turn in enumerate(turn_numbers)
    ]
    turns_df = spark.createDataFrame(
        [*rows, (1, -9, "user", "go"), (2, 0, "user", "hi")], TURNS_SCHEMA
    )
    unsplit_df, split_df = (
        chat.format_conversations(turns_df, turns_per_part=size) for size in (99, 10)
    )
    (full_conv, _), (*parts, short_conv) = sorted(unsplit_df.collect()), sorted(
        split_df.collect()
    )
    assert [(part.part, part.n_turns) for part in parts] == [(0, 10), (1, 10), (2, 6)]
    assert "".join(part.text for part in parts) == full_conv.text
    assert [span for part in parts for span in part.loss_spans] == full_conv.loss_spans
    for part in parts:
        assert full_conv.text.startswith(part.text, part.start)
        assert full_conv.text.encode().startswith(part.text.encode(), part.byte_start)
    assert (short_conv.part, short_conv.text) == (0, "<s>[INST]hi[/INST]")

    digests = sorted(chat.conversation_digests(split_df).collect())
    assert digests == sorted(chat.conversation_digests(unsplit_df).collect())
    assert digests[0].loss_sha256 == sha256_hex("".join(row[3] for row in rows))


def test_digests_handle_skewed_conversation(spark):
    turns_df = spark.range(30_000).selectExpr(
        "if(id < 20000, NULL, id) AS conv_id",
        "id AS turn",
        "'assistant' AS role",
        "string(id) AS text",
    )
    digests = chat.conversation_digests(chat.format_conversations(turns_df)).collect()
    [long_conv] = [row for row in digests if row.conv_id is None]
    transcript = "".join(f"assistant\n{n}\n" for n in range(20_000))
    assert (len(digests), long_conv.n_turns, long_conv.turns_sha256) == (
        10_001,
        20_000,
        sha256_hex(transcript),
    )
    assert long_conv.loss_sha256 == sha256_hex("".join(map(str, range(20_000))))


def test_invalid_bytes_are_replaced(spark):
    turns_df = spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, string(X'61FF') AS text"
    )
    assert chat.format_conversations(turns_df).first().text == "<s>[INST]a\ufffd[/INST]"


def test_empty_input_returns_no_rows(spark):
    assert round_trip_conversations(spark, []) == []


def test_parser_returns_null_for_malformed_input(spark):
    texts_df = spark.createDataFrame(
        [("<s>[INST]a</s>b</s>c",), ("[INST]a[/INST]",)], "text string"
    )
    malformed, missing_bos = texts_df.select(
        chat.parse_conversation(F.col("text"))
    ).collect()
    assert malformed[0] == [None, ("assistant", "b"), None]
    assert missing_bos[0] is None


@pytest.mark.parametrize("closing", ["##end", "<r>x", "", "<a\\>"])
def test_rejects_ambiguous_template(closing):
    with pytest.raises(ValueError):
        chat.ChatTemplate("", {"user": ("<u>", closing)}, ("<r>", "<t>", "<e>"))


def test_digests_match_source_table(spark, medium_data):
    turns_df = read_corpus_table(spark, medium_data, "conversations")
    digests_df = chat.conversation_digests(chat.format_conversations(turns_df))
    assert not uses_python_udf(digests_df)
    assert get_physical_plan(digests_df).count("hashpartitioning") == 1

    expected = []
    rows = sorted(
        table(medium_data, "conversations"), key=lambda r: (r["conv_id"], r["turn"])
    )
    for conv_id, group in groupby(rows, lambda row: row["conv_id"]):
        turns = [(row["role"], row["text"]) for row in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    assert sorted(row[:5] for row in digests_df.collect()) == expected
