"""Chat formatting with round-trip validation against the template's grammar.

Text containing one of the template's control strings could end its turn early or inject a turn from
another role. Each turn is therefore rendered, parsed and compared with its source, and escaped
further until the two match. Texts without a conflict are left unchanged.

Escaping inserts a backslash after the first character of a control string, so that tokenizers do
not match it either: `</s>` becomes `<\\/s>`. Only built-in Spark functions are used.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithstar.llm.columns import let, null_to_empty
from kithstar.operators.skew import skew_join, union_by_name, with_preceding_aggregates
from kithstar.sources.scratch import save

TURNS_PER_PART = 2048

# Existing backslashes to allow inside a control string on each escaping pass. The first pass
# escapes exact control strings; the second also escapes text that already looks escaped.
_ESCAPE_PATTERNS = ("", r"\\*+")
# Column name prefix and length function for each offset unit (code points and bytes).
_LENGTH_FUNCTIONS = {"": F.length, "byte_": F.octet_length}


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    `begin` starts a conversation, and `frames` maps each role to its opening and closing markers.
    One opening marker may be empty. Any other role is written by name between the first two
    markers of `other`.
    """

    begin: str
    frames: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]

    def __post_init__(self) -> None:
        reserved_chars = {marker[0] for marker in self.controls} | {"\\"}
        if any(
            len(m) < 2 or m[0] == "\\" or reserved_chars & set(m[1:])
            for m in self.controls
        ):
            raise ValueError(
                "A control string needs a lead character that none has further in"
            )
        if any(
            marker.startswith(prefix)
            for prefix, marker in permutations(self.controls, 2)
        ):
            raise ValueError("No control string may be the beginning of another")
        frames = list(self.frames.values())
        if len(set(frames)) < len(frames) or not all([*self.closings, *self.other]):
            raise ValueError("Every role needs a closing mark, and a frame of its own")

    @property
    def controls(self) -> list[str]:
        role_markers = [marker for frame in self.frames.values() for marker in frame]
        return sorted({self.begin, *role_markers, *self.other} - {""})

    @property
    def closings(self) -> list[str]:
        return sorted(
            {closing for _, closing in self.frames.values()} | {self.other[2]}
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    frames={
        "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
)
ROLE_TAGS_TEMPLATE = ChatTemplate(
    begin="",
    frames={
        role: (f"<|{role}|>", "<|end|>") for role in ("system", "user", "assistant")
    },
    other=("<|role|>", "<|says|>", "<|end|>"),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of (conv_id, turn, role, text) as training texts with a loss mask.

    Returns (conv_id, part, start, byte_start, text, loss_spans, n_turns, n_escaped). A loss span
    covers the text of one turn by a role in `loss_roles`, as a half-open range in both code points
    and UTF-8 bytes, relative to the whole conversation.

    Turns are rendered and escaped map-side, then shuffled once. Each conversation produces one row
    (part 0) unless it has more than `turns_per_part` turns, in which case it is split into
    consecutive parts so that no task collects an unbounded number of turns. Parts are plain slices
    beginning at `start` and `byte_start`: their concatenated texts and spans are the same for any
    `turns_per_part`.

    A null role or text is treated as empty, invalid UTF-8 becomes U+FFFD, and null ids form one
    conversation. Turns are ordered by number (nulls last), then role, then text. Duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    source = _turn_struct(
        *(F.make_valid_utf8(null_to_empty(name)) for name in ("role", "text"))
    )
    df = turns.select("conv_id", "turn", source.alias("source"))
    short_df, long_df = _split_by_conversation_size(df, turns_per_part)
    single_part_cols = dict.fromkeys(
        ["part", "before", "byte_before"], F.lit(0).cast("long")
    )
    df = _render_with_round_trip_check(short_df, template).withColumns(single_part_cols)
    partition_keys = ["conv_id"]
    if long_df is not None:
        multipart_df = _assign_parts(
            _render_with_round_trip_check(long_df, template), turns_per_part
        )
        df = union_by_name([df, multipart_df])
        partition_keys = ["conv_id", "part"]
    offsets_df = _add_turn_offsets(df, partition_keys, template, loss_roles)

    sorted_turns = F.sort_array(F.collect_list("piece")).alias("pieces")
    start_cols = [
        F.min(f"{unit}start").alias(f"{unit}start") for unit in _LENGTH_FUNCTIONS
    ]
    parts_df = (
        offsets_df.groupBy("conv_id", "part")
        .agg(sorted_turns, *start_cols, F.count_if("escaped").alias("n_escaped"))
        .withColumn(
            "text", F.concat(F.lit(template.begin), F.array_join("pieces.rendered", ""))
        )
    )
    parsed_hashes = F.transform(
        parse_conversation(F.col("text"), template), lambda t: F.xxhash64(t)
    )
    parse_error = F.raise_error(
        F.format_string("Conversation %s does not parse back", "conv_id")
    )
    part_text = F.substr("text", F.length(_missing_prefix(template)) + 1)
    validated_text = F.when(
        parsed_hashes == F.col("pieces.source_hash"), part_text
    ).otherwise(parse_error)
    return parts_df.select(
        "conv_id",
        "part",
        "start",
        "byte_start",
        validated_text.alias("text"),
        F.array_compact("pieces.loss_span").alias("loss_spans"),
        F.size("pieces").cast("long").alias("n_turns"),
        "n_escaped",
    )


def parse_conversation(
    text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse formatted text into (role, text) turns. Malformed segments become null."""
    turn_pattern = rf"(?!\z){_text_until_marker_pattern(template.closings)}(?:{_alternation_pattern(template.closings)}|\z)"
    body = F.substr(text, F.lit(len(template.begin) + 1))
    segments = F.regexp_extract_all(body, F.lit(turn_pattern), 0)
    turns = F.transform(segments, lambda segment: _parse_turn(segment, template))
    return F.when(text.startswith(template.begin), turns)


def extract_loss_text(
    text: Column,
    spans: Column,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    byte_start: Column | int = 0,
) -> Column:
    """Return the training target: the concatenated, unescaped text of the loss spans.

    If `text` is one part of a conversation, pass that part's `byte_start`.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        start = span["byte_start"] - byte_start + 1
        length = span["byte_end"] - span["byte_start"]
        span_bytes = F.substr(encoded, start.cast("int"), length.cast("int"))
        return _unescape(span_bytes.cast("string"), template)

    span_texts = let(
        text.cast("binary"),
        lambda encoded: F.transform(spans, lambda s: extract_span(encoded, s)),
    )
    return F.array_join(span_texts, "")


def conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute each formatted conversation's sizes and the SHA-256 of its turns and loss text.

    Parts are parsed independently. A digest cannot be computed per part and merged, so the parts of
    a long conversation are concatenated in a single task for that step only.
    """
    single_part_df, multipart_df = _split_by_conversation_size(formatted_df, 1)
    parsed_df = _parse_formatted_parts(single_part_df, template)
    if multipart_df is not None:
        sorted_parts = F.sort_array(F.collect_list(F.struct("part", "listing", "loss")))
        concat_cols = [
            F.array_join(sorted_parts[name], "").alias(name)
            for name in ("listing", "loss")
        ]
        sum_cols = [
            F.sum(name).alias(name)
            for name in ("n_turns", "formatted_chars", "n_escaped")
        ]
        merged_df = (
            _parse_formatted_parts(multipart_df, template)
            .groupBy("conv_id")
            .agg(*concat_cols, *sum_cols)
        )
        parsed_df = union_by_name([parsed_df, merged_df])
    return parsed_df.select(
        "conv_id",
        "n_turns",
        F.sha2("listing", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
    )


def _parse_formatted_parts(
    formatted_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    newline = F.lit("\n")
    serialised_turns = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    turns = parse_conversation(F.concat(_missing_prefix(template), "text"), template)
    return formatted_df.withColumn("turns", turns).select(
        "conv_id",
        "part",
        "n_escaped",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(serialised_turns, "").alias("listing"),
        extract_loss_text(
            F.col("text"), F.col("loss_spans"), template, F.col("byte_start")
        ).alias("loss"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def _missing_prefix(template: ChatTemplate) -> Column:
    """Return the prefix needed to parse a part on its own. Only part 0 has the begin marker."""
    return F.when(F.col("part") > 0, template.begin).otherwise("")


def _split_by_conversation_size(
    df: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into conversations with at most `max_rows` rows and the rest (None if empty)."""
    long_ids = save(
        df.groupBy("conv_id").count().filter(F.col("count") > max_rows).drop("count")
    )
    if not long_ids.rows:
        return df, None
    short_df = skew_join(df, long_ids.join_side, "conv_id", "left_anti")
    return short_df, skew_join(df, long_ids.join_side, "conv_id", "left_semi")


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each rendered turn's `part` and the total length of preceding turns in both units."""
    bucket = F.struct(F.isnull("turn"), F.floor(F.col("turn") / turns_per_part))
    length_aggs = {
        f"{unit}before": (F.sum, length("rendered"))
        for unit, length in _LENGTH_FUNCTIONS.items()
    }
    order_cols = ["turn", "source"]
    cumulative_df = with_preceding_aggregates(
        df, ["conv_id"], bucket, order_cols, part=(F.sum, F.lit(1)), **length_aggs
    )
    return cumulative_df.fillna(0, list(length_aggs)).withColumn(
        "part", F.floor(F.zeroifnull("part") / turns_per_part)
    )


def _render_with_round_trip_check(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add `rendered`, the least escaped form that round-trips to `source`, and its `attempt`."""
    role = F.col("source.role")
    text = F.col("source.text")
    rendered = F.col("rendered")
    df = df.withColumns(
        {"rendered": _render_turn(role, text, template), "attempt": F.lit(0)}
    )
    for attempt, escape_pattern in enumerate(_ESCAPE_PATTERNS):
        is_mismatch = ~_parse_turn(rendered, template).eqNullSafe(F.col("source"))
        escaped = [
            F.regexp_replace(
                x, _control_prefix_pattern(template, escape_pattern), r"$1\\"
            )
            for x in (role, text)
        ]
        rerendered = F.when(
            F.col("conflict"), _render_turn(*escaped, template)
        ).otherwise(rendered)
        df = df.withColumn(
            "conflict", (F.col("attempt") == attempt) & is_mismatch
        ).withColumns(
            {
                "rendered": rerendered,
                "attempt": F.col("attempt") + F.col("conflict").cast("int"),
            }
        )
    return df


def _add_turn_offsets(
    df: DataFrame,
    partition_keys: list[str],
    template: ChatTemplate,
    loss_roles: tuple[str, ...],
) -> DataFrame:
    """Wrap each rendered turn in a `piece` struct with its position and loss span."""
    role = F.col("role")
    projected_df = df.select(
        "conv_id",
        "part",
        "turn",
        "before",
        "byte_before",
        "source.role",
        "rendered",
        F.xxhash64("source").alias("source_hash"),
        # Text that needed no escaping is recoverable from `rendered`, so avoid shuffling it twice.
        F.when(F.col("attempt") > 0, F.col("source.text")).alias("original"),
    )
    _, separator, other_closing = template.other
    prefix = F.concat(F.substring_index("rendered", separator, 1), F.lit(separator))
    suffix = F.lit(other_closing)
    for name, (opening, closing) in template.frames.items():
        prefix = F.when(role == name, opening).otherwise(prefix)
        suffix = F.when(role == name, closing).otherwise(suffix)
    projected_df = projected_df.repartition(*partition_keys).withColumns(
        {"head": prefix, "tail": suffix}
    )

    text = F.coalesce(
        "original", _strip_ends(F.col("rendered"), F.length("head"), F.length("tail"))
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(F.asc_nulls_last("turn"), role, text)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span_cols, start_cols = [], []
    for unit, length in _LENGTH_FUNCTIONS.items():
        base_offset = length(F.lit(template.begin)) + F.min(f"{unit}before").over(
            running_window
        )
        start_cols.append(
            F.when(F.col("part") > 0, base_offset).otherwise(0).alias(f"{unit}start")
        )
        turn_end = base_offset + F.sum(length("rendered")).over(running_window)
        start = turn_end - length("rendered") + length("head")
        end = turn_end - length("tail")
        span_cols += [start.alias(f"{unit}start"), end.alias(f"{unit}end")]
    turn_struct = F.struct(
        F.row_number().over(running_window).alias("position"),
        "rendered",
        "source_hash",
        F.when(role.isin(*loss_roles), F.struct(*span_cols)).alias("loss_span"),
    )
    is_escaped = F.isnotnull("original").alias("escaped")
    return projected_df.select(
        "conv_id", "part", *start_cols, turn_struct.alias("piece"), is_escaped
    )


def _render_turn(role: Column, text: Column, template: ChatTemplate) -> Column:
    opening, separator, closing = map(F.lit, template.other)
    role_cases = [
        F.when(role == name, F.concat(F.lit(frame[0]), text, F.lit(frame[1])))
        for name, frame in template.frames.items()
    ]
    return F.coalesce(*role_cases, F.concat(opening, role, separator, text, closing))


def _parse_turn(segment: Column, template: ChatTemplate) -> Column:
    """Parse one turn into (role, text), or null if it is malformed or embeds a control string."""
    content_pattern = _text_until_marker_pattern(template.controls)
    role_cases = []
    for role, (opening, closing) in template.frames.items():
        matches_role = segment.rlike(
            rf"\A{_escape_regex(opening)}{content_pattern}{_escape_regex(closing)}\z"
        )
        text = _strip_ends(segment, F.lit(len(opening)), F.lit(len(closing)))
        role_cases.append(
            F.when(matches_role, _turn_struct(F.lit(role), _unescape(text, template)))
        )
    fallback_pattern = (
        r"\A" + f"({content_pattern})".join(map(_escape_regex, template.other)) + r"\z"
    )
    fields = [
        _unescape(F.regexp_extract(segment, fallback_pattern, n), template)
        for n in (1, 2)
    ]
    return F.coalesce(
        *role_cases, F.when(segment.rlike(fallback_pattern), _turn_struct(*fields))
    )


def _unescape(text: Column, template: ChatTemplate) -> Column:
    unescaped = F.regexp_replace(
        text, _control_prefix_pattern(template, r"\\++") + r"\\", "$1"
    )
    return F.when(text.contains("\\"), unescaped).otherwise(text)


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _strip_ends(text: Column, prefix_length: Column, suffix_length: Column) -> Column:
    return F.substr(
        text, prefix_length + 1, F.length(text) - prefix_length - suffix_length
    )


def _control_prefix_pattern(template: ChatTemplate, escape_pattern: str) -> str:
    """Build a regex capturing a control string's first character when `escape_pattern` follows."""
    alternatives = [
        f"{_escape_regex(marker[0])}(?={escape_pattern}{_escape_regex(marker[1:])})"
        for marker in template.controls
    ]
    return f"({'|'.join(alternatives)})"


def _text_until_marker_pattern(markers: list[str]) -> str:
    """Build a regex matching all text before the next marker, without backtracking."""
    first_chars = _escape_regex("".join(sorted({marker[0] for marker in markers})))
    return (
        f"(?:[^{first_chars}]++|(?!{_alternation_pattern(markers)})[{first_chars}])*+"
    )


def _alternation_pattern(markers: list[str]) -> str:
    return "|".join(map(_escape_regex, markers))


def _escape_regex(literal: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in literal)
