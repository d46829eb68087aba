"""Format conversations as training text with round-trip validation.

Content containing one of the template's control strings could inject or terminate a turn. Each rendered text is
therefore parsed and compared with its source, and the escaping level is increased until they match. Safe texts are
left verbatim. Rendering, parsing and comparison are all column expressions.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.expressions import (
    regex_alternation,
    case_when,
    let,
    literal,
    running_totals,
)
from matchmart.operators.ordered import OrderedGroups, running_sum
from matchmart.operators.reshape import evaluate_once, record

# A character is escaped as &#N; where N is its decimal code point.
ESCAPE_PREFIX = "&#"
# Minimum number of characters a turn counts towards the part size. This caps the number of turns per part.
TURN_CHARS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format: `start`, followed by each turn wrapped in its role's markers."""

    start: str
    # Opening and closing marker for each role.
    markers: Mapping[str, tuple[str, str]]
    # Fallback for other roles: the prefix, the separator between role name and text, and the suffix.
    other: tuple[str, str, str]
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            set(control[0] + control[-1]) & set("&#;0123456789")
            for control in self.controls
        ):
            raise ValueError(
                "a control string cannot start or end with a character that escapes are made of"
            )

    @property
    def controls(self) -> list[str]:
        """Reserved strings that must not appear in content: the markers with surrounding whitespace stripped."""
        markers = [
            self.start,
            *self.other,
            *(marker for pair in self.markers.values() for marker in pair),
        ]
        return sorted({marker.strip() for marker in markers} - {""})


INSTRUCT = ChatTemplate(
    start="<s>",
    markers={
        "system": ("<<SYS>>\n", "\n<</SYS>>"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": (" ", "</s>"),
    },
    other=("[ROLE] ", " [/ROLE] ", "</s>"),
)

CHAT_ML = ChatTemplate(
    start="",
    markers={
        role: (f"<|im_start|>{role}\n", "<|im_end|>\n")
        for role in ("system", "user", "assistant")
    },
    other=("<|im_start|>", "<|im_sep|>", "<|im_end|>\n"),
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, part_chars: int = 1 << 20
) -> DataFrame:
    """Format `turns` (conv_id, turn, role, text) into `conv_id`, `part`, `text`, `escaping` and `loss_spans`.

    Each conversation is one row, part 0, unless it exceeds `part_chars` characters. Longer ones are split at turn
    boundaries into parts with increasing numbers, so no task has to hold the whole conversation. `escaping` is the
    `escape` level required. `loss_spans` holds the `start` and `end` character offsets of the text to train on.

    Null roles and texts become empty strings. Turns are ordered by turn number (nulls last), role and text. Duplicate
    rows are preserved. Turns with a null conv_id form one conversation. Other columns are ignored.
    """
    filled_cols = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    df = turns.select("conv_id", "turn", *filled_cols)
    df = df.withColumn(
        "size", F.greatest(F.length("role") + F.length("text"), F.lit(TURN_CHARS))
    )
    conversations = OrderedGroups.of(
        df, ["conv_id"], [F.asc_nulls_last("turn"), "role", "text"]
    )
    with_offsets = conversations.add(end=running_sum("size")).rows
    part = F.floor((F.col("end") - F.col("size")) / part_chars).alias("part")
    sorted_turns = F.array_sort(
        F.collect_list(F.struct("end", F.struct("role", "text").alias("turn")))
    )["turn"]
    parts = with_offsets.groupBy("conv_id", part).agg(sorted_turns.alias("turns"))

    attempts = [_try_render(F.col("turns"), template, level) for level in range(3)]
    failure = F.raise_error(
        F.format_string(
            "conversation %s cannot be read back under this template", "conv_id"
        )
    )
    validated = parts.select(
        "conv_id", "part", evaluate_once({"result": F.coalesce(*attempts, failure)})
    )
    return validated.select("conv_id", "part", "result.*")


def render(turns: Column, template: ChatTemplate, level: int) -> Column:
    """Render an array of turns (role, text) as a string, escaping their content at `level`."""

    def render_turn(turn: Column) -> Column:
        prefix, separator, suffix = map(F.lit, template.other)
        role_cases = [
            (turn["role"] == role, F.lit(list(pair)))
            for role, pair in template.markers.items()
        ]
        fallback = F.array(
            F.concat(prefix, escape(turn["role"], template, level), separator), suffix
        )
        text = escape(turn["text"], template, level)
        return let(
            case_when(role_cases).otherwise(fallback),
            lambda markers: F.concat(markers[0], text, markers[1]),
        )

    return F.concat(
        F.lit(template.start), F.array_join(F.transform(turns, render_turn), "")
    )


def parse(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse formatted text into turns: `role`, unescaped `text`, and its `start` and `end` offsets in the input.

    The parser never backtracks across turns: the longest matching opening marker determines the role, and the first
    closing marker ends the turn. Segments that are malformed or contain a control string get a null role.
    """
    role_markers = sorted(template.markers.items(), key=lambda item: -len(item[1][0]))
    formats = sorted(
        [*(pair for _, pair in role_markers), template.other],
        key=lambda fmt: -len(fmt[0]),
    )
    turn_pattern = "(?s)" + "|".join(
        [*(".*?".join(map(literal, fmt)) for fmt in formats), ".+"]
    )
    prefix, separator, suffix = template.other

    def match_markers(segment: Column) -> Column:
        """Return the raw role and the number of characters before and after the content."""
        role_end = F.position(F.lit(separator), segment, F.lit(len(prefix) + 1)) - 1
        role_name = F.substring(segment, F.lit(len(prefix) + 1), role_end - len(prefix))
        cases = {
            pair: (F.lit(True), F.lit(role), F.lit(len(pair[0])), F.lit(len(pair[1])))
            for role, pair in role_markers
        } | {
            template.other: (
                role_end >= 0,
                role_name,
                role_end + len(separator),
                F.lit(len(suffix)),
            )
        }
        branches = []
        for fmt in formats:
            matches, role, head, tail = cases[fmt]
            matches &= (
                segment.startswith(fmt[0])
                & segment.endswith(fmt[-1])
                & (head + tail <= F.length(segment))
            )
            branches.append(
                (matches, record({"role": role, "head": head, "tail": tail}))
            )
        return case_when(branches).otherwise(
            record({"role": F.lit(None), "head": F.lit(0), "tail": F.lit(0)})
        )

    def parse_turn(segment: Column, end: Column) -> Column:
        def build_turn(match: Column) -> Column:
            size = F.length(segment) - match["head"] - match["tail"]
            body = F.substring(segment, match["head"] + 1, size)
            is_valid = ~body.rlike(regex_alternation(template.controls)) & ~match[
                "role"
            ].rlike(regex_alternation(template.controls))
            role = F.when(is_valid, unescape(match["role"], template))
            body_end = end - match["tail"]
            return record(
                {
                    "role": role,
                    "text": unescape(body, template),
                    "start": body_end - size,
                    "end": body_end,
                }
            )

        return let(match_markers(segment), build_turn)

    def parse_turns(segments: Column) -> Column:
        ends = running_totals(F.transform(segments, lambda segment: F.length(segment)))
        return F.zip_with(
            segments,
            ends,
            lambda segment, end: parse_turn(segment, end + len(template.start)),
        )

    turns_text = F.when(
        text.startswith(template.start), F.substr(text, F.lit(len(template.start) + 1))
    )
    return let(F.regexp_extract_all(turns_text, F.lit(turn_pattern), 0), parse_turns)


def escape(text: Column, template: ChatTemplate, level: int) -> Column:
    """Reversibly escape the template's control strings in `text`.

    Level 0 is a no-op. Level 1 escapes the first character of each control string. Level 2 escapes every character
    that starts or ends one, to handle content that forms a control string with an adjacent marker.
    """
    if level == 0:
        return text
    text = F.replace(text, F.lit(ESCAPE_PREFIX), F.lit(_escape_char("&") + "#"))
    for char in _control_boundary_chars(template):
        controls = [control for control in template.controls if control[0] == char]
        if level > 1:
            text = F.replace(text, F.lit(char), F.lit(_escape_char(char)))
        elif controls:
            text = F.regexp_replace(
                text,
                f"(?={regex_alternation(controls)}){literal(char)}",
                _escape_char(char),
            )
    return text


def unescape(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    for char in [*_control_boundary_chars(template), "&"]:
        text = F.replace(text, F.lit(_escape_char(char)), F.lit(char))
    return text


def extract_loss_text(
    text: Column, spans: Column, template: ChatTemplate = INSTRUCT
) -> Column:
    """Concatenate the unescaped content of the loss spans in order, without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substring(text, span["start"] + 1, span["end"] - span["start"]), template
        )

    return F.array_join(F.transform(spans, extract_span), "")


def _try_render(turns: Column, template: ChatTemplate, level: int) -> Column:
    """Return the turns rendered at `level` with their loss spans, or null if the round-trip check fails."""

    def validate(text: Column, parsed: Column) -> Column:
        round_tripped = F.transform(
            parsed, lambda turn: record({"role": turn["role"], "text": turn["text"]})
        )
        loss_turns = F.filter(
            parsed, lambda turn: turn["role"].isin(*template.loss_roles)
        )
        spans = F.transform(
            loss_turns,
            lambda turn: record({"start": turn["start"], "end": turn["end"]}),
        )
        return F.when(
            round_tripped == turns,
            record({"text": text, "escaping": F.lit(level), "loss_spans": spans}),
        )

    return let(
        render(turns, template, level),
        lambda text: let(parse(text, template), lambda parsed: validate(text, parsed)),
    )


def _control_boundary_chars(template: ChatTemplate) -> list[str]:
    return sorted(
        {char for control in template.controls for char in (control[0], control[-1])}
    )


def _escape_char(char: str) -> str:
    return f"{ESCAPE_PREFIX}{ord(char)};"
