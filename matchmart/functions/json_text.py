"""Strict JSON parsing of response bodies using Spark's variant type.

Spark's JSON functions ignore trailing content after the first value and normalize numbers (`1.50` becomes
`1.5`). The raw tables must preserve what the feed sent, and malformed bodies must be rejected.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

# Cheap check for numbers whose formatting would not survive a round trip. May give false positives.
_LOSSY_NUMBER_PATTERN = r":\s*+(?:-0|-?[0-9]++[.eE]|-?[0-9]{19})"

# Captures everything up to the next number outside a string (group 1) and that number (group 2).
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!\s*:)"
)

# Wrap the body in an envelope to detect trailing content, which invalidates the envelope, adds an element
# to `slots` or closes it before `seal`. The `seal` field holds the body's hash, so a body cannot forge it.
_ENVELOPE = '{"slots":[', ',null],"seal":"é', '"}'

# The JVM parser allows at most 1000 nesting levels, and the envelope uses two.
MAX_DEPTH = 998
_NON_BRACKET_PATTERN = r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++'

# Maps a value's first character to its JSON type. Anything else is a number.
_JSON_TYPES = {
    "{": "object",
    "[": "list",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# For minified JSON. The first matches a key and/or a string or number; the second, a run of identical flat objects.
_KEY_OR_VALUE_PATTERN = (
    r'("(?:[^"\\]++|\\.)*+":)?+(?:(")(?:[^"\\]++|\\.)*+"|-?[0-9]++|(?<=:))'
)
_REPEATED_OBJECT_PATTERN = r'(\{"[^{}]*+\})(?:,\1)++'

# Spark 4.1 decodes variant strings with the JVM's default charset. A corrupted `seal` indicates the wrong charset.
_CHARSET_ERROR_MESSAGE = "the JVM would garble the feed's text: start it with LC_ALL=C.UTF-8 or -Dfile.encoding=UTF-8"


def _quote_numbers(body: Column, element_type: DataType) -> Column:
    """Quote a body's numbers if parsing may be lossy. For variants only the structure matters, so use 0 instead."""
    rewritten_body = F.regexp_replace(
        body,
        _NEXT_NUMBER_PATTERN,
        "$1 0 " if element_type == VariantType() else '$1"$2"',
    )
    return F.when(body.rlike(_LOSSY_NUMBER_PATTERN), rewritten_body).otherwise(body)


def parse_json_array(body: Column, element_type: DataType) -> Column:
    """Return the elements castable to `element_type`, or null unless the body is exactly one valid JSON array.

    A field that cannot be cast to its type becomes null without affecting the other fields.
    """
    envelope_type = StructType(
        [StructField("slots", ArrayType(ArrayType(element_type)))]
    ).add("seal", "string")
    prefix, digest_prefix, suffix = map(F.lit, _ENVELOPE)
    digest = F.xxhash64(body).cast("string")
    envelope_json = F.concat(
        prefix, _quote_numbers(body, element_type), digest_prefix, digest, suffix
    )

    def unpack(envelope: Column) -> Column:
        is_valid = envelope["seal"].endswith(digest) & (F.size(envelope["slots"]) == 2)
        elements = F.when(
            envelope["seal"].startswith("é"), F.array_compact(envelope["slots"][0])
        )
        return F.when(
            is_valid, elements.otherwise(F.raise_error(F.lit(_CHARSET_ERROR_MESSAGE)))
        )

    # Bind the envelope to a lambda argument so it is parsed once, however often it is referenced.
    return F.transform(
        F.array(F.try_parse_json(envelope_json).try_cast(envelope_type)), unpack
    )[0]


def is_too_deep(body: Column) -> Column:
    """Check whether the body has balanced brackets, and so may be valid, but exceeds the parser's nesting limit."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc["depth"] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.struct(
            depth.alias("depth"), F.greatest(depth, acc["deepest"]).alias("deepest")
        )

    brackets = F.split(F.regexp_replace(body, _NON_BRACKET_PATTERN, ""), "")
    initial = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("deepest"))
    too_deep = F.aggregate(
        brackets,
        initial,
        update_depth,
        lambda acc: (acc["depth"] == 0) & (acc["deepest"] > MAX_DEPTH),
    )
    return F.btrim(body, F.lit(" \t\r\n")).endswith("]") & too_deep


def json_type(value: Column) -> Column:
    """Return a variant's JSON type. Unlike `schema_of_variant`, this does not overflow the stack on deep nesting."""
    type_by_first_char = F.create_map(
        *[F.lit(item) for pair in _JSON_TYPES.items() for item in pair]
    )
    return F.coalesce(
        type_by_first_char[F.substring(F.to_json(value), 1, 1)], F.lit("number")
    )


def skeleton(value: Column) -> Column:
    """Serialize a variant to JSON, stripping string and number values and collapsing runs of identical flat objects."""
    return F.regexp_replace(
        F.regexp_replace(F.to_json(value), _KEY_OR_VALUE_PATTERN, "$1$2$2"),
        _REPEATED_OBJECT_PATTERN,
        "$1",
    )


def scalar_to_text(value: Column) -> Column:
    """Cast a scalar variant to a string. Objects and arrays become null."""
    return F.when(~json_type(value).isin("object", "list"), value.try_cast("string"))


def get_value_at_path(value: Column, keys: Sequence[str]) -> Column:
    """Return a variant's value at a key path, or null if the path is missing. Supports any keys and path length."""
    return F.aggregate(
        F.lit(list(keys)),
        value,
        lambda parent, key: parent.try_cast("map<string, variant>")[key],
    )
