"""Row-level column expressions for parsing and reassembling text."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def case_when(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. Callers may chain `otherwise`."""
    (condition, value), *remaining_cases = cases
    expr = F.when(condition, value)
    for condition, value in remaining_cases:
        expr = expr.when(condition, value)
    return expr


def regex_alternation(literals: Iterable[str]) -> str:
    """Build a Java regex that matches any of the `literals`, preferring the longest."""
    return (
        "(?:"
        + "|".join(map(literal, sorted(set(literals), key=lambda s: (-len(s), s))))
        + ")"
    )


def literal(text: str) -> str:
    """Escape `text` so that it matches literally in a Java regex."""
    return "".join(char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in text)


def running_totals(values: Column) -> Column:
    """Compute the prefix sums of an integer array in O(log n) passes."""

    def add_shifted(totals: Column, exponent: Column) -> Column:
        shift = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            totals,
            lambda total, index: total
            + F.coalesce(F.get(totals, index - shift), F.lit(0)),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            add_shifted,
        )

    return let(values, scan)


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate `segments` into a string, following each with the insertion at the same index, if any."""
    return F.array_join(
        F.zip_with(
            segments, insertions, lambda left, right: F.concat_ws("", left, right)
        ),
        "",
    )


def choose_by_hash(choices: Sequence[str], *seeds: Column) -> Column:
    """Select one of the `choices` by hashing the `seeds`. If `choices` is a string, select one of its characters."""
    index = F.pmod(F.xxhash64(*seeds), F.lit(len(choices))).cast("int")
    if isinstance(choices, str):
        return F.substring(F.lit(choices), index + 1, F.lit(1))
    return F.get(string_array_literal(choices), index)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array from a single literal, avoiding the JVM call per element that `lit` makes."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
