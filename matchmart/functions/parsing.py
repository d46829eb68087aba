"""Parsers for integers, dates, times and match minutes in feed text."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats. Spark's cast alone would also accept "2022-8" or a date with a time.
DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
TIME_PATTERN = r"\A *([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])? *\z"


def extract_stoppage_time(match_time: Column | str) -> Column:
    """Return the stoppage time (`2` in `45+2`) as a string, or null if there is none."""
    return F.nullif(F.split_part(match_time, F.lit("+"), F.lit(2)), F.lit(""))


@dataclass(frozen=True)
class ValueParser:
    """Parses string columns. Nulls stay null; invalid values become null, or fail the job if `strict`.

    Leading and trailing spaces are ignored. Integers must be ASCII digits, optionally signed, and fit the type.
    """

    strict: bool

    def long(self, text: Column | str) -> Column:
        return self._cast(text, _has_integer_ends, "bigint")

    def integer(self, text: Column | str) -> Column:
        return self._cast(text, _has_integer_ends, "int")

    def date(self, text: Column | str) -> Column:
        return self._cast(text, lambda column: column.rlike(DATE_PATTERN), "date")

    def time(self, text: Column | str) -> Column:
        """Parse a time of day into an `HH:mm:ss` string."""
        text = _to_column(text)
        return self._checked(
            text,
            F.when(text.rlike(TIME_PATTERN), F.rpad(F.trim(text), 8, ":00")),
            "time",
        )

    def minute(self, match_time: Column | str) -> Column:
        """Parse the minute from a match time (`45` in `45+2`)."""
        return self.integer(F.substring_index(match_time, "+", 1))

    def stoppage(self, match_time: Column | str) -> Column:
        """Parse the stoppage time from a match time (`2` in `45+2`)."""
        return self.integer(extract_stoppage_time(match_time))

    def _cast(
        self, text: Column | str, is_valid: Callable[[Column], Column], type_name: str
    ) -> Column:
        text = _to_column(text)
        return self._checked(
            text, F.when(is_valid(text), text.try_cast(type_name)), type_name
        )

    def _checked(self, text: Column, parsed: Column, type_name: str) -> Column:
        if not self.strict:
            return parsed
        parse_error = F.raise_error(
            F.format_string(f"'%s' is unreadable as {type_name}", text)
        )
        return F.when(text.isNotNull() & parsed.isNull(), parse_error).otherwise(parsed)


def _has_integer_ends(text: Column) -> Column:
    """Reject the leading and trailing tabs and line breaks that Spark's cast accepts, at a third of a regex's cost."""
    trimmed = F.trim(text)
    return trimmed.between("+", ":") & F.substring(
        trimmed.cast("binary"), -1, 1
    ).between(b"0", b"9")


def _to_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


LENIENT = ValueParser(strict=False)
STRICT = ValueParser(strict=True)
