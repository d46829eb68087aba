"""Text normalization and comparison helpers."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each accented Latin letter with a Unicode decomposition to its base letter.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if unicodedata.normalize("NFD", letter) != letter
}


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def as_raw_text(value: Column) -> Column:
    """Convert a scalar to the raw table format: a string, or null if empty."""
    return blank_to_null(value.cast("string"))


def fold_name(name: Column | str) -> Column:
    """Normalize a name: lowercase, strip accents, collapse periods and whitespace to single spaces, and trim."""
    unaccented = F.translate(
        F.lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(unaccented, r"\p{M}", ""), r"[\s\p{Z}.]+", " "
        )
    )


def with_one_letter_dropped(text: Column) -> Column:
    """Return an array of all single-character deletions of `text`."""
    return F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda position: F.overlay(text, F.lit(""), position, 1),
    )
