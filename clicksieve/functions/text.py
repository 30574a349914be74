"""Tidying of free text: names, categories and device types."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksieve.functions.columns import any_of, fill_null

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

LETTERS = r"\p{L}"
LETTERS_AND_DIGITS = r"\p{L}\p{N}"

UNKNOWN_CATEGORY = "unknown"


def strip(text: Column) -> Column:
    """Remove all Unicode white space from both ends, where ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_empty(text: Column) -> Column:
    """Null in place of the empty string."""
    return F.nullif(text, F.lit(""))


def lower_trimmed(text: Column) -> Column:
    """Lower-case text without surrounding spaces; null if nothing is left."""
    return F.lower(null_if_empty(F.trim(text)))


def contains_any(text: Column, parts: Iterable[str]) -> Column:
    """True if one of the literal ``parts`` occurs in the text."""
    return any_of(text.contains(part) for part in parts)


def capitalize_words(text: Column, word_characters: str = LETTERS_AND_DIGITS) -> Column:
    """Start each run of word characters upper-case and continue it lower-case.

    ``initcap`` breaks words at spaces only and would leave the second half of "Smith-Jones" lower-case. So every word
    gets a space in front of it, which is taken away again afterwards.
    """
    spaced = F.regexp_replace(text, f"[{word_characters}]+", " $0")
    return F.regexp_replace(F.initcap(spaced), f" (?=[{word_characters}])", "")


def clean_device_type(device: Column) -> Column:
    """Map the spellings of mobile and desktop to one name each, and capitalize any other device."""
    name = null_if_empty(strip(device))
    lowered = F.lower(device)
    return (
        F.when(lowered.contains("mobile"), "Mobile")
        .when(lowered.contains("desk"), "Desktop")
        .otherwise(capitalize_words(name, LETTERS))
    )


def normalize_category(category: Column) -> Column:
    """A lower-case category with single inner spaces; "unknown" for null. Typos stay."""
    return fill_null(
        F.regexp_replace(F.lower(strip(category)), r"(?U)\s+", " "), UNKNOWN_CATEGORY
    )


def parse_integer(text: Column) -> Column:
    """Read up to 18 ASCII digits after an optional minus; null for padded or any other text."""
    return F.when(text.rlike(r"\A-?\d{1,18}\z"), text.try_cast("long"))
