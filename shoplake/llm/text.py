"""Text conventions shared by the corpus operators.

White space is the ASCII set space, tab, line feed, vertical tab, form feed
and carriage return; a word is a run of anything else. Lower-casing touches
the letters A-Z only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def whole(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased."""
    return F.translate(text, UPPER, UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8, for use inside Python tasks."""
    return (text or "").encode().lower().split()
