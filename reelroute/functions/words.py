"""Column expressions for extracting words and their initial letters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import char, lit, position, regexp_extract_all

# The initials counted by default, and the only word delimiters: space, tab, LF, CR and form feed.
DEFAULT_INITIALS = "mnopq"
_SEPARATORS = r" \t\n\r\f"


def words_with_initials(text: Column, initials: str = DEFAULT_INITIALS) -> Column:
    """Extract the words that start with one of the ASCII ``initials`` (case-insensitive), verbatim and in order."""
    if not (initials.isascii() and initials.isalpha()):
        raise ValueError(f"Initials must be ASCII letters, not {initials!r}")
    # Filtering in the regex avoids allocating a string for every non-matching word.
    pattern = (
        f"(?<![^{_SEPARATORS}])[{initials.lower()}{initials.upper()}][^{_SEPARATORS}]*+"
    )
    return regexp_extract_all(text, lit(pattern), 0)


def initial(word: Column) -> Column:
    """Return the word's first letter in lowercase. It is ASCII, so setting one bit avoids Unicode case mapping."""
    return char(F.ascii(word).bitwiseOR(0x20))


def initial_bucket(word: Column, initials: str = DEFAULT_INITIALS) -> Column:
    """Return the zero-based index of the word's first letter in ``initials``."""
    return position(initial(word), lit(initials.lower())) - 1
