"""Text normalization and comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, rtrim, trim

# All Unicode whitespace characters, including tabs and no-break spaces. The highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def clean_text(text: Column | str) -> Column:
    """Trim leading and trailing whitespace. Null becomes the empty string."""
    return coalesce(btrim(text, lit(WHITESPACE)), lit(""))


def match_key(text: Column | str) -> Column:
    """Normalize a name for matching by applying `clean_text` and lowercasing it."""
    return lower(clean_text(text))


def fold_case(text: Column | str) -> Column:
    """Lowercase text and trim trailing spaces, to emulate a case-insensitive database collation."""
    return lower(rtrim(text))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or contains only ASCII spaces."""
    return coalesce(trim(text), lit("")) == ""
