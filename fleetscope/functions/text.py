"""Column expressions for cleaning and normalising text.

Every helper takes and returns a ``Column`` so it runs inside Spark's
generated code on the executors; nothing here is evaluated row by row in
Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex flag (?U) makes \s match every Unicode white-space character,
# including the no-break space, like Python's str patterns do.
WHITESPACE_RUN = r"(?U)\s+"
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"

# Printable ASCII words with one space between them.
TIDY_TEXT = r"^[!-~]++(?: [!-~]++)*+\z"

# Text left behind when a missing value was turned into a string upstream.
MISSING_TEXT_TOKENS = ("nan", "NaN", "None")

# A year from 1900 to 2099, and one standing as a whole word.
YEAR = "19[0-9]{2}|20[0-9]{2}"
YEAR_PATTERN = rf"(?U)\b({YEAR})\b"

# A parenthesised group together with the white space around it.
PAREN_GROUP = r"(?U)\s*\([^)]*\)\s*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def collapse_ws(c: Column | str) -> Column:
    """Turn every run of Unicode white space into one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def blank_to_null(c: Column | str) -> Column:
    """Null for empty strings, otherwise the value."""
    c = _col(c)
    return F.when(c != "", c)


def is_tidy(c: Column | str) -> Column:
    """True for plain ASCII text whose only white space is single spaces between words.

    Most text is of this kind, and to see that takes far less time than to replace Unicode white space.
    """
    return _col(c).rlike(TIDY_TEXT)


def strip_column(name: str) -> Column:
    """``strip_ws`` of a stored column, which leaves tidy text as it is."""
    return F.when(is_tidy(name), F.col(name)).otherwise(strip_ws(name))


def clean_text(c: Column | str, missing_tokens: tuple[str, ...] = MISSING_TEXT_TOKENS) -> Column:
    """Collapse white space, trim, and turn empty or missing-marker text into null.

    Case is kept, so only the exact spellings in ``missing_tokens`` are blanked.
    Text that is tidy already is kept without a search for Unicode white space. For
    other text the tidied text stands once in the expression: filters on it are pushed
    down to the scan, and there each further mention would be worked out again.
    """
    c = _col(c).cast("string")
    missing = ("", *missing_tokens)
    tidied = F.get(F.filter(F.array(collapse_ws(c)), lambda x: ~x.isin(*missing)), F.lit(0))
    return F.when(is_tidy(c), F.when(~c.isin(*missing), c)).otherwise(tidied)


def is_blank(c: Column | str) -> Column:
    """True when the value is null or only white space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def nfkc(c: Column | str) -> Column:
    """Unicode NFKC normalisation, evaluated in the JVM with the bundled ICU library."""
    c = _col(c)
    composed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), F.coalesce(c, F.lit("")), F.lit(True)
    )
    return F.when(c.isNotNull(), composed)


def fold_key(c: Column | str) -> Column:
    """Text without letter case and accents, the marks that canonical decomposition splits off."""
    c = _col(c)
    apart = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), F.coalesce(c, F.lit("")), F.lit(False))
    return F.when(c.isNotNull(), F.lower(F.regexp_replace(apart, r"\p{M}+", "")))


def normalize_key(c: Column | str) -> Column:
    """Normalise a join key such as a country name.

    NFKC, no-break space to space, en and em dash to hyphen, white-space runs
    collapsed to one space, ends trimmed. Case and accents are kept.
    """
    x = F.translate(nfkc(c), "\u00a0\u2013\u2014", " --")
    return collapse_ws(x)


def normalize_model_name(c: Column | str) -> Column:
    """Model name used as a cache and search key.

    Each parenthesised group and the white space around it becomes one space,
    white-space runs are collapsed and the ends trimmed. Null becomes empty.
    """
    x = F.regexp_replace(strip_ws(F.coalesce(_col(c), F.lit(""))), PAREN_GROUP, " ")
    return collapse_ws(x)


def extract_year(c: Column | str) -> Column:
    """First whole-word year from 1900 to 2099 in a date or free text, else null."""
    y = F.regexp_extract(F.coalesce(_col(c), F.lit("")), YEAR_PATTERN, 1)
    return F.when(y != "", y.try_cast("int"))
