"""Column expressions for raw text: fields, tokens, trimming and validation.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word token: a maximal run of ASCII letters, digits and '_'; every other
# character separates words.
WORD_PATTERN = r"[A-Za-z0-9_]+"

# Characters removed by a classic trim: every code point up to U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# An optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Optional sign, at least one digit, at most one point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The not-a-number spelling accepted for a temperature.
NAN_TEXT = "NaN"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(value: Column | str, sep: str = ",") -> Column:
    """Split on ``sep`` and drop trailing empty fields.

    ``a,,b,,`` gives ``[a, "", b]``, a line of only separators gives an empty
    array and an empty line gives one empty field.  ``\\z`` anchors at the
    very end, so a trailing carriage return keeps its field.
    """
    v = as_col(value)
    sep_re = "\\" + sep if sep in r".^$|?*+()[]{}\\" else sep
    stripped = F.regexp_replace(v, f"(?:{sep_re})+\\z", "")
    return F.when((stripped == "") & (v != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, sep_re, -1)
    )


def tokens(value: Column | str, word: str = WORD_PATTERN) -> Column:
    """Lower-case by Unicode rules and take the runs of ``word`` characters.

    The same tokens as splitting on runs of other characters and dropping
    empty pieces, without building the empty pieces.
    """
    return F.regexp_extract_all(F.lower(as_col(value)), F.lit(word), F.lit(0))


def trimmed(c: Column | str) -> Column:
    """Remove leading and trailing code points up to U+0020."""
    return F.trim(as_col(c), F.lit(TRIM_CHARS))


def is_integer(text: Column, cast_to: str = "bigint") -> Column:
    """True when ``text`` is an optional sign and digits that fit ``cast_to``."""
    return text.rlike(INTEGER_PATTERN) & text.try_cast(cast_to).isNotNull()


def is_decimal(text: Column, allow_nan: bool = False) -> Column:
    ok = text.rlike(DECIMAL_PATTERN)
    return (ok | (text == NAN_TEXT)) if allow_nan else ok
