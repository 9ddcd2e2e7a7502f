"""Strict parsing of text input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIM_CHARS = "".join(chr(code) for code in range(0x21))
_NUMBER_PATTERN = r"[\x00-\x20]*+[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|NaN|Infinity)[\x00-\x20]*+"


def trim_text(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters (code points up to U+0020)."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def all_numeric(*texts: Column) -> Column:
    """Check in one regex match that each string is a signed decimal, ``NaN`` or ``Infinity``, ignoring padding.

    A cast alone is too lenient: it also accepts ``inf``, ``nan``, ``1d`` and hexadecimal forms.
    """
    concatenated = F.concat_ws(";", *[F.coalesce(text, F.lit("")) for text in texts])
    return concatenated.rlike(r"\A" + ";".join([_NUMBER_PATTERN] * len(texts)) + r"\z")


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it fails :func:`all_numeric`."""
    return F.when(all_numeric(text), text.try_cast("double"))


def join_sorted(names: Column | str) -> Column:
    """Sort an array of names by code point and join them into a comma-separated string."""
    return F.array_join(F.sort_array(names), ",")
