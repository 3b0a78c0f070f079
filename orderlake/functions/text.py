"""Decoding, splitting and trimming of export text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHARSET = "GBK"
REPLACEMENT = "\ufffd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_trailing_cr(line: Column | str) -> Column:
    """Drop one trailing carriage return byte (CRLF exports) from raw bytes."""
    line = _col(line)
    return F.when(
        F.substring(line, -1, 1) == F.lit(bytearray(b"\r")),
        F.substring(line, F.lit(1), F.length(line) - 1),
    ).otherwise(line)


def decode_gbk(line: Column | str) -> Column:
    """GBK bytes to text; a malformed byte sequence becomes U+FFFD.

    Needs the session flags set by :func:`orderlake.session.configure`.
    """
    return F.decode(without_trailing_cr(line), CHARSET)


def split_fields(text: Column | str) -> Column:
    """Split on every comma: no quoting, no trimming, empty fields kept as ''."""
    return F.split(_col(text), ",", -1)


def replacement_count(text: Column | str) -> Column:
    """Number of U+FFFD characters in the text.

    GBK has no code for U+FFFD, so in decoded GBK each one marks a byte
    sequence the decoder could not read.
    """
    text = _col(text)
    return (F.length(text) - F.length(F.regexp_replace(text, REPLACEMENT, ""))).cast("int")


def trim_spaces(text: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only."""
    return F.trim(_col(text))


def strip_white(text: Column | str) -> Column:
    """Remove leading and trailing ASCII white space and ideographic spaces (U+3000)."""
    return F.regexp_replace(_col(text), r"^[\s\u3000]+|[\s\u3000]+$", "")


# A field that opens with a double quote runs to the next quote that is followed
# by a comma or the end of the line ("" inside is an escaped quote); an unclosed
# quote runs to the end of the line. Possessive repeats keep the match from
# recursing, so a field may be as long as it likes.
_QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+(?:"(?=,|$)|$)'


def csv_field_count(text: Column | str) -> Column:
    """Number of fields when double quotes group a field that may hold commas."""
    unquoted = F.regexp_replace(_col(text), _QUOTED_FIELD, "$1q")
    return (F.size(F.split(unquoted, ",", -1))).cast("int")


# More fields than this in one line stop Spark's CSV parser.
_MOST_FIELDS = 20_480
# Damaged quotes can make the pattern see more fields than the parser does.
_SPARE_FIELDS = 64
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+(?:"(?=,|$)|$)|[^,]*+)(?:,|$)'


def first_csv_fields(text: Column | str, n: int) -> Column:
    """A line cut somewhere after its first ``n`` fields if it could have too many to parse."""
    text = _col(text)
    cut = F.regexp_extract(text, f"^(?:{_FIELD}){{1,{n + _SPARE_FIELDS}}}", 0)
    return F.when(F.length(text) >= _MOST_FIELDS, cut).otherwise(text)
