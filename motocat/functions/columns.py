"""Scalar column expressions built from Spark built-ins.

They stay inside the JVM (no Python per row) and follow Python's string rules
where the catalog rules depend on them: white space and digits are Unicode,
as ``str.strip`` and ``\\d`` in Python's ``re`` are.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end, like Python's str.strip(): Unicode white
# space plus the four ASCII separators Python also strips.
_STRIP_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
# Quote characters at either end, like str.strip("'\"").
_STRIP_QUOTES = r"""^['"]+|['"]+$"""
# Everything that is not a Unicode decimal digit.
_NON_DIGITS = r"(?U)\D"
# Host: the text between '://' and the next '/', '?' or '#'.
_HOST = r"://([^/?#]*)"
# Path of a URL: drop the scheme and authority, stop at '?' or '#'.
_PATH = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"
# Suffix of a file name: its last '.' and what follows, when the name has a
# '.' after its leading dots.
_SUFFIX = r"^\.*[^.].*(\.[^.]*)$"
# File extensions kept as they are when naming downloads; anything else is .jpg.
DOWNLOAD_EXTS = [".jpg", ".jpeg", ".png", ".webp"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), _STRIP_WS, "")


def strip_quotes(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), _STRIP_QUOTES, "")


# Every decimal digit of Unicode and the ASCII digit of the same value.
_FOREIGN_DIGITS = [chr(i) for i in range(128, sys.maxunicode + 1) if chr(i).isdecimal()]
_UNICODE_DIGITS = ("".join(_FOREIGN_DIGITS), "".join(str(int(d)) for d in _FOREIGN_DIGITS))


def digits_price(c: Column | str) -> Column:
    """All decimal digits of a string, in order, read as one number (double).

    Null when the string has no digit.  Decimal marks and signs are lost on
    purpose; callers flag such text separately.
    """
    digits = F.regexp_replace(_col(c), _NON_DIGITS, "")
    return F.when(digits != "", F.translate(digits, *_UNICODE_DIGITS).try_cast("double"))


def parse_one_json(c: Column | str) -> Column:
    """The text as a variant when it is exactly one JSON value, else null.

    The parser stops after the first value.  The text is therefore parsed as the
    first element of an array whose second one is a hash of the text: if anything
    but one value stands there, the hash is not in second place.
    """
    text = _col(c)
    mark = F.xxhash64(text).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")))
    # The condition chooses the path, so that both uses of the pair share one parse.
    alone = F.when(F.try_variant_get(pair, "$[1]", "string") == mark, F.lit("$[0]"))
    return F.variant_get(pair, alone, "variant")


def host_of(c: Column | str) -> Column:
    """Lower-cased host of a URL; null when it has no '://'."""
    url = _col(c)
    return F.when(url.contains("://"), F.lower(F.regexp_extract(url, _HOST, 1)))


def url_path(c: Column | str) -> Column:
    return F.regexp_extract(_col(c), _PATH, 1)


def url_leaf(c: Column | str) -> Column:
    """Last path segment of a URL, cut at the first ';'."""
    return F.substring_index(F.substring_index(url_path(c), "/", -1), ";", 1)


def file_ext(c: Column | str) -> Column:
    """Download file extension of a URL: its lower-cased suffix when it is one
    of DOWNLOAD_EXTS, else '.jpg'."""
    suffix = F.lower(F.regexp_extract(url_leaf(c), _SUFFIX, 1))
    return F.when(suffix.isin(*DOWNLOAD_EXTS), suffix).otherwise(F.lit(".jpg"))


def first_match(arr: Column, pred) -> Column:
    """First element of an array that satisfies ``pred``, or null."""
    return F.get(F.filter(arr, pred), 0)


def slug_of(c: Column | str) -> Column:
    """Text after the last '/', query string included (empty after a trailing '/')."""
    return F.substring_index(_col(c), "/", -1)
