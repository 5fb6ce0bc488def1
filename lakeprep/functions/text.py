"""Text cleaning columns used by the feed readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CRLF = "\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_crlf(text: Column | str) -> Column:
    """Delete every CR LF pair; a lone CR or LF stays."""
    return F.replace(_col(text), F.lit(CRLF), F.lit(""))


def trim_spaces(text: Column | str) -> Column:
    """Remove U+0020 spaces at both ends, and nothing else (tabs and line breaks stay)."""
    return F.btrim(_col(text), F.lit(" "))


def empty_to_null(text: Column | str) -> Column:
    """NULL for the empty string, the text otherwise."""
    text = _col(text)
    return F.when(text != "", text)
