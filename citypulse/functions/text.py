"""String expressions: ordered vocabulary matching, trimming, form encoding."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_contained(text: Column, terms: Sequence[str], default: str | None = None) -> Column:
    """The first term, in list order, that occurs in ``text`` as a substring.

    Priority is the order of ``terms``, not the position in the text.
    Returns ``default`` when none occurs or the text is null.  The result is
    one CASE expression, so it stays inside whole-stage code generation.
    """
    result = F.lit(default).cast("string")
    for term in reversed(list(terms)):
        result = F.when(text.contains(term), F.lit(term)).otherwise(result)
    return result


def trim_control(text: Column) -> Column:
    """Remove characters up to U+0020 at both ends (U+3000 and U+00A0 stay)."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def form_encode(text: Column) -> Column:
    """UTF-8 form encoding: letters, digits and . - * _ kept, space as '+'."""
    return F.url_encode(text)


def file_name(path: Column) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)
