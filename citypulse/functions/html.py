"""HTML expressions that run as built-in Spark functions, without a DOM.

Listing pages come from one template, so elements are located with regular
expressions over the markup.  Two things need more than a single regex:

* comments may hold markup that looks like entries; ``mask_comments`` blanks
  them out while keeping every character position, so spans found on the
  masked text cut the exact original text;
* list entries and containers nest elements of their own tag (``li`` inside
  ``li``, ``ul`` inside ``ul``); ``element_spans`` splits the text before
  each tag of one name and folds over the pieces with ``aggregate`` to track
  nesting depth, returning the character span of every matching element.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from citypulse.functions.text import trim_control

SPAN_TYPE = "array<struct<start:int,inner:int,inner_end:int,end:int>>"

_COMMENT_SPLIT = r"(?=<!--)|(?<=-->)"


def mask_comments(html: Column) -> Column:
    """Replace every HTML comment by as many spaces as it has characters."""
    pieces = F.split(html, _COMMENT_SPLIT, -1)
    masked = F.array_join(
        F.transform(
            pieces,
            lambda p: F.when(p.startswith("<!--"), F.repeat(F.lit(" "), F.length(p))).otherwise(p),
        ),
        "",
    )
    return F.when(F.instr(html, "<!--") > 0, masked).otherwise(html)


def strip_comments(html: Column) -> Column:
    """Remove HTML comments (an unclosed one runs to the end)."""
    return F.when(
        F.instr(html, "<!--") > 0, F.regexp_replace(html, r"<!--[\s\S]*?(?:-->|$)", "")
    ).otherwise(html)


def strip_tags(html: Column) -> Column:
    """Text content of a piece of markup: every tag removed."""
    return F.regexp_replace(html, r"<[^>]*>", "")


def decode_entities(text: Column) -> Column:
    """Decode named and numeric character references, ``&apos;`` included.

    Runs the JVM's HTML unescaper only on values that contain '&'; null stays
    null (the reflective call alone would turn null into the text 'null').
    """
    decoded = F.reflect(
        F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"),
        F.replace(text, F.lit("&apos;"), F.lit("&#39;")),
    )
    return F.when(F.instr(text, "&") > 0, decoded).otherwise(text)


def _quoted(value_regex: str) -> str:
    return r"""\s*=\s*(["'])""" + value_regex + r"\1"


def _class_token(token: str) -> str:
    return r"""(?:[^"']*\s)?""" + token + r"""(?:\s[^"']*)?"""


def has_class_token(tag_text: Column, token: str) -> Column:
    """True when a start tag's class attribute holds ``token``, in this case, as one of its words."""
    return tag_text.rlike(r"(?is)^<[^>]*?\sclass" + _quoted(f"(?-i:{_class_token(token)})"))


def has_class_exactly(tag_text: Column, value: str) -> Column:
    """True when a start tag's class attribute is exactly ``value``."""
    return tag_text.rlike(r"(?is)^<[^>]*?\sclass" + _quoted(f"(?-i:{value})"))


def attr_value(tag_text: Column, name: str) -> Column:
    """Value of attribute ``name`` in a start tag (quoted values), null if absent."""
    pattern = r"(?is)^<[^>]*?\s" + name + r"""\s*=\s*(["'])(.*?)\1"""
    return F.when(tag_text.rlike(pattern), F.regexp_extract(tag_text, pattern, 2))


def start_tag_where(html: Column, attr: str, value: str) -> Column:
    """First start tag whose attribute ``attr`` equals ``value``; null if none."""
    pattern = r"(?is)<[a-z][a-z0-9]*\b[^>]*?\s" + attr + _quoted(value) + r"[^>]*>"
    return F.nullif(F.regexp_extract(html, pattern, 0), F.lit(""))


ITEMPROP_TAG = r"""(?is)<[a-z][a-z0-9]*\b[^>]*?\sitemprop\s*=\s*(["'])[^"']*\1[^>]*>"""


def itemprop_tags(html: Column) -> Column:
    """Every start tag carrying an ``itemprop`` attribute, in document order (one scan)."""
    return F.regexp_extract_all(html, F.lit(ITEMPROP_TAG), F.lit(0))


def pick_itemprop(tags: Column, prop: str) -> Column:
    """First tag of ``itemprop_tags`` whose itemprop is exactly ``prop``; null if none."""
    pattern = r"(?is)^<[^>]*?\sitemprop" + _quoted(prop)
    return F.get(F.filter(tags, lambda t: t.rlike(pattern)), 0)


def inner_where(html: Column, attr: str, value: str, token: bool = False) -> Column:
    """Inner markup of the first element whose ``attr`` matches; null if none.

    With ``token`` the attribute only has to contain ``value`` as a word (for
    class lists).  The element ends at the first end tag of its own name.
    One scan finds the element; the inner part is then cut from the match.
    """
    value_regex = _class_token(value) if token else value
    pattern = (
        r"(?is)<([a-z][a-z0-9]*)\b[^>]*?\s" + attr + r"""\s*=\s*(["'])""" + value_regex
        + r"\2[^>]*>(.*?)</\1\s*>"
    )
    element = F.nullif(F.regexp_extract(html, pattern, 0), F.lit(""))
    return F.regexp_extract(element, pattern, 3)


def child_texts(html: Column, tag: str) -> Column:
    """Inner markup of every ``tag`` element in ``html``, in document order."""
    return F.regexp_extract_all(html, F.lit(r"(?is)<" + tag + r"\b[^>]*>(.*?)</" + tag + r"\s*>"), F.lit(1))


def inner_text(markup: Column) -> Column:
    """Entity-decoded text of a piece of markup, trimmed of characters up to U+0020."""
    return trim_control(decode_entities(strip_tags(markup)))


def element_spans(masked: Column, tag: str, accept: Callable[[Column], Column]) -> Column:
    """Character spans of all ``tag`` elements whose start tag passes ``accept``, in document order.

    ``masked`` is markup with comments blanked (see ``mask_comments``).  The
    result is an array of structs with 0-based offsets: ``start`` (the '<' of
    the start tag), ``inner`` (just after it), ``inner_end`` (the '<' of the
    matching end tag) and ``end`` (just after the end tag).  Elements of the
    same tag inside an element are paired with their own end tags, and are
    returned too if they pass.  An element that is never closed runs to the
    end of the text.

    The text is split before every start or end tag of ``tag``; each piece is
    classified once (its length, its kind and the length of its leading tag)
    and a fold over those integers keeps the elements still open and the offsets.
    """
    pieces = F.split(masked, r"(?i)(?=</?" + tag + r"[\s/>])", -1)
    first_is_tag = r"(?i)^</?" + tag + r"[\s/>]"

    def classify(piece: Column, i: Column) -> Column:
        close_at = F.instr(piece, ">")
        head = F.when(close_at > 0, F.substring(piece, 1, close_at)).otherwise(piece)
        is_tag = (i > 0) | piece.rlike(first_is_tag)
        is_close = is_tag & piece.startswith("</")
        kind = (
            F.when(~is_tag, F.lit(0))
            .when(is_close, F.lit(3))
            .when(accept(head), F.lit(1))
            .otherwise(F.lit(2))
        )
        return F.struct(F.length(piece).alias("n"), kind.alias("kind"), F.length(head).alias("head"))

    init = F.struct(
        F.lit(0).alias("pos"),
        F.array().cast("array<struct<start:int,inner:int,accepted:boolean>>").alias("open"),
        F.array().cast(SPAN_TYPE).alias("spans"),
    )

    def span(element: Column, inner_end: Column, end: Column) -> Column:
        return F.struct(
            element["start"].alias("start"),
            element["inner"].alias("inner"),
            inner_end.alias("inner_end"),
            end.alias("end"),
        )

    def step(acc: Column, p: Column) -> Column:
        pos, kind, depth = acc["pos"], p["kind"], F.size(acc["open"])
        opens = (kind == 1) | ((kind == 2) & (depth > 0))
        closes = (kind == 3) & (depth > 0)
        last = F.get(acc["open"], depth - 1)
        element = F.struct(pos.alias("start"), (pos + p["head"]).alias("inner"), (kind == 1).alias("accepted"))
        return F.struct(
            (pos + p["n"]).alias("pos"),
            F.when(opens, F.array_append(acc["open"], element))
            .when(closes, F.slice(acc["open"], 1, depth - 1)).otherwise(acc["open"]).alias("open"),
            F.when(closes & last["accepted"], F.array_append(acc["spans"], span(last, pos, pos + p["head"])))
            .otherwise(acc["spans"]).alias("spans"),
        )

    def finish(acc: Column) -> Column:
        unclosed = F.transform(F.filter(acc["open"], lambda e: e["accepted"]), lambda e: span(e, acc["pos"], acc["pos"]))
        return F.array_sort(F.concat(acc["spans"], unclosed))

    return F.aggregate(F.transform(pieces, classify), init, step, finish)


def cut(html: Column, start: Column, end: Column) -> Column:
    """Text between two 0-based character offsets."""
    return F.substring(html, start + 1, end - start)


def last_segment_id(href: Column) -> Column:
    """Event id from a link: the digits of its last path segment, slash optional.

    Null when the link is missing or the segment is not all digits.
    """
    path = F.regexp_replace(href, r"[?#].*$", "")
    segment = F.regexp_extract(path, r"([^/]*)/?$", 1)
    return F.when(segment.rlike(r"^[0-9]+$"), segment.try_cast("bigint"))
