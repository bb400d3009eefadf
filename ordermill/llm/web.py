"""Column expressions for parsing URLs and HTML."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
)

from ordermill.llm.columns import null_to_empty

_FOLLOWED_LINK = r"""(?i)<a(?=\s)(?![^<>]*\bnofollow\b)[^<>]*?\shref\s*+=[\s"']*+(?:https?:)?//([^/?#\s"'<>]+)"""
# The next two patterns match the text after an opening "<".
_NON_VISIBLE_CONTENT = r"!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"
_INLINE_TAG = r"/?(?:a|b|i|u|em|strong|span|small|code|sub|sup)(?:\s[^<>]*)?>"
_CONSECUTIVE_TAGS = r"<[/!a-zA-Z][^<>]*+>(?:\s*+<[/!a-zA-Z][^<>]*+>)*+"
# Common HTML entities. "&amp;" must come last to avoid double decoding.
_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return _ascii_lower(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment; empty without ``://``."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def extract_linked_hosts(html: Column) -> Column:
    """Extract distinct hosts from absolute links, skipping ``nofollow`` links as they imply no endorsement."""
    hosts = regexp_extract_all(null_to_empty(html), lit(_FOLLOWED_LINK), 1)
    return array_distinct(transform(hosts, _ascii_lower))


def extract_visible_text(html: Column) -> Column:
    """Extract page text with one line per block. Keep menus and footers; strip scripts, styles and comments."""
    blocks = regexp_replace(html, f"<(?is:{_NON_VISIBLE_CONTENT}|{_INLINE_TAG})", "")
    lines = regexp_replace(blocks, _CONSECUTIVE_TAGS, "\n")
    return reduce(
        lambda text, entity: replace(text, *map(lit, entity)), _ENTITIES.items(), lines
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
