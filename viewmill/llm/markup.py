"""Lenient HTML tokenizer that handles unclosed, misnested and truncated markup in linear time."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

# Raw text elements contain code or fallback text that runs to the end tag, even if it looks like markup.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in (
        "script",
        "style",
        "title",
        "textarea",
        "noscript",
        "iframe",
        "noembed",
        "noframes",
    )
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


def iter_tags(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding raw text, lowercase name, is end tag, raw attributes) for each tag.

    Comments, declarations and the end of the input are yielded as tags with an empty name.
    """
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        slash, name, raw_attributes = match.groups("")
        name = name.lower()
        yield html[position : match.start()], name, bool(slash), raw_attributes
        position = match.end()
        if (
            name in _RAW_TEXT_END_PATTERNS
            and not slash
            and not raw_attributes.endswith("/")
        ):
            position = _RAW_TEXT_END_PATTERNS[name].search(html, position).start()
    yield html[position:], "", False, ""


def attributes(raw_attributes: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name.

    Duplicate attributes keep their first value. Only character references that end in `;` are decoded.
    """
    attrs = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    }
    return {
        name: re.sub(r"&#?\w+;", lambda match: decoded(match[0]), value)
        for name, value in attrs.items()
    }


def decoded(text: str) -> str:
    """Decode the HTML character references in the text."""
    return (
        unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
