"""Splits an HTML page into leaf blocks (runs of text between block-level tags) and extracts features for each."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from viewmill.llm.markup import attributes, decoded, iter_tags

_SECTIONING_TAGS = frozenset(
    "article main nav aside header footer form dialog menu address".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (_SECTIONING_TAGS | _HEADING_TAGS).union(
    "html body section div center p hr ul ol li dl dt dd table caption thead tbody tfoot tr td th".split(),
    "blockquote pre figure figcaption details summary fieldset legend hgroup".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "template svg canvas object video audio select datalist button".split()
)
_CONTAINER_TAGS = _SECTIONING_TAGS | {"body", "section", "div", "center", "td"}

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Keywords that identify page regions in the `class`, `id`, `role` and `itemprop` attributes.
REGION_KEYWORDS = {
    "content": "article articlebody content entry main post story text prose",
    "menu": "menu menubar nav navbar navigation breadcrumb breadcrumbs pagination pager tabs toolbar",
    "header": "header masthead topbar logo branding",
    "footer": "footer contentinfo copyright colophon legal",
    "sidebar": "sidebar side aside widget complementary related recommended popular trending rail share social tags",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay disclaimer paywall",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle banner sponsor sponsored promo promotion",
    "form": "form newsletter subscribe signup login search",
    "comment": "comment comments reply replies respond disqus",
    "talk": "discussion responses feedback",
}

# A name containing one of these words (e.g. "has-comments") describes an element's state or topic, not its region.
MODIFIER_WORDS = frozenset(
    "has have no non with without free open closed enabled disabled category tag topic".split()
)

_REGION_BY_KEYWORD = {
    keyword: region
    for region, keywords in REGION_KEYWORDS.items()
    for keyword in keywords.split()
}
_REGION_BY_TAG = {
    "article": "content",
    "main": "content",
    "nav": "menu",
    "aside": "sidebar",
    "dialog": "notice",
}
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Ambiguous features: they can occur on the main article or one of its sections, but indicate comments after it.
_COMMENT_HINT_FEATURES = frozenset({"claim:comment", "claim:talk", "part:talk"})
_AD_HINT_PATTERN = re.compile(
    "|".join(REGION_KEYWORDS["advert"].split()), re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A leaf text block and its features. `continues` is true if the previous block is in the same container."""

    text: str
    features: tuple[frozenset[str], tuple[str, ...]]
    continues: bool


@dataclass(eq=False, slots=True)
class _Element:
    """An open element and its inherited state, stored to avoid traversing its ancestors.

    `container`, `article` and `inset` hold the id of the nearest element of each kind. An inset is an inline ad.
    """

    tag: str = "body"
    block_tag: str = "body"
    ancestry: frozenset[str] = frozenset()
    zone: str = "none"
    container: int = 0
    article: int = 0
    inset: int = 0
    in_link: bool = False
    hidden: bool = False


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return the page's visible blocks in document order, with character references decoded and whitespace collapsed."""
    leaves = _parse_leaves(html or "")
    content_lengths: Counter[int] = Counter()
    # Id of the article element (0 if none) where text marked up as content first reaches paragraph length.
    main_article_id = None
    for text, link_density, element in leaves:
        if main_article_id not in (
            None,
            element.article,
        ) and not _COMMENT_HINT_FEATURES.isdisjoint(element.ancestry):
            element.ancestry, element.zone = (
                element.ancestry | {"part:comment"},
                "none>comment",
            )
        if (
            element.zone.endswith(("none", "content", "contested"))
            and "part:comment" not in element.ancestry
        ):
            content_lengths[element.container] += len(text) * (1 - link_density)
            if (
                main_article_id is None
                and content_lengths[element.container] >= 100
                and element.zone != "none"
            ):
                main_article_id = element.article
    largest_container = max(content_lengths, key=content_lengths.get, default=None)
    title_containers = {
        element.container
        for _, link_density, element in leaves
        if element.block_tag == "h1" and link_density < 1
    }
    # Use the page's most explicit content marker to decide whether a block is inside or outside the content region.
    content_markers = ("in:article", "in:main", "part:content")
    best_marker = next(
        (
            marker
            for marker in content_markers
            if any(marker in element.ancestry for _, _, element in leaves)
        ),
        None,
    )

    blocks, prev_container = [], None
    for text, link_density, element in leaves:
        marker_feature = f"{best_marker}:{best_marker in element.ancestry}"
        nearest_region = element.zone.rpartition(">")[2]
        main_article_feature = (
            f"opening:{main_article_id and main_article_id == element.article}"
        )
        features = (
            f"tag:{element.block_tag}",
            f"zone:{element.zone}",
            f"nearest:{nearest_region}",
            main_article_feature,
            f"{main_article_feature}:nearest:{nearest_region}",
            f"zone:{element.zone}:title:{element.block_tag == 'h1'}",
            f"{marker_feature}:heaviest:{element.container == largest_container}",
            f"{marker_feature}:titled:{element.container in title_containers}",
            f"length:{min(len(text).bit_length(), 10)}",
            f"links:{(link_density > 0) + (link_density > 0.4) + (link_density > 0.8)}",
            f"sentence:{text[-1] in '.!?。'}",
            f"copyright:{'©' in text}",
        )
        blocks.append(
            Block(
                text, (element.ancestry, features), element.container == prev_container
            )
        )
        prev_container = element.container
    return blocks


def _parse_leaves(html: str) -> list[tuple[str, float, _Element]]:
    """Parse HTML into one (text, link density, starting element) tuple per leaf block."""
    leaves, fragments = [], []
    stack, open_tags = [_Element(tag="")], Counter()

    def flush_block() -> None:
        """Emit the buffered text as a single block, splitting each inline ad into a block of its own."""
        for _, group in groupby(sorted(fragments, key=_get_inset_id), _get_inset_id):
            group = list(group)
            if text := " ".join(
                "".join(decoded(fragment) for fragment, _ in group).split()
            ):
                non_blank = [
                    (len(fragment.strip()), element)
                    for fragment, element in group
                    if not fragment.isspace()
                ]
                link_density = sum(
                    length for length, element in non_blank if element.in_link
                ) / sum(length for length, _ in non_blank)
                leaves.append((text, link_density, non_blank[0][1]))
        fragments.clear()

    def close_element(name: str) -> None:
        while True:
            tag = stack.pop().tag
            open_tags[tag] -= 1
            if tag == name:
                return

    for element_id, (text, name, is_end, raw_attributes) in enumerate(
        iter_tags(html), 1
    ):
        if text and not stack[-1].hidden:
            fragments.append((text, stack[-1]))
        is_block = name in _BLOCK_TAGS
        if is_block and fragments:
            flush_block()
        if name == "br":
            fragments.append((" ", stack[-1]))
        elif is_end:
            if open_tags[name]:
                close_element(name)
        elif name:
            if (
                is_block
                and open_tags["p"]
                and not any(open_tags[tag] for tag in _NON_TEXT_TAGS)
            ):
                close_element("p")
            while stack[-1].block_tag in _IMPLIED_END_TAGS.get(name, ()):
                close_element(stack[-1].block_tag)
            if name not in _VOID_TAGS and not (
                raw_attributes.endswith("/") and name != "a"
            ):
                stack.append(
                    _create_element(stack[-1], name, raw_attributes, element_id)
                )
                open_tags[name] += 1
    flush_block()
    return leaves


def _get_inset_id(piece: tuple[str, _Element]) -> int:
    return piece[1].inset


def _create_element(
    parent: _Element, tag: str, raw_attributes: str, element_id: int
) -> _Element:
    is_block = tag in _BLOCK_TAGS
    needs_features = is_block or _AD_HINT_PATTERN.search(f"{tag} {raw_attributes}")
    attrs = (
        attributes(raw_attributes)
        if raw_attributes
        and (needs_features or "hidden" in raw_attributes or "none" in raw_attributes)
        else {}
    )
    hidden_by_attrs = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_hidden = parent.hidden or tag in _NON_TEXT_TAGS or hidden_by_attrs
    inherited = (
        parent.block_tag,
        parent.ancestry,
        parent.zone,
        parent.container,
        parent.article,
        parent.inset,
    )
    element = _Element(tag, *inherited, parent.in_link or tag == "a", is_hidden)
    if not needs_features or tag in ("html", "body"):
        return element
    regions = _infer_regions(tag, attrs) if attrs or "-" in tag else []
    if not is_block:
        if "advert" not in regions:
            return element
        regions, element.inset = ["advert"], element_id
    else:
        element.block_tag = tag

    # Prefer the first non-content region, e.g. "comment-text" resolves to "comment".
    region = min(regions, key="content".__eq__, default=None)
    tag_region = _REGION_BY_TAG.get(tag, tag) if tag in _SECTIONING_TAGS else None
    if tag_region == "content" and region not in (None, "content"):
        # The tag and attributes imply different regions, e.g. on a sponsored article or a comment. Let the model decide.
        region, region_features = "contested", [f"claim:{region}"]
    else:
        region_features = [f"part:{name}" for name in (*regions, tag_region) if name]
        region = (tag_region or region) if region in (None, "content") else region
    element.ancestry = parent.ancestry.union(
        region_features, [f"in:{tag}" if is_block else "in:inset"]
    )
    # A zone is the nearest region and its enclosing region, formatted as "outer>inner".
    parent_region = parent.zone.rpartition(">")[2]
    if (
        region
        and region != parent_region
        and (parent_region, region) != ("contested", "content")
    ):
        element.zone = (
            f"{'content' if parent_region == 'contested' else parent_region}>{region}"
        )
    if tag in _CONTAINER_TAGS or region:
        element.container = element_id
    if tag_region == "content":
        element.article = element_id
    return element


def _infer_regions(tag: str, attrs: dict[str, str]) -> list[str]:
    """Infer page regions from an element's attributes and, for custom elements such as `amp-ad`, its tag name."""
    names = " ".join(
        attrs.get(attribute, "") for attribute in ("class", "id", "role", "itemprop")
    ).split()
    tokenized_names = (
        [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)]
        for name in (*names, tag if "-" in tag else "")
    )
    candidate_tokens = (
        token
        for tokens in tokenized_names
        if MODIFIER_WORDS.isdisjoint(tokens)
        for token in tokens
    )
    return [
        _REGION_BY_KEYWORD[token]
        for token in candidate_tokens
        if token in _REGION_BY_KEYWORD
    ]
