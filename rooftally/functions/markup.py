"""Field extraction from HTML pages, tolerant of malformed markup.

Spark's XPath functions need well-formed XML, so this is the only step that runs row by row in
Python. It builds no DOM: all fields are extracted in a single pass over the tags.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from html import unescape
from html.entities import html5
from typing import NamedTuple

TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+"""
# Matches any non-text token, including one truncated by the end of the page.
MARKUP_PATTERN = re.compile(
    r"(<(?:!--.*?(?:-->|\Z)"
    r"|script(?=[\s/>]).*?(?:</script\b[^>]*+>|\Z)"
    r"|style(?=[\s/>]).*?(?:</style\b[^>]*+>|\Z)"
    rf"|/?[a-z]{TAG_BODY_PATTERN}>?|[!?/][^>]*+>?))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
TAG_PATTERN = re.compile(
    rf"<(/?)(?!(?:script|style)[\s/>])([a-z][^\s/>]*+)({TAG_BODY_PATTERN})>",
    re.A | re.I,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+|/\Z)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# In a URL, `&copy=1` is a query parameter, not an HTML entity.
ATTRIBUTE_ENTITY_PATTERN = re.compile(r"&(#\w+;?|\w+;|\w++(?!=))", re.ASCII)

# From the HTML standard: void elements, and elements that implicitly close an open `<p>`.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote dd details div dl dt fieldset figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split()
)
# Scripts, comments and inline images can be arbitrarily long, so cap the tag cache's total size.
MAX_CACHED_CHARACTERS = 500_000


class SelectorStep(NamedTuple):
    """Matches an element by tag name, exact attribute value, or both.

    If `value` is None, any non-empty attribute value matches. With `only_first`, only the first
    match on each page is used.
    """

    tag: str | None = None
    attribute: str | None = None
    value: str | None = None
    only_first: bool = False

    def matches(self, tag: str, attributes: dict[str, str]) -> bool:
        if self.tag is not None and self.tag.lower() != tag:
            return False
        if self.attribute is None:
            return True
        actual_value = attributes.get(self.attribute.lower())
        return bool(actual_value) if self.value is None else actual_value == self.value


class PageField(NamedTuple):
    """Selects the text or an attribute of each element matching the descendant selector `path`."""

    name: str
    path: Sequence[SelectorStep]
    attribute: str | None = None


class PageParser:
    """Extracts the values of `fields` from HTML pages. Instances are reusable across pages.

    Each selector step is assigned one bit. Every open element holds a bitmask of the steps that
    can match its descendants, and a match sets the bit of the next step.
    """

    def __init__(self, fields: Sequence[PageField]):
        self._steps: list[SelectorStep] = []
        self._first_steps = 0
        self._last_steps = []
        for field_idx, field in enumerate(fields):
            self._first_steps |= 1 << len(self._steps)
            self._steps += field.path
            attribute = field.attribute and field.attribute.lower()
            self._last_steps.append((1 << (len(self._steps) - 1), field_idx, attribute))
        self._single_steps = sum(
            step.only_first << i for i, step in enumerate(self._steps)
        )
        # Pages are generated from templates, so nearly every tag is a cache hit.
        self._read_tag = lru_cache(maxsize=4096)(self._parse_tag)
        self._cached_characters = 0

    def read(self, html: str) -> list[list[str]]:
        """Return a list of values for each field, in document order."""
        if self._cached_characters > MAX_CACHED_CHARACTERS:
            self._read_tag.cache_clear()
            self._cached_characters = 0
        tokens = MARKUP_PATTERN.split(html)
        texts = tokens[::2]
        tags = map(self._read_tag, tokens[1::2])
        values = [[] for _ in self._last_steps]
        # One entry per open element: (tag depths, active step mask, first text index, value slots).
        stack = [([], self._first_steps, 0, ())]
        # Stack depths at which each tag is open, preceded by a sentinel 0 meaning "not open".
        depths = defaultdict(lambda: [0])
        li_depths = depths["li"]
        p_depths = depths["p"]
        consumed_mask = 0

        def close_elements(depth: int, end: int) -> None:
            while depth and len(stack) > depth:
                tag_depths, _, start, slots = stack.pop()
                tag_depths.pop()
                for field_idx, slot in slots:
                    values[field_idx][slot] = "".join(
                        map(_unescape_html, texts[start:end])
                    )

        for pos, (tag, is_end_tag, is_void, match_mask, attributes) in enumerate(
            tags, start=1
        ):
            tag_depths = depths[tag]
            if is_end_tag:
                close_elements(tag_depths[-1], pos)
                continue
            if (
                tag == "li"
                and li_depths[-1]
                and li_depths[-1] > max(depths["ul"][-1], depths["ol"][-1])
            ):
                close_elements(li_depths[-1], pos)
            if p_depths[-1] and tag in BLOCK_TAGS:
                close_elements(p_depths[-1], pos)
            active_mask, slots = stack[-1][1], ()
            if match_mask and (hit_mask := match_mask & active_mask & ~consumed_mask):
                consumed_mask |= hit_mask & self._single_steps
                for bit, field_idx, attribute in self._last_steps:
                    if hit_mask & bit:
                        hit_mask ^= bit
                        if attribute is None:
                            slots += ((field_idx, len(values[field_idx])),)
                            values[field_idx].append("")
                        elif attribute in attributes:
                            values[field_idx].append(attributes[attribute])
                active_mask |= hit_mask << 1
            if not is_void:
                tag_depths.append(len(stack))
                stack.append((tag_depths, active_mask, pos, slots))
        close_elements(1, len(texts))
        return values

    def _parse_tag(self, markup: str) -> tuple[str, bool, bool, int, dict[str, str]]:
        self._cached_characters += len(markup)
        tag_match = TAG_PATTERN.fullmatch(markup)
        if not tag_match:
            return "", False, True, 0, {}
        tag, attributes = tag_match[2].lower(), {}
        for name, *value_groups in ATTRIBUTE_PATTERN.findall(tag_match[3]):
            value = ATTRIBUTE_ENTITY_PATTERN.sub(
                _unescape_attribute_entity, "".join(value_groups)
            )
            attributes.setdefault(name.lower(), value)
        match_mask = sum(
            1 << i
            for i, step in enumerate(self._steps)
            if step.matches(tag, attributes)
        )
        return (
            tag,
            bool(tag_match[1]),
            tag in VOID_TAGS or "/" in attributes,
            match_mask,
            attributes,
        )


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's int parsing limit.
        return text


def _unescape_attribute_entity(entity: re.Match) -> str:
    return (
        _unescape_html(entity[0])
        if entity[1].startswith("#")
        else html5.get(entity[1], entity[0])
    )
