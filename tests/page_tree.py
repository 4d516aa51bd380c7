"""Slow, simple reference extractor that builds and searches a DOM tree to verify the fast parser."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

from rooftally.functions.markup import BLOCK_TAGS, VOID_TAGS, PageField


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def walk(self, ancestors=()):
        for child in self.children:
            if isinstance(child, Element):
                yield child, ancestors
                yield from child.walk((*ancestors, child))


class TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style")

    def __init__(self):
        super().__init__()
        self.open = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        open_list_tags = [
            element.tag for element in self.open if element.tag in ("li", "ul", "ol")
        ]
        if tag == "li" and open_list_tags[-1:] == ["li"]:
            self.handle_endtag("li")
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag not in self.CDATA_CONTENT_ELEMENTS:
            self.open[-1].children.append(data)


def extract_page_fields(
    html: str | None, fields: list[PageField]
) -> dict[str, list[str]]:
    builder = TreeBuilder()
    builder.feed(html or "")
    if not builder.rawdata.startswith("<"):
        builder.close()
    elements = list(builder.open[0].walk())
    return {
        page_field.name: list(_iter_field_values(elements, page_field))
        for page_field in fields
    }


def _iter_field_values(elements, page_field: PageField):
    *ancestor_selectors, target_selector = page_field.path
    for element, ancestors in elements:
        ancestor_iter = iter(ancestors)
        if target_selector.matches(element.tag, element.attributes) and all(
            any(
                selector.matches(ancestor.tag, ancestor.attributes)
                for ancestor in ancestor_iter
            )
            for selector in ancestor_selectors
        ):
            if page_field.attribute is None:
                yield element.text()
            elif page_field.attribute in element.attributes:
                yield element.attributes[page_field.attribute]
