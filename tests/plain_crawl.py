"""Pure-Python, row-by-row reference implementation used to verify the Spark crawl jobs."""

import itertools
import re
from collections import defaultdict
from functools import cache

from rooftally.operators.extraction import LINKS_FIELD, OFFER_FIELDS, OFFER_IDS_FIELD
from rooftally.schema import PropertyKind
from tests.page_tree import extract_page_fields
from tests.support import read_table_rows


def found(pattern: str, text: str | None) -> str | None:
    match = re.search(pattern, text or "", re.DOTALL)
    return match and match[1]


def number(text: str | None) -> float | None:
    numeric_text = found(
        r"\A[ \t\r\n]*([+-]?\d+(\.\d+)?([eE][+-]?\d+)?)[ \t\r\n]*\Z", text
    )
    return numeric_text and float(numeric_text)


def parse_offer_id(url: str) -> str | None:
    ids = re.findall("X[A-Z0-9]+", url)
    return ids[0] if len(ids) == 1 else None


def house_amount(text: str | None) -> float | None:
    amount = number(found(r"USD(\d+.\d+)", text))
    return amount and amount * (1000 if amount >= 10 else 1_000_000)


def flag(text: str | None) -> str:
    return "TVA" if "TVA" in (text or "") else "Fara TVA"


@cache
def captures(data_dir: str) -> list[dict]:
    """Return deduplicated offer captures with their parsed fields, ID, coordinates and attributes."""
    pages = {
        page["capture_id"]: page for page in read_table_rows(data_dir, "offer_pages")
    }
    for page in pages.values():
        page |= extract_page_fields(page["html"], [OFFER_IDS_FIELD, *OFFER_FIELDS])
        map_urls = " ".join(page["map_addresses"])
        page["id"] = next(iter(page["ids"]), None) or None
        page["map_id"] = found("/id/([A-Z0-9]+)", map_urls)
        page["pin"] = tuple(
            number(found(rf"/{axis}/(\d+.\d+)", map_urls)) for axis in ("lat", "lon")
        )
        page["attributes"] = [
            (list_name, item.split(":")[0], found(":(.*)", item))
            for list_name in ("unit", "building")
            for item in page[f"{list_name}_items"]
        ]
    return list(pages.values())


@cache
def links(data_dir: str) -> dict[tuple, set[str]]:
    """Map each (crawl date, kind, link) to the URLs of the planned result pages that contain it."""
    kinds_by_url = defaultdict(set)
    page_urls_by_link = defaultdict(set)
    for search in read_table_rows(data_dir, "searches"):
        for page_no in range(1, search["max_pages"] + 1):
            kinds_by_url[f"{search['url_prefix']}{page_no}"].add(search["kind"])
    for page in read_table_rows(data_dir, "result_pages"):
        page_links = extract_page_fields(page["html"], [LINKS_FIELD])["links"]
        for kind, link in itertools.product(kinds_by_url[page["url"]], page_links):
            page_urls_by_link[page["crawl_date"], kind, link].add(page["url"])
    return dict(page_urls_by_link)


def reference_attribute_values(pages: list[dict]) -> dict[tuple, set[str | None]]:
    values = defaultdict(set)
    for page in pages:
        for list_name, label, value in page["attributes"] if page["id"] else []:
            values[page["crawl_date"], page["id"], list_name, label].add(value)
    return values


def reference_attribute_columns(
    data_dir: str, pages: list[dict], kind: PropertyKind
) -> dict[tuple, dict]:
    column_by_label = {
        (row["list_name"], row["page_label"]): row["column_name"]
        for row in read_table_rows(data_dir, "page_labels")
        if row["kind"] == kind.name
    }
    offers = defaultdict(dict)
    for (crawl_date, offer_id, *label_key), values in reference_attribute_values(
        pages
    ).items():
        if column := column_by_label.get(tuple(label_key)):
            offers[crawl_date, offer_id][column] = min(values - {None}, default=None)
    return offers


def snapshot(data_dir: str, kind: PropertyKind) -> list[dict]:
    pages = [
        page
        for page in captures(data_dir)
        if page["id"]
        and (page["crawl_date"], kind.name, page["url"]) in links(data_dir)
    ]
    titles, prices, vat_flags, urls, coordinates = (defaultdict(set) for _ in range(5))
    for page in pages:
        key = page["crawl_date"], page["id"]
        titles[key].update(page["titles"] or [None])
        vat_flags[key].update(map(flag, page["vat_texts"] or [None]))
        coordinates[page["crawl_date"], page["map_id"]].add(page["pin"])
        if kind.name == "house":
            prices[key].update(map(house_amount, page["house_price_texts"] or [None]))
        else:
            prices[key].update(map(number, page["euro_prices"] or [None]))
    for crawl_date, link_kind, link in links(data_dir):
        if link_kind == kind.name:
            urls[crawl_date, parse_offer_id(link)].add(link)

    raw_attributes = reference_attribute_columns(data_dir, pages, kind)
    rows = []
    for key in titles:
        attributes = {
            name: _typed(name, data_type, raw_attributes[key])
            for name, data_type, _ in kind.fields
        }
        if kind.name == "house":
            attributes["building_type"] = "Casa proprie"
        optional_values = urls[key] or [None], coordinates[key] or [(None, None)]
        combinations = itertools.product(
            titles[key], prices[key], vat_flags[key], *optional_values
        )
        for title, price, vat, link, lat_lon in combinations:
            total_price = price and price * (1.19 if vat == "TVA" else 1)
            row = attributes | dict(
                zip(("snapshot_date", "id", "latitude", "longitude"), key + lat_lon)
            )
            rows.append(
                row
                | dict(
                    title=title,
                    price=price,
                    vat=vat,
                    website=link,
                    total_price=total_price,
                )
            )
    return rows


def _typed(column: str, data_type: str, raw_attributes: dict):
    text = raw_attributes.get(column)
    if data_type != "double":
        return text
    if column == "floor":
        return number(found(r"\A[^/\d]*(\d+)", text))
    if column.endswith("_area") or column in ("construction_year", "balconies"):
        return number(found(r"(\d+)", text))
    return number(text)
