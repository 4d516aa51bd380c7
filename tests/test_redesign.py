from collections import defaultdict

from rooftally.operators.redesign import recover_offers, extract_redesigned_offers
from rooftally.queries.pages import recover_redesigned_offers
from rooftally.schema import APARTMENT, HOUSE, PROPERTY_KINDS
from rooftally.sources.scratch import materialize
from rooftally.sources.tables import create_small_df
from tests import plain_crawl as plain
from tests.page_tree import TreeBuilder
from tests.support import assert_rows_equal, timestamp_at_noon, sightings, table, week


def parse_new_layout(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    for article, _ in builder.open[0].walk():
        if article.tag == "article" and (
            offer_id := article.attributes.get("data-oferta")
        ):
            texts = {}
            for element, _ in article.walk():
                texts.setdefault(
                    (element.tag, element.attributes.get("class")), element.text()
                )
            price = plain.number(plain.found(r"(\d+)", texts.get(("p", "suma"))))
            return {"id": offer_id, "title": texts.get(("h1", "antet")), "price": price}
    return None


def reference_recovery(data_dir, kind):
    rows_by_id, parsed_offers = defaultdict(list), {}
    for row in plain.snapshot(data_dir, kind):
        rows_by_id[row["id"]].append(row)
    for page in sorted(
        plain.captures(data_dir), key=lambda p: (p["fetched_at"], p["capture_id"])
    ):
        day = page["crawl_date"]
        is_linked = (day, kind.name, page["url"]) in plain.links(data_dir)
        if is_linked and (offer := parse_new_layout(page["html"])):
            key = offer["id"], day
            if (
                offer["price"] is not None
                or parsed_offers.get(key, offer)["price"] is None
            ):
                parsed_offers[key] = offer | {
                    "snapshot_date": day,
                    "website": page["url"],
                }

    def sort_key(row):
        tiebreakers = (
            (row[name] is None, row[name]) for name in ("vat", "latitude", "longitude")
        )
        return week(0) - row["snapshot_date"], *tiebreakers

    for (offer, day), parsed in parsed_offers.items():
        if all(row["snapshot_date"] != day for row in rows_by_id[offer]):
            earlier_rows = (
                row for row in rows_by_id[offer] if row["snapshot_date"] < day
            )
            source = min(earlier_rows, key=sort_key, default={})
            vat_factor = {"TVA": 1.19, "Fara TVA": 1}.get(source.get("vat"))
            yield source | parsed | {
                "kind": kind.name,
                "total_price": vat_factor
                and parsed["price"]
                and parsed["price"] * vat_factor,
                "building_type": (
                    "Casa proprie" if kind is HOUSE else source.get("building_type")
                ),
                "source_date": source.get("snapshot_date"),
            }


def test_all_redesigned_offers_are_recovered(spark, data_dir):
    actual_df = recover_redesigned_offers(spark, data_dir)
    expected = [
        row
        for kind in PROPERTY_KINDS.values()
        for row in reference_recovery(data_dir, kind)
    ]
    assert {row["source_date"] is None for row in expected} == {True, False}
    assert_rows_equal(actual_df, (map(row.get, actual_df.columns) for row in expected))


def test_extracts_first_article_of_latest_linked_capture_preferring_priced(spark):
    def make_article(offer_id, body=""):
        return f'<ARTICLE Data-Oferta="{offer_id}">{body}</article>'

    template = '<h1 class="antet mic">No</h1><h1 class=antet>A &amp; B</h1><p class=suma>{} EUR<p>9'
    pages = [
        (1, 0, "/a", make_article("XA", template.format(1))),
        (3, 5, "/a?again", make_article("") + make_article("XA", template.format(3))),
        (2, 5, "/a", make_article("XA", template.format(2))),
        (4, 9, "/a", make_article("XA", template.format("on request"))),
        (
            5,
            0,
            "/b",
            template.format(4)
            + make_article("XB")
            + make_article("XOTHER", template.format(5)),
        ),
        (6, 0, "/c", f"<!--{make_article('XC')}-->"),
        (7, 0, "/c", None),
        (8, 0, "/unlinked", make_article("XD")),
    ]
    rows = (
        (n, week(0), timestamp_at_noon(week(0), minute), url, html)
        for n, minute, url, html in pages * 2
    )
    link_rows = ((week(0), url, "apartment") for url in ("/a", "/a?again", "/b", "/c"))
    links_df = materialize(
        create_small_df(
            spark, link_rows, "crawl_date date, website string, kind string"
        )
    )
    actual_df = extract_redesigned_offers(table(spark, "offer_pages", rows), links_df)
    expected = [("XA", "A & B", 3, "/a?again"), ("XB", None, None, "/b")]
    assert_rows_equal(actual_df.drop("kind", "snapshot_date"), expected)


def test_fills_attributes_from_latest_earlier_snapshot_of_same_kind(spark):
    def make_row(offer_id, week_number, vat, latitude):
        return {
            "id": offer_id,
            "snapshot_date": week(week_number),
            "vat": vat,
            "latitude": latitude,
        }

    apartments = [
        make_row("XA", 0, "Fara TVA", 1),
        make_row("XA", 1, "TVA", None),
        make_row("XA", 1, "TVA", 3),
    ]
    apartments += [
        make_row("XA", 1, "TVA", 2),
        make_row("XA", 4, "Fara TVA", 4),
        make_row("XB", 2, "TVA", 5),
    ]
    snapshots = {
        kind: sightings(spark, rows, kind).drop("loaded_at")
        for kind, rows in ((APARTMENT, apartments), (HOUSE, []))
    }
    offer_keys = [
        ("apartment", "XA", 2),
        ("apartment", "XA", 3),
        ("apartment", "XB", 2),
    ]
    rows = (
        (kind, offer_id, week(n), "New", 100, "/")
        for kind, offer_id, n in [*offer_keys, ("house", "XA", 2)]
    )
    schema = "kind string, id string, snapshot_date date, title string, price double, website string"
    actual_df = recover_offers(create_small_df(spark, rows, schema), snapshots)
    expected = [
        ("apartment", week(2), 119, 2, None, week(1)),
        ("apartment", week(3), 119, 2, None, week(1)),
        ("house", week(2), None, None, "Casa proprie", None),
    ]
    columns = [
        "kind",
        "snapshot_date",
        "total_price",
        "latitude",
        "building_type",
        "source_date",
    ]
    assert_rows_equal(actual_df.select(columns), expected)
