"""Synthetic property site data covering crawl edge cases and failure modes."""

import itertools

from tests.support import timestamp_at_noon, week

APARTMENT_SEARCH_URL = "https://site.example/flats?page="
HOUSE_SEARCH_URL = "https://site.example/houses/7"


def address(offer: str) -> str:
    return f"https://site.example/sale/town/district/home-{offer}"


def make_result_page(*links: str) -> str:
    return "".join(f'<p><a itemprop="name" href="{link}">see</a>' for link in links)


def make_offer_page(
    offer, titles=("Flat",), prices=(90_000,), vat=(), items=(), pin=None
) -> str:
    unit_items = ["Suprafaţă utilă:70,5 mp", "Etaj:Etaj 10 / 11", *items]
    building_items = [
        "An construcţie:2018 (nou)",
        "Nr. locuri parcare:1",
        "Regim înălţime:P+11E",
    ]
    return "".join(
        [
            f'<span class="identificator-oferta">{offer}</span>',
            *(f'<div class="titlu"><h1>{title}</h1></div>' for title in titles),
            '<div class="pret">',
            *(
                f'<i class="titlu valoare-fara-credit" data-pret_euro="{p}"></i>'
                for p in prices
            ),
            '</div><div class="pret first blue"><a>USD</a>185.000</div>',
            *(f"<b class=tva>{text}</b>" for text in vat),
            f'<ul class="lista-tabelara"><li>{"<li>".join(unit_items)}</ul>',
            f'<ul class="lista-tabelara mobile-list"><li>{"<li>".join(building_items)}</ul>',
            (
                '<iframe data-src="/id/{}/lat/{}/lon/{}"></iframe>'.format(*pin)
                if pin
                else ""
            ),
        ]
    )


def make_crawl_tables() -> dict[str, list[tuple]]:
    """Build the input tables for two crawls.

    Offer XHOT is a hot key with a third of the pages, each with a distinct price and coordinates.
    """
    offer_urls = [
        *map(address, "XA XB XC XD XE XF XHOT".split()),
        address("XHOT") + "?promoted",
    ]
    result_pages = [
        (0, f"{APARTMENT_SEARCH_URL}1", make_result_page(*offer_urls)),
        (
            0,
            f"{APARTMENT_SEARCH_URL}2",
            make_result_page(address("XA"), address("XA"), address("no-id")),
        ),
        (0, f"{APARTMENT_SEARCH_URL}2", None),
        (0, f"{APARTMENT_SEARCH_URL}3", make_result_page(address("XBEYOND"))),
        (0, f"{APARTMENT_SEARCH_URL}01", make_result_page(address("XPADDED"))),
        (0, f"{HOUSE_SEARCH_URL}12", make_result_page(address("XH"))),
        (1, f"{APARTMENT_SEARCH_URL}1", make_result_page(address("XA"))),
    ]
    offer_pages = [
        (0, "XA", None),
        (
            0,
            "XA",
            make_offer_page(
                "XA", vat=["+ TVA"], prices=[80_000], pin=("XA", 46.1, 23.1)
            ),
        ),
        (
            0,
            "XB",
            make_offer_page(
                "XB", ["One", ""], [1, "on request"], pin=("XA", "46,2", 23.2)
            ),
        ),
        (
            0,
            "XC",
            make_offer_page(
                "XC", [], [], items=["Nr. camere:2", "Nr. camere:10", "Lift"]
            ),
        ),
        (0, "XD", None),
        (0, "XE", "<html><body>Gone"),
        (0, "XH", make_offer_page("XH")),
        (0, "XUNLINKED", make_offer_page("XUNLINKED")),
        (0, "no-id", make_offer_page(" XP ")),
        *(
            (0, "XHOT", make_offer_page("XHOT", prices=[n], pin=("XHOT", n / 4, 1.5)))
            for n in range(6)
        ),
        (1, "XA", make_offer_page("XA", prices=[75_000])),
    ]

    def make_capture_rows(pages):
        rows = [
            (
                capture_id,
                week(crawl_week),
                timestamp_at_noon(week(crawl_week), capture_id),
                url,
                html,
            )
            for capture_id, (crawl_week, url, html) in enumerate(pages, start=1)
        ]
        return rows + rows[:2]

    labels = [
        ("Nr. camere", "unit", "rooms"),
        ("Suprafaţă utilă", "unit", "usable_area"),
        ("An construcţie", "building", "construction_year"),
        ("Nr. locuri parcare", "building", "parking_spots"),
        ("Regim înălţime", "building", "height_regime"),
    ]
    return {
        "searches": [
            (1, "apartment", APARTMENT_SEARCH_URL, 2),
            (2, "apartment", APARTMENT_SEARCH_URL, 1),
            (3, "house", HOUSE_SEARCH_URL, 2500),
            (4, "house", "https://site.example/none", 0),
        ],
        "result_pages": make_capture_rows(result_pages),
        "offer_pages": make_capture_rows(
            (crawl_week, address(offer), html)
            for crawl_week, offer, html in offer_pages
        ),
        "page_labels": [("Etaj", "apartment", "unit", "floor")]
        + [
            (label, kind, list_name, column)
            for (label, list_name, column), kind in itertools.product(
                labels, ["apartment", "house"]
            )
        ],
    }
