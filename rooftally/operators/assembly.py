"""Assemble a typed snapshot from the raw fields of a crawl's offer pages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.listing import (
    floor_number,
    house_price,
    parse_map_location,
    total_price,
    vat_flag,
)
from rooftally.functions.logic import all_not_null
from rooftally.functions.text import first_digit_run, plain_number
from rooftally.operators.extraction import explode_offer_attributes, offer_fields
from rooftally.operators.joins import left_join_all, skew_join, bloom_filter_rows
from rooftally.schema import APARTMENT, HOUSE, OWN_HOUSE, PropertyKind
from rooftally.sources.scratch import materialize

OFFER_KEY = ["crawl_date", "id"]
# Snapshot columns that do not come from a page's attribute lists.
PAGE_COLUMNS = (
    "id",
    "title",
    "snapshot_date",
    "price",
    "vat",
    "website",
    "total_price",
    "latitude",
    "longitude",
)
# Parsers for numeric fields that include a unit or extra text. All others must be plain numbers.
NUMBER_PARSERS: dict[str, Callable[[Column], Column]] = {
    "floor": floor_number,
    "built_area": first_digit_run,
    "usable_area": first_digit_run,
    "total_usable_area": first_digit_run,
    "footprint_area": first_digit_run,
    "developed_area": first_digit_run,
    "terraces_area": first_digit_run,
    "construction_year": first_digit_run,
    "balconies": first_digit_run,
}
PRICE_PARSERS = {
    APARTMENT: ("euro_prices", plain_number),
    HOUSE: ("house_price_texts", house_price),
}


def extract_linked_offers(offer_pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return the fields and `kind` of pages that have an id and are linked from their crawl.

    `links` should be a stored table. A Bloom filter drops almost all unlinked pages before parsing,
    and no HTML is shuffled. The result is materialized so that no page is parsed twice.
    """
    join_keys = ["crawl_date", "url"]
    linked_urls = links.select("crawl_date", F.col("website").alias("url"), "kind")
    pages = offer_pages.select(*join_keys, "html").filter(all_not_null("html"))
    candidate_pages = bloom_filter_rows(
        pages, F.struct(*join_keys), linked_urls.select(F.struct(*join_keys))
    )
    parsed_offers = offer_fields(candidate_pages).filter(all_not_null("id"))
    return materialize(skew_join(parsed_offers, linked_urls, join_keys, is_stored=True))


def attribute_texts(
    fields: DataFrame, page_labels: DataFrame, kind: PropertyKind
) -> DataFrame:
    """Pivot attributes to one row per crawl and offer, with one column per known label.

    Conflicting values resolve to the minimum.
    """
    labels = page_labels.filter(F.col("kind") == kind.name)
    columns = [name for name in kind.columns if name not in PAGE_COLUMNS]
    return (
        explode_offer_attributes(fields)
        .join(labels, ["list_name", "page_label"])
        .groupBy(OFFER_KEY)
        .agg(
            *(
                F.expr(f"min(IF(column_name = '{name}', value, NULL)) {name}")
                for name in columns
            )
        )
    )


def assemble_snapshot(
    offers: DataFrame, links: DataFrame, page_labels: DataFrame, kind: PropertyKind
) -> DataFrame:
    """Build one snapshot of `kind` per crawl in `offers` (see `extract_linked_offers`).

    An offer with conflicting pages gets a row for every combination of its titles, prices, VAT
    flags, links and coordinates, because there is no way to tell which values belong together.
    """
    offers = offers.filter(F.col("kind") == kind.name)
    price_field, parse_price = PRICE_PARSERS[kind]

    def explode_and_parse(
        field: str, output_col: str, parse: Callable[[Column], Column]
    ) -> DataFrame:
        exploded_df = offers.select(
            *OFFER_KEY, F.explode_outer(field).alias(output_col)
        )
        return exploded_df.withColumn(output_col, parse(F.col(output_col)))

    numeric_columns = {
        field.name: NUMBER_PARSERS.get(field.name, plain_number)(F.col(field.name))
        for field in kind.fields
        if field.data_type == "double" and field.name not in PAGE_COLUMNS
    }
    locations = offers.withColumns(parse_map_location("map_addresses")).withColumn(
        "id", F.col("map_id")
    )
    field_dfs = [
        explode_and_parse("titles", "title", lambda text: text),
        explode_and_parse(price_field, "price", parse_price),
        explode_and_parse("vat_texts", "vat", vat_flag),
        links.filter(F.col("kind") == kind.name).select(*OFFER_KEY, "website").dropna(),
        locations.select(*OFFER_KEY, "latitude", "longitude").filter(
            all_not_null("id")
        ),
        attribute_texts(offers, page_labels, kind).withColumns(numeric_columns),
    ]
    snapshot = left_join_all(field_dfs, OFFER_KEY).withColumns(
        {
            "snapshot_date": F.col("crawl_date"),
            "total_price": total_price(F.col("price"), F.col("vat")),
        }
    )
    if kind is HOUSE:
        snapshot = snapshot.withColumn("building_type", F.lit(OWN_HOUSE))
    return snapshot.select(kind.columns)
