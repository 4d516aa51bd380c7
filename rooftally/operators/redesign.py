"""Recover offers whose pages use the site's new layout, which has only an id, title and price.

The snapshot parser cannot read these pages, so the offers would appear to be delisted. This module
parses the new layout and forward-fills the other columns from the last snapshot with the offer.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import latest_first_sort_key
from rooftally.functions.listing import total_price
from rooftally.functions.logic import all_not_null
from rooftally.functions.markup import PageField, SelectorStep
from rooftally.functions.text import first_digit_run
from rooftally.operators.extraction import extract_fields
from rooftally.operators.frames import union_all
from rooftally.operators.joins import skew_join
from rooftally.operators.ranking import first_row_per_group
from rooftally.schema import HOUSE, OWN_HOUSE, PropertyKind
from rooftally.sources.scratch import materialize

# Selectors for the new layout. Only the first article is read; later ones advertise other offers.
ID_ATTRIBUTE = "data-oferta"
ARTICLE_STEP = SelectorStep("article", ID_ATTRIBUTE, only_first=True)
NEW_LAYOUT_FIELDS = (
    PageField("ids", [ARTICLE_STEP], ID_ATTRIBUTE),
    PageField(
        "titles", [ARTICLE_STEP, SelectorStep("h1", "class", "antet", only_first=True)]
    ),
    PageField(
        "price_texts",
        [ARTICLE_STEP, SelectorStep("p", "class", "suma", only_first=True)],
    ),
)
OFFER = ["kind", "id"]
SIGHTING = ["kind", "id", "snapshot_date"]
NEW_LAYOUT_COLUMNS = ("title", "price", "website")


def extract_redesigned_offers(offer_pages: DataFrame, links: DataFrame) -> DataFrame:
    """Extract the `SIGHTING` key and `NEW_LAYOUT_COLUMNS` from linked pages in the new layout.

    `links` should be a materialized table. Captures are deduplicated by preferring those with a
    price, then the latest. Only pages that contain the new id attribute are parsed.
    """
    pages = offer_pages.filter(F.col("html").rlike(f"(?i){ID_ATTRIBUTE}"))
    captures = extract_fields(pages, NEW_LAYOUT_FIELDS).select(
        "capture_id",
        "fetched_at",
        "crawl_date",
        F.get("ids", 0).alias("id"),
        F.get("titles", 0).alias("title"),
        first_digit_run(F.get("price_texts", 0)).alias("price"),
        F.col("url").alias("website"),
    )
    join_keys = ["crawl_date", "website"]
    link_kinds = links.select(*join_keys, "kind")
    linked = skew_join(
        captures.filter(all_not_null("id")), link_kinds, join_keys, is_stored=True
    )
    offers = linked.withColumnRenamed("crawl_date", "snapshot_date")
    order = [
        F.isnull("price"),
        latest_first_sort_key("fetched_at"),
        F.bitwise_not("capture_id"),
    ]
    return first_row_per_group(offers, SIGHTING, order).select(
        *SIGHTING, *NEW_LAYOUT_COLUMNS
    )


def recover_offers(
    redesigned: DataFrame, snapshots: Mapping[PropertyKind, DataFrame]
) -> DataFrame:
    """Rebuild the `redesigned` offers missing from their snapshot, with the columns of all kinds.

    Columns absent from the new layout are forward-filled from the offer's latest earlier snapshot,
    whose date is `source_date`. If that snapshot has several rows for the offer, the one with the
    smallest VAT flag and coordinates is used. Without an earlier snapshot these columns are null,
    as is the total price, because the VAT is unknown.
    """
    redesigned = materialize(redesigned)
    history = union_all(
        df.select(F.lit(k.name).alias("kind"), "*") for k, df in snapshots.items()
    )
    attributes = history.drop(*NEW_LAYOUT_COLUMNS, "total_price")
    fill_values = F.struct(
        *attributes.drop(*SIGHTING).columns, F.col("snapshot_date").alias("source_date")
    )
    affected = skew_join(
        attributes, redesigned.select(OFFER).distinct(), OFFER, "left_semi"
    )
    deduplicated = first_row_per_group(
        affected, SIGHTING, ["vat", "latitude", "longitude"]
    )

    # Both sides now have one row per offer and crawl, so the window partitions stay small.
    timeline = redesigned.join(
        deduplicated.select(*SIGHTING, fill_values.alias("own")), SIGHTING, "full"
    )
    offer_window = Window.partitionBy(OFFER).orderBy("snapshot_date")
    forward_filled = timeline.withColumn(
        "earlier", F.last("own", ignorenulls=True).over(offer_window)
    )
    recovered = forward_filled.filter(F.isnull("own")).select(
        *SIGHTING, *NEW_LAYOUT_COLUMNS, "earlier.*"
    )
    house_building_type = F.when(F.col("kind") == HOUSE.name, OWN_HOUSE)
    derived_cols = {
        "total_price": total_price(F.col("price"), F.col("vat")),
        "building_type": F.coalesce(house_building_type, "building_type"),
    }
    return recovered.withColumns(derived_cols).select(*history.columns, "source_date")
