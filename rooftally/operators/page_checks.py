"""Data quality checks on captured offer pages that flag missing or conflicting snapshot data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.listing import (
    floor_number,
    link_id,
    parse_map_location,
    single_digit_floor,
)
from rooftally.functions.logic import holds, all_not_null
from rooftally.functions.text import first_digit_run
from rooftally.operators.assembly import OFFER_KEY, attribute_texts
from rooftally.operators.extraction import (
    ITEM_LISTS,
    explode_offer_attributes,
    offer_fields,
)
from rooftally.operators.shortlist import BuyerRules
from rooftally.schema import APARTMENT, DataError

COVERAGE_FIELDS = {
    "title": "titles",
    "euro_price": "euro_prices",
    "house_price_text": "house_price_texts",
    "vat_text": "vat_texts",
    "unit_item": "unit_items",
    "building_item": "building_items",
    "map_address": "map_addresses",
}


def find_attribute_conflicts(offer_pages: DataFrame, strict: bool = False) -> DataFrame:
    """Return the labels that have multiple distinct values for the same offer and crawl.

    If `strict` is set, raise `DataError` on any conflict.
    """
    conflicts = (
        _extract_attributes(offer_pages)
        .filter(all_not_null("value"))
        .distinct()
        .groupBy("crawl_date", "id", "list_name", "page_label")
        .agg(
            F.count("*").alias("value_count"),
            F.sort_array(F.collect_list("value")).alias("found_values"),
        )
        .filter(F.col("value_count") > 1)
    )
    if strict and (row := conflicts.drop("found_values").first()):
        raise DataError(
            f"offer {row.id} has {row.value_count} values for {row.page_label!r}"
        )
    return conflicts


def detect_label_drift(offer_pages: DataFrame, page_labels: DataFrame) -> DataFrame:
    """Count offers per label and crawl, with each label's first-seen date and mapping status."""
    label_key = ["list_name", "page_label"]
    known_labels = page_labels.select(
        *label_key, F.lit(True).alias("is_known")
    ).distinct()
    return (
        _extract_attributes(offer_pages)
        .groupBy("crawl_date", *label_key)
        .agg(F.count_distinct("id").alias("offers"))
        .join(known_labels, label_key, "left")
        .fillna({"is_known": False})
        .select("crawl_date", *label_key, "offers", "is_known")
        .withColumn(
            "first_crawl_date", F.min("crawl_date").over(Window.partitionBy(label_key))
        )
    )


def compute_field_coverage(offer_pages: DataFrame) -> DataFrame:
    """Compute the fraction of pages with each field per crawl. A drop indicates a layout change."""
    pages = offer_pages.select("capture_id", "crawl_date", "html").filter(
        all_not_null("html")
    )
    field_presence = offer_fields(pages).select(
        "capture_id",
        "crawl_date",
        F.isnotnull("id").alias("id"),
        *(
            (F.size(array_col) > 0).alias(name)
            for name, array_col in COVERAGE_FIELDS.items()
        ),
    )
    field_window = Window.partitionBy("field_name").orderBy("crawl_date")
    return (
        field_presence.distinct()
        .unpivot("crawl_date", ["id", *COVERAGE_FIELDS], "field_name", "is_found")
        .groupBy("crawl_date", "field_name")
        .agg(
            F.count("*").alias("captures"),
            F.count_if("is_found").alias("captures_with_field"),
        )
        .withColumn("coverage", F.col("captures_with_field") / F.col("captures"))
        .withColumn("previous_coverage", F.lag("coverage").over(field_window))
    )


def find_id_mismatches(offer_pages: DataFrame) -> DataFrame:
    """Return captures where the offer id in the URL or map link differs from the page's id."""
    fields = offer_fields(
        offer_pages.select("capture_id", "url", "html"), ["map_addresses"]
    )
    page_id = F.col("id")
    return (
        fields.filter(all_not_null("id"))
        .withColumns({"link_id": link_id("url"), **parse_map_location("map_addresses")})
        .filter(~page_id.eqNullSafe(F.col("link_id")) | (page_id != F.col("map_id")))
        .select("capture_id", "id", "link_id", "map_id", "latitude", "longitude")
        .distinct()
    )


def find_misparsed_floors(
    offer_pages: DataFrame,
    page_labels: DataFrame,
    position_under: float = BuyerRules.position_under,
) -> DataFrame:
    """Return each crawl's apartments whose `floor` differs from the first digit of `floor_text`.

    `passed_before` (single-digit parsing) and `passes_now` (current parsing) indicate whether the
    apartment is fewer than `position_under` floors below the top. They are false if the floor or
    `height` is null.
    """
    floor_text = F.col("floor")
    parsed = attribute_texts(
        _extract_item_lists(offer_pages), page_labels, APARTMENT
    ).select(
        *OFFER_KEY,
        floor_text.alias("floor_text"),
        single_digit_floor(floor_text).alias("single_digit_floor"),
        floor_number(floor_text).alias("floor"),
        first_digit_run("height_regime").alias("height"),
    )
    old_floor = F.col("single_digit_floor")
    new_floor = F.col("floor")
    pass_flags = {
        name: holds(F.col("height") - floor < position_under)
        for name, floor in (("passed_before", old_floor), ("passes_now", new_floor))
    }
    return parsed.filter(~old_floor.eqNullSafe(new_floor)).withColumns(pass_flags)


def _extract_item_lists(offer_pages: DataFrame) -> DataFrame:
    return offer_fields(
        offer_pages.select("crawl_date", "html"), list(ITEM_LISTS.values())
    )


def _extract_attributes(offer_pages: DataFrame) -> DataFrame:
    return explode_offer_attributes(_extract_item_lists(offer_pages))
