"""Pipeline steps from saved searches to an assembled snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions import listing
from rooftally.functions.text import plain_number
from rooftally.operators import assembly, crawl, extraction
from rooftally.operators.joins import skew_join
from rooftally.plans.pages import Crawls
from rooftally.schema import APARTMENT
from rooftally.sources.scratch import materialize


def page_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the URL of every result page for each saved search."""
    return crawl.generate_planned_pages(Crawls(spark, data_dir).searches)


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result page captures that match a saved search, with its property kind."""
    crawl_tables = Crawls(spark, data_dir)
    planned_pages = crawl.match_searches(
        crawl_tables.result_pages.select("url"), crawl_tables.searches
    )
    return skew_join(
        crawl_tables.result_pages, planned_pages.distinct(), ["url"], cheap_rows=True
    )


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the offer links from each captured result page."""
    pages = Crawls(spark, data_dir).result_pages.select("capture_id", "html")
    return extraction.extract_page_links(pages).distinct()


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct offer links across all captured result pages."""
    return extraction.extract_page_links(
        Crawls(spark, data_dir).result_pages.select("html")
    ).distinct()


def extract_offer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the offer ID from each capture; null for a failed fetch or an error page."""
    return _fields(spark, data_dir)


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the titles from each offer page."""
    return _explode_field_values(spark, data_dir, "titles")


def extract_price_attr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract euro prices from apartment page markup, as raw text and parsed numbers."""
    return _explode_field_values(spark, data_dir, "euro_prices").withColumn(
        "price", plain_number(F.col("text"))
    )


def extract_price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the displayed price text from house pages."""
    return _explode_field_values(spark, data_dir, "house_price_texts")


def extract_unit_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the list items that describe the housing unit."""
    return _explode_field_values(spark, data_dir, "unit_items")


def extract_building_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the list items that describe the building."""
    return _explode_field_values(spark, data_dir, "building_items")


def extract_map_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URLs of the frames embedded in each offer page."""
    return _explode_field_values(spark, data_dir, "map_addresses")


def extract_vat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the VAT text from each offer page."""
    return _explode_field_values(spark, data_dir, "vat_texts")


def flatten_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot and explode all offer page fields into one row per value."""
    field_names = [field.name for field in extraction.OFFER_FIELDS]
    unpivoted = _fields(spark, data_dir, *field_names).unpivot(
        "capture_id", field_names, "field_name", "texts"
    )
    return unpivoted.select(
        "capture_id", "field_name", F.posexplode("texts").alias("place", "text")
    )


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each offer's list items into distinct label-value pairs."""
    return extraction.explode_offer_attributes(
        _extract_item_lists(Crawls(spark, data_dir))
    ).distinct()


def pivot_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot apartment attributes into text columns, with one row per crawl and offer."""
    crawl_tables = Crawls(spark, data_dir)
    return assembly.attribute_texts(
        _extract_item_lists(crawl_tables), crawl_tables.page_labels, APARTMENT
    )


def parse_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each offer's floor as an integer and, as in legacy snapshots, as a single digit."""
    floor_text = F.col("floor")
    return pivot_attributes(spark, data_dir).select(
        *assembly.OFFER_KEY,
        floor_text.alias("text"),
        listing.single_digit_floor(floor_text).alias("single_digit_floor"),
        listing.floor_number(floor_text).alias("floor"),
    )


def parse_house_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the amount from each displayed house price."""
    price_texts = extract_price_text(spark, data_dir)
    return price_texts.withColumn("price", listing.house_price(F.col("text")))


def parse_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the offer ID and coordinates from each page's map URL."""
    map_urls = _fields(spark, data_dir, "map_addresses")
    return map_urls.withColumns(listing.parse_map_location("map_addresses")).drop(
        "map_addresses"
    )


def vat_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the VAT flag for each VAT text, and for pages that have none."""
    vat_texts = _fields(spark, data_dir, "vat_texts").withColumn(
        "text", F.explode_outer("vat_texts")
    )
    return vat_texts.select(
        "capture_id", "id", "text", listing.vat_flag(F.col("text")).alias("vat")
    )


def assemble_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each apartment's joined snapshot rows and distinct field values to expose conflicts."""
    crawl_tables = Crawls(spark, data_dir)
    links = materialize(crawl_tables.links(APARTMENT))
    offers = assembly.extract_linked_offers(crawl_tables.offer_pages, links)
    column_groups = {
        "titles": ["title"],
        "prices": ["price"],
        "vat_flags": ["vat"],
        "links": ["website"],
        "pins": ["latitude", "longitude"],
    }
    distinct_counts = (
        F.count_distinct(F.struct(*columns)).alias(name)
        for name, columns in column_groups.items()
    )
    snapshot = assembly.assemble_snapshot(
        offers, links, crawl_tables.page_labels, APARTMENT
    )
    return snapshot.groupBy("snapshot_date", "id").agg(
        F.count("*").alias("row_count"), *distinct_counts
    )


def _fields(spark: SparkSession, data_dir: str, *field_names: str) -> DataFrame:
    pages = Crawls(spark, data_dir).offer_pages.select("capture_id", "html")
    return extraction.offer_fields(pages, field_names).distinct()


def _explode_field_values(
    spark: SparkSession, data_dir: str, field_name: str
) -> DataFrame:
    """Explode a field's values into `text`, with their zero-based position on the page in `place`."""
    exploded_values = F.posexplode(field_name).alias("place", "text")
    return _fields(spark, data_dir, field_name).select(
        "capture_id", "id", exploded_values
    )


def _extract_item_lists(crawl_tables: Crawls) -> DataFrame:
    pages = crawl_tables.offer_pages.select("crawl_date", "html")
    return extraction.offer_fields(pages, list(extraction.ITEM_LISTS.values()))
