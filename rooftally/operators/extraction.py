"""Extract raw field values from captured HTML pages into columns."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rooftally.functions import markup
from rooftally.functions.listing import split_label_and_value
from rooftally.functions.logic import all_not_null
from rooftally.functions.markup import PageField, PageParser, SelectorStep

# Serialize the parser module with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)


def by_class(value: str) -> SelectorStep:
    """Build a selector for the exact class attribute: `titlu` does not match `titlu secundar`."""
    return SelectorStep(attribute="class", value=value)


# Selectors for the fields on the site's result pages and offer pages.
LINKS_FIELD = PageField(
    "links", [SelectorStep(attribute="itemprop", value="name")], "href"
)
OFFER_IDS_FIELD = PageField("ids", [by_class("identificator-oferta")])
OFFER_FIELDS = (
    PageField("titles", [by_class("titlu"), SelectorStep("h1")]),
    PageField(
        "euro_prices",
        [by_class("pret"), by_class("titlu valoare-fara-credit")],
        "data-pret_euro",
    ),
    PageField("house_price_texts", [by_class("pret first blue")]),
    PageField("vat_texts", [by_class("tva")]),
    PageField("unit_items", [by_class("lista-tabelara"), SelectorStep("li")]),
    PageField(
        "building_items", [by_class("lista-tabelara mobile-list"), SelectorStep("li")]
    ),
    PageField("map_addresses", [SelectorStep("iframe")], "data-src"),
)
ITEM_LISTS = {"unit": "unit_items", "building": "building_items"}
# Python objects have a large memory overhead, so parsed values are flushed after this much input.
SLICE_PAGES, SLICE_CHARACTERS = 256, 1_000_000


def extract_fields(pages: DataFrame, fields: Sequence[PageField]) -> DataFrame:
    """Replace `html` with one string array column per field. Failed fetches give empty arrays.

    Pages are parsed once, without a shuffle. Spark cannot prune columns or push filters through
    this step, so pass in only the rows and columns needed. Regardless of the Arrow batch size, a
    worker buffers the values of only one small slice of whole pages at a time.
    """
    fields = list(fields)
    if not all(field.path for field in fields):
        raise ValueError("every field needs a path of at least one step")

    def build_output_batch(
        batch: pa.RecordBatch, parsed_pages: list[list[list[str]]]
    ) -> pa.RecordBatch:
        batch = batch.drop_columns(["html"])
        for i, field in enumerate(fields):
            values = pa.array([page[i] for page in parsed_pages], pa.list_(pa.string()))
            batch = batch.append_column(field.name, values)
        return batch

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = PageParser(fields)
        for batch in batches:
            buffer, char_count = [], 0
            for end, page in enumerate(batch["html"], start=1):
                html = page.as_py() or ""
                buffer.append(parser.read(html))
                char_count += len(html)
                if (
                    len(buffer) == SLICE_PAGES
                    or char_count >= SLICE_CHARACTERS
                    or end == len(batch)
                ):
                    yield build_output_batch(batch[end - len(buffer) : end], buffer)
                    buffer, char_count = [], 0

    array_fields = [
        StructField(field.name, ArrayType(StringType())) for field in fields
    ]
    return pages.mapInArrow(
        parse_batches, StructType([*pages.drop("html").schema, *array_fields])
    )


def extract_page_links(result_pages: DataFrame) -> DataFrame:
    """Drop `html` and return one row per distinct offer link (`website`) on each page."""
    parsed_df = extract_fields(result_pages.filter(all_not_null("html")), [LINKS_FIELD])
    return parsed_df.withColumn("website", F.explode(F.array_distinct("links"))).drop(
        "links"
    )


def offer_fields(
    offer_pages: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Replace `html` with the page's `id` and the fields in `names`, or all fields by default."""
    selected_fields = [
        field for field in OFFER_FIELDS if names is None or field.name in names
    ]
    parsed_df = extract_fields(offer_pages, [OFFER_IDS_FIELD, *selected_fields])
    first_id = F.nullif(F.get("ids", 0), F.lit(""))
    return parsed_df.withColumn("ids", first_id).withColumnRenamed("ids", "id")


def explode_offer_attributes(fields_df: DataFrame) -> DataFrame:
    """Return `crawl_date`, `id`, `list_name`, `page_label` and `value` for each offer list item."""
    items_by_list = F.map_from_arrays(
        F.lit(list(ITEM_LISTS)), F.array(*ITEM_LISTS.values())
    )
    return (
        fields_df.filter(all_not_null("id"))
        .select(
            "crawl_date", "id", F.explode(items_by_list).alias("list_name", "items")
        )
        .withColumn("item", F.explode("items"))
        .withColumns(split_label_and_value("item"))
        .drop("items", "item")
    )
