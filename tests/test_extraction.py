"""Tests for HTML field extraction. All pages are synthetic."""

from unittest import mock

import pyarrow as pa
import pytest

from rooftally.functions.markup import PageField, SelectorStep
from rooftally.operators.extraction import extract_fields
from rooftally.sources.tables import create_small_df
from tests.support import assert_rows_equal, measure_peak_memory

ITEMS_FIELD = PageField("items", [SelectorStep("ul"), SelectorStep("li")])
PAGES_SCHEMA = "url string, html string"


@pytest.mark.parametrize("count, length", [(10_000, 8), (200, 5000)])
def test_worker_peak_memory_is_bounded(spark, count, length):
    pages_df = create_small_df(spark, [], PAGES_SCHEMA)
    with mock.patch.object(type(pages_df), "mapInArrow") as mock_map_in_arrow:
        extract_fields(pages_df, [ITEMS_FIELD])
    extract = mock_map_in_arrow.call_args.args[0]
    html = "<ul>" + ("<li>" + "x" * length) * 10
    batch = pa.record_batch({"url": ["a"] * count, "html": [html] * count})

    def extract_all():
        assert (
            sum(
                len(output_batch["items"].flatten())
                for output_batch in extract(iter([batch]))
            )
            == 10 * count
        )

    assert measure_peak_memory(extract_all) < 3_000_000


def test_extracted_values_align_with_pages_of_any_size(spark):
    items_by_url = {
        f"page {n}": [str(n) * (100_000 if n == 300 else 1)] * (n % 7)
        for n in range(700)
    }
    rows = [
        (url, "<li>".join(["<ul>", *values]) if values else None)
        for url, values in items_by_url.items()
    ]
    pages_df = create_small_df(spark, rows, PAGES_SCHEMA).coalesce(1)
    assert_rows_equal(extract_fields(pages_df, [ITEMS_FIELD]), items_by_url.items())
    assert_rows_equal(
        extract_fields(pages_df.select("html"), [ITEMS_FIELD]),
        zip(items_by_url.values()),
    )
