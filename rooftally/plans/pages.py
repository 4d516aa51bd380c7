"""Jobs that derive links, the fetch backlog, raw fields and snapshots from crawled pages."""

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators.assembly import assemble_snapshot, extract_linked_offers
from rooftally.operators.crawl import find_fetch_backlog, extract_offer_links
from rooftally.operators.extraction import offer_fields
from rooftally.operators.page_checks import find_attribute_conflicts
from rooftally.operators.redesign import recover_offers, extract_redesigned_offers
from rooftally.schema import PROPERTY_KINDS, PropertyKind
from rooftally.sources.scratch import materialize
from rooftally.sources.snapshots import CsvSnapshotStore
from rooftally.sources.stored_table import store, overwrite_partitions
from rooftally.sources.tables import read_table


@dataclass(frozen=True)
class Crawls:
    """The crawl tables in `data_dir`, with captures optionally filtered to a single crawl `day`."""

    spark: SparkSession
    data_dir: str
    day: dt.date | None = None

    @cached_property
    def searches(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "searches")

    @cached_property
    def page_labels(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "page_labels")

    @cached_property
    def result_pages(self) -> DataFrame:
        return self._captures("result_pages")

    @cached_property
    def offer_pages(self) -> DataFrame:
        return self._captures("offer_pages")

    def dates(self) -> list[dt.date]:
        """Return the distinct crawl dates of the offer pages, oldest first."""
        return sorted(
            row[0] for row in self.offer_pages.select("crawl_date").distinct().collect()
        )

    def links(self, kind: PropertyKind | None = None) -> DataFrame:
        searches = (
            self.searches.filter(F.col("kind") == kind.name) if kind else self.searches
        )
        return extract_offer_links(searches, self.result_pages)

    def snapshots(self, kind: PropertyKind) -> DataFrame:
        """Build and materialize the snapshot of `kind` for each crawl."""
        links = materialize(self.links(kind))
        offers = extract_linked_offers(self.offer_pages, links)
        return materialize(assemble_snapshot(offers, links, self.page_labels, kind))

    def _captures(self, table_name: str) -> DataFrame:
        pages = read_table(self.spark, self.data_dir, table_name, spread=True)
        return pages.filter(F.col("crawl_date") == self.day) if self.day else pages


def collect_links(crawls: Crawls, output: str) -> DataFrame:
    """Write the offer links partitioned by crawl date and kind, and return the full table."""
    return overwrite_partitions(
        crawls.links(), f"{output}/links", ["crawl_date", "kind"]
    )


def write_fetch_list(crawls: Crawls, output: str) -> DataFrame:
    """Write the links that the crawler still has to fetch."""
    return store(
        find_fetch_backlog(crawls.links(), crawls.offer_pages), f"{output}/fetch_list"
    )


def extract_offer_pages(crawls: Crawls, output: str) -> DataFrame:
    """Write each capture's raw fields partitioned by crawl date, and return the full table.

    Captures are deduplicated after parsing, which keeps the HTML out of the shuffle.
    """
    fields = offer_fields(
        crawls.offer_pages.select("capture_id", "crawl_date", "html")
    ).distinct()
    return overwrite_partitions(fields, f"{output}/offer_fields", ["crawl_date"])


def build_snapshots(
    crawls: Crawls, kind: PropertyKind, output: str, strict: bool = False
) -> DataFrame:
    """Build a snapshot of `kind` for each crawl, publish it as CSV and return the new rows.

    With `strict`, conflicting values for a label raise `DataError`; otherwise the minimum is used.
    """
    if strict:
        find_attribute_conflicts(crawls.offer_pages, strict=True)
    snapshots = crawls.snapshots(kind)
    CsvSnapshotStore(crawls.spark, f"{output}/csv", kind).write(snapshots, crawls.day)
    return snapshots


def recover_redesigned(crawls: Crawls, output: str) -> DataFrame:
    """Recover the offers missing from the snapshots because of the new page layout.

    The output is partitioned by kind and date. Attributes are filled from earlier snapshots, so
    `crawls` should not be limited to one day.
    """
    links = materialize(crawls.links())
    offers = extract_linked_offers(crawls.offer_pages, links)
    labels = crawls.page_labels
    snapshots = {
        kind: assemble_snapshot(offers, links, labels, kind)
        for kind in PROPERTY_KINDS.values()
    }
    recovered = recover_offers(
        extract_redesigned_offers(crawls.offer_pages, links), snapshots
    )
    return store(recovered, f"{output}/recovered_offers", ["kind", "snapshot_date"])
