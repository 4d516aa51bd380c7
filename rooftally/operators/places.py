"""Geospatial analysis of offers: nearest comparables, suburb blocklist misses and villa zones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.listing import (
    has_price_and_area,
    compute_grid_cell,
    project_to_metres,
    price_per_sqm,
)
from rooftally.functions.logic import all_not_null
from rooftally.functions.text import contains_any, trim_white_space
from rooftally.operators.components import label_components
from rooftally.operators.joins import skew_join
from rooftally.operators.neighbours import find_nearest_neighbours
from rooftally.operators.ranking import first_row_per_group
from rooftally.operators.shortlist import SUBURBS
from rooftally.schema import APARTMENT_BLOCK, VILLA
from rooftally.sources.scratch import materialize

CELL_KEY = ["cell_y", "cell_x"]
# Adjacency is symmetric, so four of a cell's eight neighbours are enough to cover every edge.
FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_nearest_comparables(
    snapshot: DataFrame, k: int = 5, radius_m: float = 1000
) -> DataFrame:
    """Find each offer's `k` nearest neighbours with the same room count, with price ratios."""
    valid_df = (
        snapshot.filter(has_price_and_area())
        .select(
            "id",
            price_per_sqm().alias("price_per_sqm"),
            "latitude",
            "longitude",
            "rooms",
        )
        .dropna()
    )
    offers = first_row_per_group(
        valid_df, ["id"], ["price_per_sqm", "latitude", "longitude", "rooms"]
    )
    offers = offers.withColumns(project_to_metres()).drop("latitude", "longitude")
    return find_nearest_neighbours(offers, ["rooms"], ["y", "x"], k, radius_m).select(
        "id",
        "rank_no",
        F.col("neighbour.id").alias("comparable_id"),
        F.col("distance").alias("distance_m"),
        F.try_divide("price_per_sqm", "neighbour.price_per_sqm").alias("price_ratio"),
    )


def find_underpriced_offers(
    comparables: DataFrame, min_discount: float = 0.15, min_comparables: int = 3
) -> DataFrame:
    """Return offers whose median discount to their comparables is at least `min_discount`.

    `comparables` is the output of `find_nearest_comparables`. Comparing locally controls for
    location, whereas a citywide ranking by price per square metre mostly finds cheap districts.
    """
    discount = (1 - F.median("price_ratio")).alias("discount")
    return (
        comparables.groupBy("id")
        .agg(
            F.count("*").alias("comparables"),
            F.max("distance_m").alias("within_m"),
            discount,
        )
        .filter(
            (F.col("comparables") >= min_comparables)
            & (F.col("discount") >= min_discount)
        )
    )


def find_suburb_blocklist_misses(
    history: DataFrame,
    blocked_words: Sequence[str] = SUBURBS,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Return offers that pass the URL blocklist in grid cells where most offers are blocked."""
    valid_df = history.filter(all_not_null("id", "website", "latitude", "longitude"))
    offer_cells = materialize(
        valid_df.withColumns(compute_grid_cell(cells_per_degree))
        .groupBy("id", *CELL_KEY)
        .agg(
            F.bool_or(contains_any(F.col("website"), blocked_words)).alias("is_blocked")
        )
    )
    blocked_ids = offer_cells.filter("is_blocked").select("id").distinct()
    allowed_offers = skew_join(offer_cells, blocked_ids, ["id"], "left_anti").drop(
        "is_blocked"
    )
    suburb_cells = (
        offer_cells.groupBy(CELL_KEY)
        .agg(F.count("*").alias("cell_offers"))
        .join(allowed_offers.groupBy(CELL_KEY).count(), CELL_KEY)
        .withColumn("blocked_offers", F.col("cell_offers") - F.col("count"))
        .drop("count")
        .filter(2 * F.col("blocked_offers") > F.col("cell_offers"))
    )
    return skew_join(allowed_offers, suburb_cells, CELL_KEY).select(
        "id", *suburb_cells.columns
    )


def find_villa_zones(
    history: DataFrame, min_villa_share: float = 0.25, cells_per_degree: int = 500
) -> DataFrame:
    """Return grid cells where the share of apartments in villas is at least `min_villa_share`.

    Each connected component of adjacent cells forms one zone.
    """
    building_type = trim_white_space("building_type")
    cells = materialize(
        history.filter(all_not_null("id", "latitude", "longitude"))
        .filter(building_type.isin(VILLA, APARTMENT_BLOCK))
        .withColumns(compute_grid_cell(cells_per_degree))
        .groupBy("id", *CELL_KEY)
        .agg(F.bool_or(building_type == VILLA).alias("is_villa"))
        .groupBy(CELL_KEY)
        .agg(F.count("*").alias("offers"), F.count_if("is_villa").alias("villa_offers"))
        .filter(F.col("villa_offers") / F.col("offers") >= min_villa_share)
        .withColumn("node", _cell_id(0, 0))
    )
    neighbour_id = F.explode(
        F.array(*(_cell_id(*offset) for offset in FORWARD_NEIGHBOUR_OFFSETS))
    )
    edges = cells.select(F.col("node").alias("other"), neighbour_id.alias("node"))
    components = label_components(
        cells, edges.join(cells, "node", "left_semi"), F.struct(*CELL_KEY)
    )
    return components.select(
        *CELL_KEY,
        "offers",
        "villa_offers",
        F.col("group_label.cell_y").alias("zone_y"),
        F.col("group_label.cell_x").alias("zone_x"),
        F.col("group_size").alias("zone_cells"),
    )


def _cell_id(dy: int, dx: int) -> Column:
    return F.concat_ws(
        " ", F.try_add("cell_y", F.lit(dy)), F.try_add("cell_x", F.lit(dx))
    )
