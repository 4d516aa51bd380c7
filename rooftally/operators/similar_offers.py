"""Fuzzy matching of offers from different agents that probably describe the same apartment.

Offers are blocked on a grid over coordinates, area and price, so that any two similar offers share
a cell, and each cell is compared in tiles of bounded size. Large sets of offers for one apartment,
or from one agent, are resolved against a single cell leader, which avoids comparing or emitting
all of their pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import latest_first_sort_key
from rooftally.functions.graphs import count_shared_elements, compute_component_labels
from rooftally.functions.likeness import COMPARISON_COLUMNS, SimilarityRule
from rooftally.functions.listing import (
    METRES_PER_DEGREE_LATITUDE,
    METRES_PER_DEGREE_LONGITUDE,
)
from rooftally.functions.logic import holds, all_not_null
from rooftally.functions.text import distinct_words, first_digit_run
from rooftally.operators.components import label_components
from rooftally.operators.gaps import fill_implied_counts
from rooftally.operators.joins import skew_join
from rooftally.operators.ranking import first_row_per_group
from rooftally.operators.tiles import compare_in_tiles
from rooftally.sources.scratch import materialize

MATCH_COLUMNS = ("rooms", "floor", "latitude", "longitude", "usable_area", "price")
# Cell width in multiples of the tolerance. Per axis, only a quarter of the offers span two cells.
CELL_WIDTH = 4
OFFERS_PER_BLOCK, ELEMENTS_PER_BLOCK = 512, 8192


def match_similar_offers(
    history: DataFrame, agents: DataFrame, likeness: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Cluster similar offers and return `flat_id`, `group_size` and `match_id` for each `id`.

    Each offer is represented by its latest observation with a date, rooms, coordinates and a
    positive area and price; a null floor is treated as the ground floor. `agents` has the columns
    `id` and `agent_id`. Two offers match if they share no known agent and satisfy `likeness`.
    Clusters are the connected components of these matches, and `flat_id` is the smallest id in the
    cluster. `match_id` is a directly matched offer, or null if there is none. Duplicate input rows
    do not affect the result.
    """
    members = _assign_blocking_cells(
        _get_latest_offers(history, likeness), agents, likeness
    )
    leader = F.min_by(
        F.struct(*members.drop("group").columns), F.struct(F.xxhash64("node"), "node")
    )
    leaders = members.groupBy("group").agg(leader.alias("leader"))
    with_leader = skew_join(members, leaders, ["group"], cheap_rows=True)

    # Skip redundant pairs: two offers that match the leader are already connected through it, and
    # two offers from the leader's agent cannot match.
    is_leader = F.col("node") == F.col("leader.node")
    matches_leader = _is_similar_to_leader(likeness)
    has_leader_agent = holds(F.array_contains("agents", F.array_min("leader.agents")))
    role_flags = {
        "is_probe": ~(is_leader | matches_leader),
        "is_target": ~has_leader_agent,
    }
    tile_edges = _compare(with_leader.withColumns(role_flags).drop("leader"), likeness)
    endpoints = (("node", "leader.node"), ("leader.node", "node"))
    edge_structs = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in endpoints
    )
    leader_edges = with_leader.filter(matches_leader & ~is_leader).select(
        F.inline(F.array(*edge_structs))
    )
    edges = materialize(
        tile_edges.unionByName(leader_edges.withColumn("match_id", F.col("other")))
    )

    matches = edges.groupBy("node").agg(F.min("match_id").alias("match_id"))
    nodes = (
        _get_complete_observations(history).select(F.col("id").alias("node")).distinct()
    )
    components = label_components(
        nodes.join(matches, "node", "left"), edges, F.col("node")
    )
    return components.select(
        F.col("node").alias("id"),
        F.col("group_label").alias("flat_id"),
        "group_size",
        "match_id",
    )


def _get_complete_observations(history: DataFrame) -> DataFrame:
    is_complete = all_not_null("id", "snapshot_date", "rooms", "latitude", "longitude")
    valid_df = history.filter(
        is_complete & (F.col("price") > 0) & (F.col("usable_area") > 0)
    )
    return fill_implied_counts(valid_df, ["floor"])


def _get_latest_offers(history: DataFrame, likeness: SimilarityRule) -> DataFrame:
    """Return the latest row per id (`node`), with its title `words` and `COMPARISON_COLUMNS`."""
    building_key = F.xxhash64(
        "construction_year", first_digit_run("height_regime")
    ).alias("building")
    df = _get_complete_observations(history).select(
        "id", "snapshot_date", *MATCH_COLUMNS, building_key, "title"
    )
    offers = materialize(
        first_row_per_group(
            df, ["id"], [latest_first_sort_key("snapshot_date"), *MATCH_COLUMNS]
        ).select(
            F.col("id").alias("node"),
            *MATCH_COLUMNS,
            "building",
            (F.col("latitude") * METRES_PER_DEGREE_LATITUDE).alias("y"),
            (F.col("longitude") * METRES_PER_DEGREE_LONGITUDE).alias("x"),
            distinct_words(F.coalesce("title", F.lit(""))).alias("words"),
        )
    )
    location_key = ["latitude", "longitude"]
    flat_counts = offers.groupBy(location_key).agg(
        F.count_distinct("rooms", "floor").alias("flats")
    )
    placeholders = flat_counts.filter(F.col("flats") >= likeness.placeholder_flats)
    joined = skew_join(offers, placeholders, location_key, "left", cheap_rows=True)
    return joined.withColumn("is_pinned", F.isnull("flats")).select(
        "node", "words", *COMPARISON_COLUMNS
    )


def _assign_blocking_cells(
    offers: DataFrame, agents: DataFrame, likeness: SimilarityRule
) -> DataFrame:
    """Materialize one row per offer and blocking cell (`group`) that could contain a match.

    Offers with real coordinates are paired in one grid. Pairs where either offer has placeholder
    coordinates use a second grid, which is also blocked by building. The `agents` column lists only
    agents that recur within the cell, so it stays short even for an offer listed by every agent.
    """
    building_grid = F.array(F.col("building"))
    grids = F.when(F.col("is_pinned"), F.array_append(building_grid, None)).otherwise(
        building_grid
    )
    assigned = offers.withColumn("grid", F.explode(grids))
    cell_columns = ["grid"]
    for name, position in _grid_positions(likeness).items():
        cell_indices = (
            F.floor((position + offset) / CELL_WIDTH) for offset in (0, 1.001)
        )
        assigned = assigned.withColumn(
            name, F.explode(F.array_distinct(F.array(*cell_indices)))
        )
        cell_columns.append(name)
    assigned = assigned.withColumn("group", F.xxhash64("rooms", "floor", *cell_columns))

    has_candidates = (F.count("*") > 1) & F.bool_or(
        F.isnull("grid") | ~F.col("is_pinned")
    )
    cells = (
        assigned.groupBy("group")
        .agg(has_candidates.alias("is_open"))
        .filter("is_open")
        .select("group")
    )
    members = skew_join(assigned, cells, ["group"], "left_semi", cheap_rows=True)
    members = materialize(members.drop(*cell_columns))

    known_agents = agents.select(F.col("id").alias("node"), "agent_id").dropna()
    member_agents = skew_join(
        known_agents, members.select("node", "group"), ["node"], cheap_rows=True
    )
    member_agents = materialize(member_agents.distinct())
    cell_agent_key = ["group", "agent_id"]
    recurring_agents = (
        member_agents.groupBy(cell_agent_key).count().filter(F.col("count") > 1)
    )
    shared_agents = skew_join(
        member_agents, recurring_agents, cell_agent_key, "left_semi", cheap_rows=True
    )
    agent_lists = shared_agents.groupBy("group", "node").agg(
        F.collect_list("agent_id").alias("agents")
    )
    members = members.join(agent_lists, ["group", "node"], "left")
    return materialize(members.withColumn("agents", F.coalesce("agents", F.array())))


def _grid_positions(likeness: SimilarityRule) -> dict[str, Column]:
    """Return the position on each grid axis, in units of that axis's largest tolerance."""
    max_metres, area_tolerance, price_tolerance = map(
        max, likeness.twin, likeness.candidate
    )
    return {
        "y_cell": F.col("y") / max_metres,
        "x_cell": F.col("x") / max_metres,
        "area_cell": F.log("usable_area") / math.log1p(area_tolerance),
        "price_cell": F.log("price") / math.log1p(price_tolerance),
    }


def _is_similar_to_leader(likeness: SimilarityRule) -> Column:
    offer = {name: F.col(name) for name in COMPARISON_COLUMNS}
    leader = F.col("leader")
    title_words = F.col("words"), F.col("leader.words")
    overlap = F.size(F.array_intersect(*title_words))
    union_size = F.size(F.array_union(*title_words))
    is_similar = likeness.holds(offer, leader, overlap, union_size)
    return holds(is_similar & ~F.arrays_overlap("agents", "leader.agents"))


def _compare(members: DataFrame, likeness: SimilarityRule) -> DataFrame:
    """Compare offers tile by tile and return one row per tile and matched `node`.

    `other` is a node in the same connected component, and `match_id` is the node's smallest direct
    match in the tile.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        probes, targets = (
            np.flatnonzero(tile[role]) for role in ("is_probe", "is_target")
        )
        values = {name: tile[name].to_numpy() for name in COMPARISON_COLUMNS}
        probe_values = {name: column[probes, None] for name, column in values.items()}
        target_values = {name: column[targets] for name, column in values.items()}
        words, agents = (tile[name].combine_chunks() for name in ("words", "agents"))
        sizes = words.value_lengths().to_numpy()
        overlap = count_shared_elements(words, probes, targets)
        is_match = likeness.holds(
            probe_values,
            target_values,
            overlap,
            sizes[probes, None] + sizes[targets] - overlap,
        )
        is_match &= (count_shared_elements(agents, probes, targets) == 0) & (
            probes[:, None] != targets
        )

        src, dst = (
            side[indices]
            for side, indices in zip((probes, targets), np.nonzero(is_match))
        )
        min_match = np.full(len(tile), len(tile))
        np.minimum.at(min_match, np.r_[src, dst], np.r_[dst, src])
        matched = np.flatnonzero(min_match < len(tile))
        labels = compute_component_labels(src, dst, len(tile))
        row_indices = {
            "node": matched,
            "other": labels[matched],
            "match_id": min_match[matched],
        }
        return pa.table(
            {name: tile["node"].take(indices) for name, indices in row_indices.items()}
        )

    element_count = F.size("words") + F.size("agents")
    weight = F.greatest(element_count / ELEMENTS_PER_BLOCK, F.lit(1 / OFFERS_PER_BLOCK))
    return compare_in_tiles(
        members, weight, compare_tile, "node string, other string, match_id string"
    )
