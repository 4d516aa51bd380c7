"""Recode, rank and infer the layout, comfort grade and building type columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.logic import map_lookup
from rooftally.functions.text import contains_any, trim_white_space
from rooftally.schema import APARTMENT_BLOCK, VILLA

# Layouts and comfort grades, ordered best first. The detailed scale has a separate `circular` level.
COMFORT_LEVELS = ("lux", "1", "2", "3")
LAYOUT_LEVELS = ("decomandat", "semidecomandat", "nedecomandat")
DETAILED_LAYOUT_LEVELS = ("decomandat", "circular", "semidecomandat", "nedecomandat")
LAYOUT_SYNONYMS = {"vagon": "nedecomandat", "circular": "semidecomandat"}
DETAILED_LAYOUT_SYNONYMS = {"vagon": "nedecomandat"}
LEVELS = {"compartments": LAYOUT_LEVELS, "comfort": COMFORT_LEVELS}
DETAILED_LEVELS = {"compartments": DETAILED_LAYOUT_LEVELS, "comfort": COMFORT_LEVELS}

# Mappings for imputing the layout from the comfort grade, and vice versa.
COMFORT_TO_LAYOUT = {
    "lux": "decomandat",
    "1": "decomandat",
    "2": "semidecomandat",
    "3": "nedecomandat",
}
LAYOUT_TO_COMFORT = {"decomandat": "1", "semidecomandat": "2", "nedecomandat": "3"}

# Title keywords for the old districts, where most flats are in villas, and a known false positive.
OLD_DISTRICT_KEYWORDS = ("horea", "central", "centru", "andrei muresanu", "gruia")
OLD_DISTRICT_EXCLUDED_KEYWORD = "semicentral"
VILLA_KEYWORDS = ("casa / vila", "casa/vila")
MAX_VILLA_YEAR = 1970


def recode_layouts(
    df: DataFrame, synonyms: Mapping[str, str] = LAYOUT_SYNONYMS
) -> DataFrame:
    return df.replace(dict(synonyms), subset=["compartments"])


def normalize_categories(df: DataFrame) -> DataFrame:
    """Trim the layout and comfort columns, and map layout synonyms to their canonical names."""
    return recode_layouts(
        df.withColumns({name: trim_white_space(name) for name in LEVELS})
    )


def cross_fill_categories(df: DataFrame) -> DataFrame:
    """Fill a missing layout from the comfort grade, and a missing grade from the layout."""
    layout = F.col("compartments")
    comfort = F.col("comfort")
    return df.withColumns(
        {
            "compartments": F.coalesce(layout, map_lookup(comfort, COMFORT_TO_LAYOUT)),
            "comfort": F.coalesce(comfort, map_lookup(layout, LAYOUT_TO_COMFORT)),
        }
    )


def level_rank(value: Column, levels: Sequence[str]) -> Column:
    return map_lookup(
        value, {level: rank for rank, level in enumerate(levels, start=1)}
    )


def rank_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]] = LEVELS
) -> DataFrame:
    """Add `<column>_rank` for each ordinal column. Values not in its levels become null."""
    column_exprs = {}
    for name, ordered_levels in levels.items():
        column_exprs[name] = F.when(F.col(name).isin(*ordered_levels), F.col(name))
        column_exprs[f"{name}_rank"] = level_rank(F.col(name), ordered_levels)
    return df.withColumns(column_exprs)


def is_in_old_district() -> Column:
    title = F.lower("title")
    return contains_any(title, OLD_DISTRICT_KEYWORDS) & ~title.contains(
        OLD_DISTRICT_EXCLUDED_KEYWORD
    )


def label_central_villas(df: DataFrame, only_matches: bool = False) -> DataFrame:
    """Label a flat as a villa if its type and year are null and its title names an old district.

    If `only_matches` is set, return only the labelled rows.
    """
    is_match = (
        F.isnull("building_type") & F.isnull("construction_year") & is_in_old_district()
    )
    selected_df = df.filter(is_match) if only_matches else df
    return selected_df.withColumn(
        "building_type", F.coalesce("building_type", F.when(is_match, VILLA))
    )


def infer_building_types(df: DataFrame) -> DataFrame:
    """Fill a missing building type using the first matching rule, and record it in `rule_no`."""
    title = F.lower("title")
    rules = (
        (1, F.col("construction_year") > MAX_VILLA_YEAR, APARTMENT_BLOCK),
        (2, is_in_old_district(), VILLA),
        (3, title.contains(APARTMENT_BLOCK), APARTMENT_BLOCK),
        (3, contains_any(title, VILLA_KEYWORDS), VILLA),
        (4, title.contains("penthouse"), APARTMENT_BLOCK),
    )
    inferred_types = (
        F.when(condition, building_type) for _, condition, building_type in rules
    )
    rule_no = F.coalesce(*(F.when(condition, number) for number, condition, _ in rules))
    return df.withColumns(
        {
            "building_type": F.coalesce("building_type", *inferred_types),
            "rule_no": F.when(F.isnull("building_type"), rule_no),
        }
    )
