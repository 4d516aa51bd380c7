"""Filter apartments by a buyer's rules and rank them by ascending price per square metre."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import week_start
from rooftally.functions.listing import floors_below_top, living_area, price_per_sqm
from rooftally.functions.logic import all_of, count_true, holds, all_not_null
from rooftally.operators.frames import build_aggregate_report
from rooftally.operators.joins import skew_join
from rooftally.operators.ranking import (
    ascending,
    add_row_numbers,
    top_rows,
    top_rows_per_group,
)

# URL keywords that identify offers outside the city.
SUBURBS = ("baciu", "apahida", "floresti", "becas", "exterior", "sopor", "sannicoara")
SHORTLIST_LENGTH = 10
DETAIL_COLUMNS = (
    "compartments",
    "floor",
    "bathrooms",
    "usable_area",
    "construction_year",
    "total_price",
)


def build_rule_conditions(get_rule: Callable[[str], Column]) -> dict[str, Column]:
    """Build the six filter conditions by name. `get_rule` maps a `BuyerRules` field to its value.

    A null rule value disables the rule. Otherwise, a missing offer value makes the condition null.
    """
    blocked_words = F.array_compact(get_rule("blocked_words").cast("array<string>"))
    is_blocked = F.exists(blocked_words, lambda word: F.col("website").contains(word))
    return {
        "area": get_rule("area_over").isNull()
        | (living_area() > get_rule("area_over")),
        "year": get_rule("built_after").isNull()
        | (F.col("construction_year") > get_rule("built_after")),
        "parking": ~get_rule("needs_parking") | F.isnotnull("parking_spots"),
        "price": get_rule("price_under").isNull()
        | (F.col("total_price") < get_rule("price_under")),
        "floor": get_rule("position_under").isNull()
        | (floors_below_top() < get_rule("position_under")),
        "place": get_rule("blocked_words").isNull() | ~is_blocked,
    }


@dataclass(frozen=True)
class BuyerRules:
    """A buyer's filter criteria.

    Bounds are exclusive and `None` disables a rule. `position_under` counts floors below the top.
    """

    area_over: float | None = 60
    built_after: float | None = 2010
    needs_parking: bool = True
    price_under: float | None = 100_000
    position_under: float | None = 3
    blocked_words: tuple[str, ...] = SUBURBS

    def conditions(self) -> dict[str, Column]:
        rule_values = vars(self) | {"blocked_words": list(self.blocked_words)}
        return build_rule_conditions(lambda name: F.lit(rule_values[name]))

    def are_met(self) -> Column:
        return all_of(self.conditions().values())


def join_live_links(
    snapshot: DataFrame, links: DataFrame, how: str = "left", is_stored: bool = False
) -> DataFrame:
    """Deduplicate the snapshot and join it to today's links on `id`, replacing `website`.

    Offline offers get a null `website`, or are dropped if `how` is `inner`. Set `is_stored` if the
    links are already materialized, so the skew join can measure them without doing so again.
    """
    deduplicated = snapshot.drop("website").distinct()
    return skew_join(
        deduplicated, links.select("id", "website").dropna(), ["id"], how, is_stored
    )


def filter_eligible_offers(
    snapshot: DataFrame, links: DataFrame, rules: BuyerRules, is_stored: bool = False
) -> DataFrame:
    """Return the live offers that satisfy `rules`.

    Pass a raw snapshot: after imputation, every row passes the parking rule.
    """
    conditions = rules.conditions()
    is_in_city = conditions.pop("place")
    candidates = snapshot.withColumn("usable_area", living_area()).filter(
        all_of(conditions.values())
    )
    return select_report_columns(
        join_live_links(candidates, links, "inner", is_stored).filter(is_in_city)
    )


def select_report_columns(offers: DataFrame) -> DataFrame:
    return offers.select(
        "id", *DETAIL_COLUMNS, price_per_sqm().alias("price_per_sqm"), "website"
    )


def rank_offers(offers: DataFrame, top_n: int | None = None) -> DataFrame:
    """Rank offers by ascending price per square metre, optionally keeping the first `top_n`."""
    sort_order = ascending("price_per_sqm", "id", "website", *DETAIL_COLUMNS)
    if top_n is None:
        return add_row_numbers(offers, sort_order)
    return top_rows(offers, sort_order, top_n).withColumn(
        "rank_no", F.col("rank_no").cast("bigint")
    )


def weekly_shortlists(
    history: DataFrame, rules: BuyerRules, top_n: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Return the shortlist for each week, including each offer's rank in the previous week."""
    weekly_prices = (
        history.filter(all_not_null("id", "snapshot_date"))
        .filter(rules.are_met())
        .groupBy(week_start("snapshot_date").alias("week_start"), "id")
        .agg(F.min(price_per_sqm(living_area())).alias("price_per_sqm"))
    )
    shortlists = top_rows_per_group(
        weekly_prices, ["week_start"], ascending("price_per_sqm", "id"), top_n
    )
    previous_week = (
        Window.partitionBy("id").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    )
    previous_rank = F.min("rank_no").over(previous_week).alias("previous_rank_no")
    return shortlists.select(
        "week_start", "rank_no", "id", "price_per_sqm", previous_rank
    )


def build_rule_funnel(snapshot: DataFrame, rules: BuyerRules) -> DataFrame:
    """For each rule, count the rows that pass it, pass all rules up to it, and fail only it."""
    rule_results = snapshot.select(
        [holds(cond).alias(name) for name, cond in rules.conditions().items()]
    )
    pass_flags = [F.col(name) for name in rule_results.columns]
    fails_exactly_one = count_true(pass_flags) == len(pass_flags) - 1
    report_rows = (
        {
            "rule_no": rule_no,
            "rule_name": name,
            "rows_passing": F.count_if(name),
            "rows_left": F.count_if(all_of(pass_flags[:rule_no])),
            "rows_failing_alone": F.count_if(fails_exactly_one & ~F.col(name)),
        }
        for rule_no, name in enumerate(rule_results.columns, start=1)
    )
    return build_aggregate_report(rule_results, report_rows)
