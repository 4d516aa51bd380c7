"""Build shortlists for many buyers at once without cross joining offers and buyers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.listing import living_area, price_per_sqm
from rooftally.functions.logic import all_of, count_true, holds, all_not_null
from rooftally.operators.joins import skew_join
from rooftally.operators.ranking import top_rows_per_group
from rooftally.operators.shortlist import SHORTLIST_LENGTH, build_rule_conditions

# Bucket boundaries that divide offers into grid cells. They affect performance, never the result.
AREA_SPLITS = (40, 50, 60, 70, 90, 120)
YEAR_SPLITS = (1950, 1990, 2010, 2018)
PRICE_SPLITS = (50_000, 75_000, 100_000, 150_000, 250_000)
CELL_KEY = ["area_band", "year_band", "price_band"]
TOP_OFFERS_PER_LOCATION = 5


def buyer_shortlists(
    snapshot: DataFrame, buyer_rules: DataFrame, top_n: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Return the `top_n` cheapest offers per square metre that match each buyer's rules.

    Each offer is joined only to buyers whose limits overlap its grid cell. A first pass over the
    cheapest offers in each cell finds a cutoff price at which a buyer's shortlist is already full.
    More expensive offers cannot qualify, so the full pass shuffles few rows per buyer. A buyer whose
    first-pass shortlist is not full has no cutoff and is matched with every eligible offer.
    """
    offers = (
        snapshot.filter(all_not_null("id", "total_price"))
        .filter(living_area() > 0)
        .withColumns(
            {
                "price_per_sqm": price_per_sqm(living_area()),
                "area_band": _bucketize(living_area(), AREA_SPLITS),
                "year_band": _bucketize(F.col("construction_year"), YEAR_SPLITS),
                "price_band": _bucketize(F.col("total_price"), PRICE_SPLITS),
            }
        )
    )
    cheapest_offers = top_rows_per_group(
        offers, CELL_KEY, ["price_per_sqm"], TOP_OFFERS_PER_LOCATION * top_n
    )
    rules_without_cutoff = buyer_rules.withColumn("cutoff", F.lit(None).cast("double"))
    cutoffs = (
        _build_shortlists(cheapest_offers, rules_without_cutoff, top_n)
        .filter(F.col("rank_no") == top_n)
        .select("buyer_id", F.col("price_per_sqm").alias("cutoff"))
    )
    return _build_shortlists(
        offers, buyer_rules.join(cutoffs, "buyer_id", "left"), top_n
    )


def _build_shortlists(offers: DataFrame, buyers: DataFrame, top_n: int) -> DataFrame:
    is_within_cutoff = F.isnull("cutoff") | (F.col("price_per_sqm") <= F.col("cutoff"))
    matches = (
        skew_join(offers, _explode_candidate_cells(buyers), CELL_KEY)
        .filter(all_of([is_within_cutoff, *build_rule_conditions(F.col).values()]))
        .groupBy("buyer_id", "id")
        .agg(F.min("price_per_sqm").alias("price_per_sqm"))
    )
    shortlists = top_rows_per_group(
        matches, ["buyer_id"], ["price_per_sqm", "id"], top_n
    )
    return shortlists.select("buyer_id", "rank_no", "id", "price_per_sqm")


def _explode_candidate_cells(buyers: DataFrame) -> DataFrame:
    budget = F.coalesce("price_under", F.lit(float("inf")))
    bucket_ranges = {
        "area_band": F.sequence(
            _bucketize(F.col("area_over"), AREA_SPLITS), F.lit(len(AREA_SPLITS))
        ),
        "year_band": F.sequence(
            _bucketize(F.col("built_after"), YEAR_SPLITS), F.lit(len(YEAR_SPLITS))
        ),
        "price_band": F.sequence(F.lit(0), _bucketize(budget, PRICE_SPLITS)),
    }
    for name, buckets in bucket_ranges.items():
        buyers = buyers.withColumn(name, F.explode(buckets))
    return buyers


def _bucketize(value: Column, splits: tuple[int, ...]) -> Column:
    """Return the bucket index: the number of splits at or below `value`. Nulls map to bucket 0."""
    return count_true(holds(value >= split) for split in splits)
