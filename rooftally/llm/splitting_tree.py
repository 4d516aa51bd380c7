"""Allocate per-source block quotas to shards as a full shuffle would, without shuffling the blocks.

The root of a binary tree holds all shards and each source's quota. Each node gives its left child a
proportional share of the blocks, and samples how many come from each source from the multivariate
hypergeometric distribution. Every quota is therefore met exactly, and shard totals differ by at
most one block. Each row is one node, storing an offset and a count for each source with blocks in it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.operators.frames import spread_by

LEVELS_PER_STAGE = 4


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split the `quota` of each `source_no` into ranges, one for each `shard` that draws from it.

    A range is `count` draws starting at index `first`. A source's ranges cover its quota exactly once.
    """
    full_range = _make_range_struct(F.col("source_no"), F.lit(0), F.col("quota"))
    root_df = quotas.filter(F.col("quota") > 0).agg(
        F.sort_array(F.collect_list(full_range)).alias("parts")
    )
    nodes_df = root_df.withColumns({"shard": F.lit(0), "shards": F.lit(shards)})

    left_shards = F.ceil(F.col("shards") / 2).cast("int")
    total = F.aggregate("parts", _to_bigint(0), lambda acc, part: acc + part["count"])
    # The first shards of a node each take one extra block from the remainder.
    remainder = total % F.col("shards")
    left_total = _to_bigint(
        (total - remainder) / F.col("shards")
    ) * left_shards + F.least(remainder, left_shards)
    left_counts = _sample_multivariate_hypergeometric(
        total, left_total, F.xxhash64(F.lit(seed), "shard", "shards")
    )

    def make_left_range(part: Column, left_count: Column) -> Column:
        return _make_range_struct(part["source_no"], part["first"], left_count)

    def make_right_range(part: Column, left_count: Column) -> Column:
        return _make_range_struct(
            part["source_no"], part["first"] + left_count, part["count"] - left_count
        )

    def make_child(make_range, first_shard: Column, num_shards: Column) -> Column:
        parts = F.filter(
            F.zip_with("parts", "drawn", make_range), lambda part: part["count"] > 0
        )
        return F.struct(
            parts.alias("parts"), first_shard.alias("shard"), num_shards.alias("shards")
        )

    children = F.array(
        make_child(make_left_range, F.col("shard"), left_shards),
        make_child(
            make_right_range,
            F.col("shard") + left_shards,
            F.col("shards") - left_shards,
        ),
    )
    for level in range((shards - 1).bit_length()):
        if level and level % LEVELS_PER_STAGE == 0:
            nodes_df = spread_by(nodes_df, "shard")
        nodes_df = nodes_df.withColumn("drawn", left_counts).select(F.inline(children))
        nodes_df = nodes_df.filter(F.size("parts") > 0)
    return nodes_df.select("shard", F.inline("parts"))


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the `successes` in a `population` appear in `draws` without replacement.

    Uses the Gumbel-max trick: log-probabilities are computed from the ratio of consecutive outcomes,
    and the sample is the outcome with the highest log-probability plus Gumbel noise. Outcomes more
    than 5 * sqrt(min(successes, draws)) from the mean are skipped; by Hoeffding's bound their
    probability is below 1e-21.
    """
    mean = successes / population * draws
    max_deviation = 5 * F.sqrt(F.least(successes, draws))
    lower_bound = F.greatest(
        F.lit(0), draws - (population - successes), F.floor(mean - max_deviation)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + max_deviation))

    def make_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        best = F.struct(score.alias("score"), outcome.alias("outcome"))
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def score_outcome(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        numerator = (successes - outcome) / (outcome + 1) * (draws - outcome)
        ratio = numerator / (population - successes - draws + outcome + 1)
        log_weight = acc["log_weight"]
        candidate = make_state(
            log_weight + F.log(ratio), log_weight - F.log(-F.log(uniform)), outcome
        )
        return candidate.withField("best", F.greatest(acc["best"], candidate["best"]))

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), _to_bigint(0))
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, score_outcome
    )["best"]["outcome"]


def _sample_multivariate_hypergeometric(
    total: Column, draws: Column, seed: Column
) -> Column:
    """Sample a draw count for each of a node's `parts`, conditioned on the preceding counts."""

    def make_state(
        population: Column, remaining_draws: Column, counts: Column
    ) -> Column:
        return F.struct(
            population.alias("pool"),
            remaining_draws.alias("wanted"),
            counts.alias("drawn"),
        )

    def sample_part(acc: Column, part: Column) -> Column:
        population = acc["pool"]
        remaining_draws = acc["wanted"]
        counts = acc["drawn"]
        count = sample_hypergeometric(
            population,
            part["count"],
            remaining_draws,
            F.xxhash64(seed, part["source_no"]),
        )
        return F.transform(
            F.array(count),
            lambda n: make_state(
                population - part["count"],
                remaining_draws - n,
                F.concat(counts, F.array(n)),
            ),
        )[0]

    return F.aggregate(
        "parts", make_state(total, draws, F.array().cast("array<bigint>")), sample_part
    )["drawn"]


def _make_range_struct(source_no: Column, start: Column, count: Column) -> Column:
    return F.struct(
        source_no.alias("source_no"),
        _to_bigint(start).alias("first"),
        count.alias("count"),
    )


def _to_bigint(value: Column | int) -> Column:
    return F.lit(value).cast("bigint")
