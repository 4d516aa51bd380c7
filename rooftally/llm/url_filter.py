"""Classify URLs against host and path allowlists and blocklists using equi-joins.

Each URL is expanded into the lookup expressions a rule could match: a host suffix plus a path
prefix. These are first joined to the rules on the first four bytes of their digests, which keeps
the lookup table small even for long lists. Only the candidates are then joined on the full digest.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.batches import columns_except
from rooftally.operators.frames import with_column_no_pushdown
from rooftally.operators.joins import skew_join
from rooftally.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
PREFIX_BYTES = 4
URL_KEY_COLUMNS = ["host", "path"]


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` for each `url`, overwriting columns with those names.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    runs from there to the next `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has the columns `host`, `path` and `verdict`. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. A null rule path is treated as empty and matches
    every path. The longest rule takes precedence, with ties going to blocking rules and then to the
    longer host. If no rule matches, `rule` is null and the verdict is `default`. Rules with a null
    host or an unknown verdict are ignored. Every row of `pages` is returned exactly once, even with
    duplicate rows or rules, so empty input returns no rows.
    """
    host = _lower_ascii(_extract_url_part(1)).alias("host")
    path = _extract_url_part(2).alias("path")
    passthrough = F.struct(
        *columns_except(pages, *URL_KEY_COLUMNS, "rule", "verdict")
    ).alias("row")
    parsed_df = pages.select(passthrough, host, path)
    best_rules_df = _find_best_matching_rules(
        parsed_df.select(URL_KEY_COLUMNS).distinct(), rules
    )
    classified_df = skew_join(
        parsed_df, best_rules_df, URL_KEY_COLUMNS, "left", cheap_rows=True
    )
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return classified_df.select("row.*", *URL_KEY_COLUMNS, "rule", verdict)


def drop_blocked_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows of `pages` that `classify_urls` allows, unchanged."""
    classified_df = classify_urls(
        pages.select("url", F.struct("*").alias("page")), rules, default
    )
    return classified_df.filter(F.col("verdict") == ALLOW).select("page.*")


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each distinct URL with a match."""
    rules = materialize(
        rules.filter(F.isnotnull("host") & F.col("verdict").isin(ALLOW, BLOCK))
        .select(_lower_ascii(F.col("host")).alias("host"), "path", "verdict")
        .fillna({"path": ""})
        .distinct()
    )
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule).alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    rule_digests_df = rules.select(
        _digest("host", "path").alias("digest"), precedence.alias("precedence")
    )

    prefix = F.substring("digest", 1, PREFIX_BYTES).alias("prefix")
    expressions_df = _build_lookup_expressions(urls, rules).select("*", prefix)
    rule_prefixes_df = rule_digests_df.select(prefix).distinct()
    candidates_df = skew_join(
        expressions_df, rule_prefixes_df, ["prefix"], "left_semi"
    ).drop("prefix")
    matches_df = skew_join(candidates_df, rule_digests_df, ["digest"])
    best_matches_df = matches_df.groupBy(URL_KEY_COLUMNS).agg(
        F.max("precedence").alias("won")
    )
    return best_matches_df.select(*URL_KEY_COLUMNS, "won.rule", "won.verdict")


def _build_lookup_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each URL into one `digest` per host suffix and path prefix that could match a rule.

    Only host label counts and path lengths that occur in the rules are used, so the number of
    expressions per URL is bounded by the longest rule, regardless of the URL's length.
    """
    path_length = F.length("path")
    is_directory = F.col("path").endswith("/")
    label_counts, directory_lengths, other_lengths = (
        F.lit(values).cast("array<int>")
        for values in rules.agg(
            F.collect_set(F.size(F.split("host", r"\."))),
            F.collect_set(F.when(is_directory, path_length)),
            F.collect_set(F.when(~is_directory, path_length)),
        ).first()
    )
    path = F.col("path")
    host_suffixes = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", "host", F.lit("."), -count),
    )
    prefix_lengths = F.concat(
        F.filter(
            directory_lengths, lambda length: path.substr(length, F.lit(1)) == "/"
        ),
        F.filter(other_lengths, lambda length: length <= path_length),
    )
    exploded_df = urls.withColumn("suffix", F.explode(F.array_distinct(host_suffixes)))
    exploded_df = exploded_df.withColumn(
        "cut", F.explode(F.array_distinct(prefix_lengths))
    )
    hashed_df = with_column_no_pushdown(
        exploded_df, "digest", _digest("suffix", F.left("path", "cut"))
    )
    return hashed_df.drop("suffix", "cut")


def _digest(host: Column | str, path: Column | str) -> Column:
    """Hash a host and path. The `#` separator is unambiguous because neither URL part contains it."""
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _extract_url_part(group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce("url", F.lit("")), HOST_AND_PATH_PATTERN, group_index
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
