import random

from rooftally.llm import queries, url_filter
from rooftally.llm.url_filter import drop_blocked_urls, classify_urls
from rooftally.queries.sql import get_query_sql
from rooftally.sources.tables import create_small_df
from tests.llm.support import preserves_conflicting_columns, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, collect_column


def make_rules_df(spark, rules):
    return create_small_df(spark, rules, "host string, path string, verdict string")


def test_parses_and_classifies_urls(spark):
    long_path = "/x" * 100_000
    expected = [
        (
            "https://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://example.net/en", "example.net", "/en", "net/", "block"),
        ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("https://example.net?/en/", "example.net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("x://É.org/fr/?u=http://a.net/", "É.org", "/fr/", "org/fr/", "allow"),
        (
            f"ftp://example.com/de{long_path}",
            "example.com",
            f"/de{long_path}",
            "example.com/de/",
            "block",
        ),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages_df = create_small_df(
        spark, ((row[0], "mine") for row in expected), "url string, host string"
    )
    rules_df = make_rules_df(spark, queries.URL_RULES)
    assert_rows_equal(classify_urls(pages_df, rules_df), expected)

    allowed_df = drop_blocked_urls(with_conflicting_columns(pages_df), rules_df)
    assert preserves_conflicting_columns(allowed_df)
    expected_allowed = ((row[0], "mine") for row in expected if row[-1] == "allow")
    assert_rows_equal(allowed_df.select("url", "host"), expected_allowed)


def test_classification_matches_linear_scan_despite_prefix_collisions(
    spark, any_size, monkeypatch
):
    monkeypatch.setattr(url_filter, "PREFIX_BYTES", 1)
    rng = random.Random(1)

    def make_host_and_path(num_labels, path_length):
        return ".".join(rng.choices("abc", k=num_labels)), "/" + "".join(
            rng.choices("xy/", k=path_length)
        )

    rules = [
        (
            *make_host_and_path(rng.randint(1, 3), rng.randint(1, 4)),
            rng.choice(["allow", "block"]),
        )
        for _ in range(150)
    ] + [("c.c", "", "block")]
    expected = []
    for host, path in [
        make_host_and_path(rng.randint(1, 4), rng.randint(0, 6)) for _ in range(300)
    ]:
        matching_rules = [
            (
                len(rule_host + path_prefix),
                verdict == "block",
                len(rule_host),
                rule_host + path_prefix,
                verdict,
            )
            for rule_host, path_prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        best_match = max(matching_rules)[3:] if matching_rules else (None, "block")
        expected.append((f"http://{host}{path}", host, path, *best_match))

    ignored_rules = [(None, "/", "allow"), ("a", "/", None), ("C.C", None, "block")]
    pages_df = create_small_df(spark, (row[:1] for row in expected), "url string")
    assert_rows_equal(
        classify_urls(
            pages_df, make_rules_df(spark, rules + ignored_rules), default="block"
        ),
        expected,
    )


def test_uses_default_verdict_when_rules_are_empty(spark):
    pages_df = create_small_df(spark, [("http://a.net/",)], "url string")
    assert collect_column(
        classify_urls(pages_df, make_rules_df(spark, [])), "verdict"
    ) == ["allow"]


def test_url_verdicts_query_matches_sql(spark, data_dir):
    query = queries.url_verdicts
    assert_matches_sql(query(spark, data_dir), get_query_sql(query), data_dir)
