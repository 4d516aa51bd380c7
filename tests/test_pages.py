from collections import Counter, defaultdict
from unittest import mock

import pytest

from rooftally.operators import assembly
from rooftally.operators.extraction import OFFER_FIELDS
from rooftally.operators.page_checks import (
    COVERAGE_FIELDS,
    find_attribute_conflicts,
    find_misparsed_floors,
)
from rooftally.plans.pages import Crawls, build_snapshots
from rooftally.queries import pages as queries
from rooftally.queries.files import publish_drop_folder
from rooftally.queries.steps import pages as steps
from rooftally.schema import APARTMENT, HOUSE, DataError
from rooftally.sources.snapshots import CsvSnapshotStore
from tests import plain_crawl as plain
from tests.page_tree import extract_page_fields
from tests.support import (
    assert_rows_equal,
    timestamp_at_noon,
    get_query_plan,
    table,
    read_table_rows,
    week,
)


@pytest.fixture(params=["data_dir", "site_dir"])
def crawl_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query, kind",
    [(queries.apartments_snapshot, APARTMENT), (queries.houses_snapshot, HOUSE)],
)
def test_snapshots_match_reference(spark, data_dir, query, kind):
    snapshot_df = query(spark, data_dir)
    assert snapshot_df.dtypes == [
        (field.name, field.data_type) for field in kind.fields
    ]
    assert_rows_equal(
        snapshot_df, (row.values() for row in plain.snapshot(data_dir, kind))
    )


def test_publishes_snapshot_with_conflicting_pages(spark, site_dir, output, any_size):
    snapshot_df = build_snapshots(Crawls(spark, site_dir), APARTMENT, output)
    assert_rows_equal(
        snapshot_df, (row.values() for row in plain.snapshot(site_dir, APARTMENT))
    )

    rows = [row for row in snapshot_df.collect() if row.snapshot_date == week(0)]
    assert Counter(row.id for row in rows) == {
        "XA": 2,
        "XB": 4,
        "XC": 1,
        " XP ": 1,
        "XHOT": 72,
    }
    sparse_row = next(row for row in rows if row.id == "XC")
    assert (sparse_row.title, sparse_row.price, sparse_row.rooms, sparse_row.floor) == (
        None,
        None,
        10,
        10,
    )
    published_df = CsvSnapshotStore(spark, f"{output}/csv", APARTMENT).read()
    assert_rows_equal(published_df, snapshot_df.replace("", None))


def test_published_snapshots_are_merged_like_delivered_files(spark, data_dir):
    merged_df = publish_drop_folder(spark, data_dir)
    expected = (
        dict.fromkeys(merged_df.columns)
        | {
            "kind": kind.name,
            "snapshot_name": f"Data_{kind.file_word}_{row['snapshot_date']}.csv",
        }
        | {name: value for name, value in row.items() if value not in ("", "NA")}
        for kind in (APARTMENT, HOUSE)
        for row in plain.snapshot(data_dir, kind)
    )
    assert_rows_equal(merged_df, (row.values() for row in expected))


def test_prefilters_pages_by_property_kind_before_parsing(spark, data_dir):
    crawls = Crawls(spark, data_dir)
    house_page_keys = {
        key[::2] for key in plain.links(data_dir) if key[1] == HOUSE.name
    }
    with mock.patch.object(
        assembly, "offer_fields", wraps=assembly.offer_fields
    ) as parse_spy:
        crawls.snapshots(HOUSE)
    parsed_pages = parse_spy.call_args.args[0].select("crawl_date", "url").collect()
    assert (
        sum(tuple(page) in house_page_keys for page in parsed_pages)
        >= 0.99 * len(parsed_pages)
        > 0
    )


def test_offer_links_match_reference(spark, crawl_dir):
    expected = (
        (*key, plain.parse_offer_id(key[2]), len(pages))
        for key, pages in plain.links(crawl_dir).items()
    )
    assert_rows_equal(queries.crawl_offer_links(spark, crawl_dir), expected)


def test_frontier_paginates_large_searches_and_skips_empty_ones(spark, site_dir):
    rows = queries.crawl_frontier(spark, site_dir).collect()
    assert sorted(row.page_no for row in rows if row.search_id == 3) == list(
        range(1, 2501)
    )
    assert {row.search_id for row in rows} == {1, 2, 3}
    captured = {(row.search_id, row.page_no): row[-2:] for row in rows if row.captures}
    assert captured == {
        (1, 1): (2, week(1)),
        (1, 2): (2, week(0)),
        (2, 1): (2, week(1)),
        (3, 12): (1, week(0)),
    }


def test_fetch_backlog_matches_reference(spark, crawl_dir):
    attempts_by_link = defaultdict(list)
    for page in plain.captures(crawl_dir):
        attempts_by_link[page["crawl_date"], page["url"]].append(page)
    started_dates = {crawl_date for crawl_date, _ in attempts_by_link}
    expected = []
    for crawl_date, kind, link in plain.links(crawl_dir):
        attempts = attempts_by_link[crawl_date, link]
        if crawl_date in started_dates and not any(page["id"] for page in attempts):
            reason = (
                "failed" if all(page["html"] is None for page in attempts) else "no_id"
            )
            expected.append(
                (
                    crawl_date,
                    kind,
                    link,
                    len(attempts),
                    reason if attempts else "not_fetched",
                )
            )
    assert_rows_equal(queries.offer_fetch_backlog(spark, crawl_dir), expected)


def test_raw_fields_match_reference(spark, crawl_dir):
    columns = ["capture_id", "id", *(field.name for field in OFFER_FIELDS)]
    fields_df = queries.offer_page_fields(spark, crawl_dir)
    assert fields_df.columns == columns
    assert_rows_equal(
        fields_df, (map(page.get, columns) for page in plain.captures(crawl_dir))
    )


def test_attribute_conflicts_match_reference(spark, crawl_dir):
    expected = (
        (*key, len(non_null_values), sorted(non_null_values))
        for key, values in plain.reference_attribute_values(
            plain.captures(crawl_dir)
        ).items()
        if len(non_null_values := values - {None}) > 1
    )
    assert_rows_equal(queries.offer_attribute_conflicts(spark, crawl_dir), expected)


def test_strict_mode_raises_only_on_conflict(spark, site_dir):
    assert find_attribute_conflicts(
        Crawls(spark, site_dir, week(1)).offer_pages, strict=True
    ).isEmpty()
    with pytest.raises(DataError, match="XC has 2 values for 'Nr. camere'"):
        queries.offer_attribute_conflicts(spark, site_dir, strict=True)


def test_label_drift_matches_reference(spark, crawl_dir):
    known_labels = {
        (row["list_name"], row["page_label"])
        for row in read_table_rows(crawl_dir, "page_labels")
    }
    offer_counts = Counter(
        (key[0], key[2:])
        for key in plain.reference_attribute_values(plain.captures(crawl_dir))
    )
    expected = (
        (
            crawl_date,
            *label,
            count,
            label in known_labels,
            min(
                seen_date
                for seen_date, other_label in offer_counts
                if other_label == label
            ),
        )
        for (crawl_date, label), count in offer_counts.items()
    )
    assert_rows_equal(queries.page_label_drift(spark, crawl_dir), expected)


def test_field_coverage_matches_reference(spark, crawl_dir):
    fetched_pages = [
        page for page in plain.captures(crawl_dir) if page["html"] is not None
    ]
    expected = []
    for name, column in {"id": "id", **COVERAGE_FIELDS}.items():
        previous_coverage = None
        for crawl_date in sorted({page["crawl_date"] for page in fetched_pages}):
            has_value = [
                bool(page[column])
                for page in fetched_pages
                if page["crawl_date"] == crawl_date
            ]
            expected.append(
                (
                    crawl_date,
                    name,
                    len(has_value),
                    sum(has_value),
                    sum(has_value) / len(has_value),
                    previous_coverage,
                )
            )
            previous_coverage = sum(has_value) / len(has_value)
    assert_rows_equal(queries.page_field_coverage(spark, crawl_dir), expected)


def test_id_mismatches_match_reference(spark, crawl_dir):
    expected = (
        (
            page["capture_id"],
            page["id"],
            plain.parse_offer_id(page["url"]),
            page["map_id"],
            *page["pin"],
        )
        for page in plain.captures(crawl_dir)
        if page["id"]
        and {plain.parse_offer_id(page["url"]), page["map_id"] or page["id"]}
        != {page["id"]}
    )
    assert_rows_equal(queries.offer_id_mismatches(spark, crawl_dir), expected)


def test_extracts_custom_fields_from_another_site(spark, data_dir):
    expected = (
        (
            page["page_id"],
            *extract_page_fields(page["html"], queries.ARTICLE_FIELDS).values(),
        )
        for page in read_table_rows(data_dir, "pages")
    )
    assert_rows_equal(queries.custom_page_fields(spark, data_dir), expected)


def test_crawl_date_filter_is_pushed_down(spark, data_dir):
    plan = get_query_plan(Crawls(spark, data_dir, week(17)).links())
    assert (
        plan.count("EqualTo(crawl_date,2020-09-29)")
        == plan.count("result_pages.parquet")
        > 0
    )


@pytest.mark.parametrize(
    "step, field, readers",
    [
        (steps.extract_title, "titles", []),
        (steps.extract_price_attr, "euro_prices", [plain.number]),
        (steps.extract_price_text, "house_price_texts", []),
        (steps.parse_house_price, "house_price_texts", [plain.house_amount]),
        (steps.extract_unit_attributes, "unit_items", []),
        (steps.extract_building_attributes, "building_items", []),
        (steps.extract_map_urls, "map_addresses", []),
        (steps.extract_vat_text, "vat_texts", []),
    ],
)
def test_single_field_steps_match_reference(spark, data_dir, step, field, readers):
    expected = (
        (
            page["capture_id"],
            page["id"],
            position,
            text,
            *(parse(text) for parse in readers),
        )
        for page in plain.captures(data_dir)
        for position, text in enumerate(page[field])
    )
    assert_rows_equal(step(spark, data_dir), expected)


def test_page_level_steps_match_reference(spark, site_dir):
    pages = {
        (page["capture_id"], page["id"]): page for page in plain.captures(site_dir)
    }
    assert_rows_equal(steps.extract_offer_id(spark, site_dir), pages)
    assert_rows_equal(
        steps.parse_coordinates(spark, site_dir),
        ((*key, page["map_id"], *page["pin"]) for key, page in pages.items()),
    )
    vat_texts = (
        (key, text)
        for key, page in pages.items()
        for text in page["vat_texts"] or [None]
    )
    assert_rows_equal(
        steps.vat_flag(spark, site_dir),
        ((*key, t, plain.flag(t)) for key, t in vat_texts),
    )
    flattened_rows = (
        (page["capture_id"], field.name, *value)
        for page in pages.values()
        for field in OFFER_FIELDS
        for value in enumerate(page[field.name])
    )
    assert_rows_equal(steps.flatten_lists(spark, site_dir), flattened_rows)


def test_attribute_reshaping_steps_match_reference(spark, site_dir):
    pages = plain.captures(site_dir)
    split_rows = (
        (*key, v)
        for key, values in plain.reference_attribute_values(pages).items()
        for v in values
    )
    assert_rows_equal(steps.split_fields(spark, site_dir), split_rows)

    offers = plain.reference_attribute_columns(site_dir, pages, APARTMENT)
    pivoted_df = steps.pivot_attributes(spark, site_dir)
    assert_rows_equal(
        pivoted_df,
        (
            (*key, *map(attributes.get, pivoted_df.columns[2:]))
            for key, attributes in offers.items()
        ),
    )
    floors_df = steps.parse_floor(spark, site_dir)
    assert_rows_equal(floors_df, ((*key, "Etaj 10 / 11", 1, 10) for key in offers))


def test_assembly_step_reports_conflicting_parts(spark, site_dir):
    hot_key_df = steps.assemble_listing(spark, site_dir).filter("id = 'XHOT'")
    assert_rows_equal(hot_key_df, [(week(0), "XHOT", 72, 1, 6, 1, 2, 6)])


def test_misparsed_floors_match_reference(spark, data_dir):
    expected = []
    pages = [page for page in plain.captures(data_dir) if page["id"]]
    for key, attributes in plain.reference_attribute_columns(
        data_dir, pages, APARTMENT
    ).items():
        floor_text = attributes.get("floor")
        floors = [
            plain.number(plain.found(pattern, floor_text))
            for pattern in (r"(\d)", r"\A[^/\d]*(\d+)")
        ]
        height = plain.number(plain.found(r"(\d+)", attributes.get("height_regime")))
        near_top_flags = (
            None not in (height, floor) and height - floor < 3 for floor in floors
        )
        if floors[0] != floors[1]:
            expected.append((*key, floor_text, *floors, height, *near_top_flags))
    assert expected
    assert_rows_equal(queries.misread_floors(spark, data_dir), expected)


def test_misparsed_floors_cause_false_positives_and_false_negatives(spark, site_dir):
    def make_capture(offer_id, floor, storeys):
        html = (
            f'<b class="identificator-oferta">{offer_id}</b>'
            f'<ul class="lista-tabelara"><li>Etaj:{floor}</ul>'
            f'<ul class="lista-tabelara mobile-list"><li>Regim înălţime:{storeys}</ul>'
        )
        return 1, week(0), timestamp_at_noon(week(0)), "/", html

    page_values = [("XA", "Etaj 10 / 12", "P+12E")] * 2 + [
        ("XA", "Etaj 9 / 12", "P+12E")
    ]
    page_values += [
        ("XB", "Parter / 4", "P+4E"),
        ("XC", "Etaj 11", "P"),
        ("", "Etaj 10", "P+10E"),
    ]
    page_values += [("XD", "Etaj 3 / 4", "P+4E"), ("XE", "Demisol", "P+4E")]
    pages_df = table(
        spark, "offer_pages", (make_capture(*values) for values in page_values)
    )
    expected = [
        ("XA", "Etaj 10 / 12", 1, 10, 12, False, True),
        ("XB", "Parter / 4", 4, None, 4, True, False),
        ("XC", "Etaj 11", 1, 11, None, False, False),
    ]
    result = find_misparsed_floors(pages_df, Crawls(spark, site_dir).page_labels)
    assert_rows_equal(result.drop("crawl_date"), expected)
