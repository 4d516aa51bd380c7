from rooftally.operators.duplicates import group_duplicate_offers
from tests.support import assert_rows_equal, sightings


def test_duplicates_are_grouped_transitively_when_coordinates_change(spark):
    base_row = {"longitude": 23, "rooms": 2, "usable_area": 50}
    locations = [
        ("c", 1, None),
        ("b", 1, 0),
        ("b", 2, 0),
        ("a", 2, 0),
        ("upstairs", 2, 1),
    ]
    locations += [("lost", None, 0), ("also lost", None, 0), (None, 1, 0)]
    rows = [
        base_row | {"id": offer_id, "latitude": latitude, "floor": floor}
        for offer_id, latitude, floor in locations
    ]
    singletons = [
        (offer_id, offer_id, 1) for offer_id in ("upstairs", "lost", "also lost")
    ]
    assert_rows_equal(
        group_duplicate_offers(sightings(spark, rows * 2)),
        singletons + [(o, "a", 3) for o in "abc"],
    )
