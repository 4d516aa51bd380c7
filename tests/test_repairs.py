"""Tests for typo repair suggestions. The injected typos are synthetic."""

import random

from rooftally.operators.plausibility import VALID_RANGES
from rooftally.operators.repairs import suggest_repairs
from rooftally.queries.cleaning import suggest_typo_repairs
from tests.support import assert_rows_equal, sightings, read_table_rows

DATA_ENTRY_ERRORS = [
    ("price", lambda price: price * 10),
    ("price", lambda price: price / 1000),
    ("price", lambda price: -price),
    ("usable_area", lambda area: area * 10),
    ("built_area", lambda area: area * 100),
    ("rooms", lambda rooms: rooms * 11),
    ("kitchens", lambda _: 11),
    ("bathrooms", lambda bathrooms: bathrooms * 11),
    ("balconies", lambda balconies: balconies * 10),
    ("construction_year", lambda year: year % 100),
    ("construction_year", lambda year: 2100 + year % 10),
    ("construction_year", lambda year: year + 900),
]


def test_repairs_injected_typos_and_ignores_valid_rows(spark):
    rng = random.Random(1)
    rows, original_values = [{"id": "empty"}], {}
    for i in range(2000):
        rooms = rng.randint(1, 4)
        area = 22 * rooms + rng.randint(8, 20)
        row = {
            "id": str(i),
            "title": rng.choice(
                [None, f"Apartament {rooms} camere", f"{rooms} camere, {area} mp"]
            ),
            "rooms": rooms,
            "kitchens": 1,
            "bathrooms": (rooms + 1) // 2,
            "balconies": max(rooms - 1, 1),
            "usable_area": area,
            "built_area": round(area * rng.uniform(1.1, 1.25)),
            "construction_year": rng.randint(2010, 2019),
            "price": round(area * rng.uniform(1.1, 1.9)) * 1000,
        }
        if i < 20 * len(DATA_ENTRY_ERRORS):
            column, inject_typo = DATA_ENTRY_ERRORS[i % len(DATA_ENTRY_ERRORS)]
            original_values[row["id"], column] = row[column]
            row[column] = inject_typo(row[column])
        rows.append(row)

    suggestions = suggest_repairs(sightings(spark, rows)).collect()
    suggested_values = {
        (row.id, row.column_name): row.suggested_value for row in suggestions
    }
    assert suggested_values.keys() == original_values.keys()
    assert sum(
        suggested_values[key] == original_values[key] for key in original_values
    ) >= 0.9 * len(original_values)


def test_repair_uses_apartment_history_not_other_units_with_same_id(spark, any_size):
    apartment = {"id": "estate", "rooms": 4, "usable_area": 100}
    rows = [apartment | {"bathrooms": count} for count in (2, 2, 2, 22)]
    rows += [apartment | {"floor": 1, "bathrooms": count} for count in (3, 23)]
    rows += [apartment | {"floor": 2, "bathrooms": 1}] * 20
    suggestions_df = suggest_repairs(sightings(spark, rows))
    assert_rows_equal(
        suggestions_df.select("found_value", "suggested_value"), [(22, 2), (23, 3)]
    )


def test_every_out_of_range_value_gets_in_range_suggestion(spark, data_dir):
    suggestions = suggest_typo_repairs(spark, data_dir).collect()
    out_of_range = {
        (row["id"], name, row[name])
        for row in read_table_rows(data_dir, "apartment_history")
        for name, (low, high) in VALID_RANGES.items()
        if row[name] is not None and not low <= row[name] <= high
    }
    assert out_of_range <= {
        (row.id, row.column_name, row.found_value) for row in suggestions
    }
    for row in suggestions:
        low, high = VALID_RANGES[row.column_name]
        assert (
            low <= row.suggested_value <= high
            and row.suggested_value != row.found_value
        )
