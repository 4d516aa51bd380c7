"""Column expressions for parsing an offer's URLs, prices, floors and map coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftally.functions.text import first_digit_run, extract_first_group, plain_number

# VAT flags and rate. `TVA` means the asking price excludes VAT.
WITH_VAT = "TVA"
WITHOUT_VAT = "Fara TVA"
VAT_RATE = 0.19

# The site's formats for ids, coordinates and house prices. The unescaped dots match any character.
LINK_ID_PATTERN = "X[A-Z0-9]+"
MAP_ID_PATTERN = "/id/([A-Z0-9]+)"
MAP_LATITUDE_PATTERN = "(?s)/lat/([0-9]+.[0-9]+)"
MAP_LONGITUDE_PATTERN = "(?s)/lon/([0-9]+.[0-9]+)"
HOUSE_PRICE_PATTERN = "(?s)USD([0-9]+.[0-9]+)"

# Room count and area formats in titles: `3 camere`, `1 camera`, `64 mp`, `64,5 mp`.
TITLE_ROOMS_PATTERN = r"(?i)\b([1-9][0-9]?) camer"
TITLE_AREA_PATTERN = r"(?i)\b([1-9][0-9]{1,2})(?:[.,][0-9]+)? mp\b"

# Approximate metres per degree at the city's latitude.
METRES_PER_DEGREE_LATITUDE = 111_200
METRES_PER_DEGREE_LONGITUDE = 76_600


def link_id(address: Column | str) -> Column:
    """Extract the offer id from a URL; null unless there is exactly one match."""
    matches = F.regexp_extract_all(address, F.lit(LINK_ID_PATTERN), 0)
    return F.when(F.size(matches) == 1, F.get(matches, 0))


def parse_town_and_district(address: Column | str) -> dict[str, Column]:
    """Extract the lowercase town and district from `https://host/section/town/district/slug`.

    Both are null if the URL has fewer segments.
    """
    segments = F.split(address, "/")
    return {
        name: F.when(F.size(segments) >= 7, F.lower(F.get(segments, index)))
        for name, index in (("town", 4), ("district", 5))
    }


def place_name(address: Column | str) -> Column:
    """Return `town/district`, since district names are not unique across towns."""
    location = parse_town_and_district(address)
    return F.concat(location["town"], F.lit("/"), location["district"])


def parse_map_location(map_urls: Column | str) -> dict[str, Column]:
    """Extract the first offer id, latitude and longitude from a page's map URLs."""
    text = F.array_join(map_urls, " ")
    return {
        "map_id": extract_first_group(text, MAP_ID_PATTERN),
        "latitude": plain_number(extract_first_group(text, MAP_LATITUDE_PATTERN)),
        "longitude": plain_number(extract_first_group(text, MAP_LONGITUDE_PATTERN)),
    }


def split_label_and_value(item: Column | str) -> dict[str, Column]:
    """Split a list item at its first colon. Without a colon, the whole item is the label."""
    parts = F.split(item, ":", 2)
    return {"page_label": F.get(parts, 0), "value": F.get(parts, 1)}


def floor_number(text: Column) -> Column:
    """Parse the floor: 10 for `Etaj 10 / 12`; null for `Parter / 4` (4 is the building height)."""
    return first_digit_run(F.substring_index(text, "/", 1))


def single_digit_floor(text: Column) -> Column:
    """Parse the first digit as the floor, as legacy snapshots did: 1 for `Etaj 10 / 12`."""
    return F.regexp_substr(text, F.lit("[0-9]")).cast("double")


def house_price(text: Column) -> Column:
    """Parse a displayed price that uses dots as thousands separators.

    Only the first two digit groups are parsed, so an amount below 10,000 is assumed to be a
    truncated price in the millions and is scaled up.
    """
    amount = plain_number(extract_first_group(text, HOUSE_PRICE_PATTERN)) * 1000
    return F.when(amount < 10_000, amount * 1000).otherwise(amount)


def vat_flag(text: Column) -> Column:
    """Return `WITH_VAT` if the text mentions VAT, else `WITHOUT_VAT` (including for null text)."""
    return F.when(text.contains(WITH_VAT), WITH_VAT).otherwise(WITHOUT_VAT)


def total_price(price: Column, vat: Column, rate: float = VAT_RATE) -> Column:
    """Return the price including VAT; null if the flag is null, since VAT may or may not apply."""
    return F.when(vat == WITH_VAT, price + price * rate).when(vat != WITH_VAT, price)


def extract_rooms_from_title() -> Column:
    return extract_first_group("title", TITLE_ROOMS_PATTERN).cast("double")


def extract_area_from_title() -> Column:
    return extract_first_group("title", TITLE_AREA_PATTERN).cast("double")


def living_area() -> Column:
    """Return the usable area, falling back to the built area."""
    return F.coalesce("usable_area", "built_area")


def floors_below_top() -> Column:
    return first_digit_run("height_regime") - F.col("floor")


def price_per_sqm(area: Column | str = "usable_area") -> Column:
    return F.try_divide("total_price", area)


def has_price_and_area() -> Column:
    return (F.col("total_price") > 0) & (F.col("usable_area") > 0)


def project_to_metres() -> dict[str, Column]:
    """Project latitude and longitude to planar coordinates in whole metres."""
    return {
        "y": F.floor(F.col("latitude") * METRES_PER_DEGREE_LATITUDE).cast("double"),
        "x": F.floor(F.col("longitude") * METRES_PER_DEGREE_LONGITUDE).cast("double"),
    }


def compute_grid_cell(cells_per_degree: int) -> dict[str, Column]:
    return {
        "cell_y": F.floor(F.col("latitude") * cells_per_degree),
        "cell_x": F.floor(F.col("longitude") * cells_per_degree),
    }
