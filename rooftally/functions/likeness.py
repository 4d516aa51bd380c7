"""Rules for matching offers of the same apartment, on either Spark columns or NumPy arrays."""

import sys
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Offer columns used for matching. `y` and `x` are in metres, and `building` encodes the
# building's year and height.
COMPARISON_COLUMNS = (
    "rooms",
    "floor",
    "y",
    "x",
    "usable_area",
    "price",
    "building",
    "is_pinned",
)


class MatchTolerance(NamedTuple):
    """Maximum differences between two matching offers. Shares are relative to the smaller value."""

    metres: float
    area_share: float
    price_share: float

    def holds(self, left, right):
        dy = left["y"] - right["y"]
        dx = left["x"] - right["x"]
        is_close = dy * dy + dx * dx <= self.metres**2
        for name, rel_tol in (
            ("usable_area", self.area_share),
            ("price", self.price_share),
        ):
            diff = left[name] - right[name]
            is_close = (
                is_close
                & (diff <= rel_tol * right[name])
                & (-diff <= rel_tol * left[name])
            )
        return is_close


class SimilarityRule(NamedTuple):
    """Matches offers with equal rooms and floor within the `twin` tolerance, regardless of title.

    A map pin shared by `placeholder_flats` distinct (rooms, floor) pairs, such as the site's
    default, is a placeholder rather than a real location. Offers on such a pin, and pairs that are
    only within the `candidate` tolerance, also need an equal `building` and a title-word Jaccard
    similarity above 0.5.
    """

    twin: MatchTolerance = MatchTolerance(metres=75, area_share=0.02, price_share=0.08)
    candidate: MatchTolerance = MatchTolerance(
        metres=150, area_share=0.05, price_share=0.15
    )
    placeholder_flats: int = 10

    def holds(self, left, right, intersection_size, union_size):
        is_strict_match = (
            left["is_pinned"] & right["is_pinned"] & self.twin.holds(left, right)
        )
        details_match = (left["building"] == right["building"]) & (
            2 * intersection_size > union_size
        )
        is_match = is_strict_match | (details_match & self.candidate.holds(left, right))
        return (
            (left["rooms"] == right["rooms"])
            & (left["floor"] == right["floor"])
            & is_match
        )
