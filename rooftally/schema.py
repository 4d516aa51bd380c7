"""The two property kinds and the schemas of their weekly snapshots."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType


class SnapshotField(NamedTuple):
    name: str
    data_type: str
    csv_header: str


@dataclass(frozen=True)
class PropertyKind:
    """A property kind and its snapshot schema.

    `file_word` is the filename keyword that identifies its files in the drop folder.
    `late_columns` were added to the schema later and are missing from older files.
    """

    name: str
    file_word: str
    fields: tuple[SnapshotField, ...]
    late_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def file_layouts(self) -> list[list[str]]:
        """The supported column layouts for delivered files."""
        legacy_columns = [
            name for name in self.columns if name not in self.late_columns
        ]
        return [self.columns, legacy_columns] if self.late_columns else [self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)


# Snapshot columns in file order. The headers match the delivered files, typos included.
APARTMENT = PropertyKind(
    name="apartment",
    file_word="Apartamente",
    late_columns=("website",),
    fields=(
        SnapshotField("id", "string", "ID"),
        SnapshotField("title", "string", "Title"),
        SnapshotField("snapshot_date", "date", "Date"),
        SnapshotField("compartments", "string", "Compartments"),
        SnapshotField("comfort", "string", "Comfort"),
        SnapshotField("floor", "double", "Floor"),
        SnapshotField("bathrooms", "double", "Bathrooms"),
        SnapshotField("kitchens", "double", "Kitchens"),
        SnapshotField("rooms", "double", "Rooms"),
        SnapshotField("built_area", "double", "Built Area"),
        SnapshotField("usable_area", "double", "Usable Area"),
        SnapshotField("total_usable_area", "double", "Total Usable Area"),
        SnapshotField("construction_year", "double", "Construction Year"),
        SnapshotField("balconies", "double", "Balconies"),
        SnapshotField("garages", "double", "Garages"),
        SnapshotField("parking_spots", "double", "Parking Spots"),
        SnapshotField("height_regime", "string", "Height Regiment"),
        SnapshotField("structure", "string", "Resistence Structure"),
        SnapshotField("building_type", "string", "Type"),
        SnapshotField("price", "double", "Price"),
        SnapshotField("vat", "string", "VAT"),
        SnapshotField("website", "string", "Website"),
        SnapshotField("total_price", "double", "Total Price"),
        SnapshotField("latitude", "double", "Latitude"),
        SnapshotField("longitude", "double", "Longitude"),
    ),
)

HOUSE = PropertyKind(
    name="house",
    file_word="Case",
    fields=(
        SnapshotField("id", "string", "ID"),
        SnapshotField("title", "string", "Title"),
        SnapshotField("snapshot_date", "date", "Date"),
        SnapshotField("bathrooms", "double", "Bathrooms"),
        SnapshotField("balconies", "double", "Balconies"),
        SnapshotField("kitchens", "double", "Kitchens"),
        SnapshotField("rooms", "double", "Rooms"),
        SnapshotField("terraces", "double", "Terraces"),
        SnapshotField("footprint_area", "double", "Built Area (Ground Cver)"),
        SnapshotField("developed_area", "double", "Developed Area"),
        SnapshotField("terraces_area", "double", "Terraces Area"),
        SnapshotField("usable_area", "double", "Usable Area"),
        SnapshotField("construction_year", "double", "Construction Year"),
        SnapshotField("street_front", "string", "Street Front"),
        SnapshotField("roof_cover", "string", "Roof Cover"),
        SnapshotField("fronts", "double", "Fronts no."),
        SnapshotField("garages", "double", "Garages"),
        SnapshotField("parking_spots", "double", "Parking Spots"),
        SnapshotField("height_regime", "string", "Height Regiment"),
        SnapshotField("structure", "string", "Resistence Structure"),
        SnapshotField("land_area", "string", "Land area"),
        SnapshotField("price", "double", "Price"),
        SnapshotField("vat", "string", "VAT"),
        SnapshotField("website", "string", "Website"),
        SnapshotField("total_price", "double", "Total Price"),
        SnapshotField("latitude", "double", "Latitude"),
        SnapshotField("longitude", "double", "Longitude"),
        SnapshotField("building_type", "string", "Type"),
    ),
)

PROPERTY_KINDS = {kind.name: kind for kind in (APARTMENT, HOUSE)}

# Building type values as they appear on the source site.
APARTMENT_BLOCK = "bloc de apartamente"
VILLA = "casa/vila"
OWN_HOUSE = "Casa proprie"


class DataError(ValueError):
    """Raised when input data fails a validation that the caller requested."""


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def validate_snapshot_schema(df: DataFrame, kind: PropertyKind) -> DataFrame:
    """Select the snapshot columns of `df`; raise `DataError` on a missing column or type mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'absent')}, not {field.data_type}"
        for field in kind.fields
        if actual_types.get(field.name) != field.data_type
    ]
    if mismatches:
        raise DataError(
            f"unexpected {kind.name} snapshot schema: {'; '.join(mismatches)}"
        )
    return df.select(kind.columns)
