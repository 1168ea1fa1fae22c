"""Column expressions that classify and label rows: place types, brands, rates,
demand tiers, distance bands and price positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Place types that mark an office-like point of interest, besides any type that
# contains "office" or "company".
OFFICE_TYPES = [
    "real_estate_agency",
    "plumber",
    "accounting",
    "finance",
    "bank",
    "lawyer",
    "general_contractor",
    "insurance_agency",
    "point_of_interest",
]

# Car parks that the nearest-garage mart always ranks as recommended high demand.
RECOMMENDED_PLACE_NAMES = [
    "Parkeergarage De Opgang",
    "Markenhoven",
    "Parking Panorama",
    "Parking Place Eugène Flagey",
]

# Upper edges in metres (inclusive) and labels of the distance bands; anything
# beyond the last edge, or an unknown distance, is "> 1 km (Far)".
DISTANCE_BANDS = [
    (100.0, "0–100m (Very Close)"),
    (300.0, "100–300m (Close)"),
    (500.0, "300–500m (Walkable)"),
    (1000.0, "0.5–1 km (Slightly Far)"),
]
FAR_BAND = "> 1 km (Far)"

# Price-position labels of the price comparison marts.
PUBLIC_CHEAPER = "Public Cheaper"
OPERATOR_CHEAPER = "ParkBee Cheaper"
NO_PUBLIC_DATA = "No public parking data"

# The garage operator's brand as it appears in place names, lower case.
OPERATOR_BRAND = "parkbee"


def namespaced_key(prefix: str, id_col: Column) -> Column:
    """``prefix|id``; a NULL id gives a NULL key (``concat`` propagates NULL)."""
    return F.concat(F.lit(prefix + "|"), id_col)


def primary_type(types: Column) -> Column:
    """Text before the first comma of the comma-separated types, untrimmed."""
    return F.get(F.split(types, ",", -1), 0)


def classify_location(name: Column, primary: Column, types: Column) -> Column:
    """Six-way, first-match location type. Only the name is lower-cased; type tests
    are case-sensitive."""
    lname = F.lower(name)
    office = (
        primary.contains("office")
        | primary.contains("company")
        | primary.isin(*OFFICE_TYPES)
        | types.contains("finance")
    )
    return (
        F.when(lname.contains(OPERATOR_BRAND), "parking_parkbee")
        .when(primary == "parking", "parking")
        .when(lname.like("%charging%station%") | lname.contains("recharge") | (primary == "oplaadpunt"), "charging station")
        .when(primary.contains("store"), "store")
        .when(office, "office")
        .otherwise("other")
    )


def charging_brand(name: Column) -> Column:
    """First space-separated word of a charging-station name, else NULL."""
    return F.when(F.lower(name).like("%charging%station%"), F.get(F.split(name, " ", -1), 0))


def parse_whole_rate(rate_text: Column) -> Column:
    """Hourly rate from a tariff text that is one plain number with a decimal comma or
    point; blanks around it are ignored, any other text is NULL."""
    number = F.regexp_replace(F.replace(rate_text, F.lit(","), F.lit(".")), r"^\s+|\s+$", "")
    return F.when(number.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), number.try_cast("double"))


def parse_rate(rate_text: Column) -> Column:
    """Hourly rate from a tariff text: the first run of characters other than ';'
    and '[', decimal comma read as a point, blanks ignored; NULL unless that is a
    plain number ('1,70[0-180];3,50' gives 1.7, 'gratis' NULL)."""
    head = F.regexp_extract(rate_text, r"([^;\[]+)", 1)
    number = F.regexp_replace(F.replace(head, F.lit(","), F.lit(".")), r"\s+", "")
    return F.when(number.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), number.try_cast("double"))


def demand_tier(name: Column, bucket: Column, medium_buckets: tuple[int, ...]) -> Column:
    """Recommended names first, then bucket 1 High, the medium buckets Medium, else Low."""
    return (
        F.when(name.isin(*RECOMMENDED_PLACE_NAMES), "High - Recommended")
        .when(bucket == 1, "High")
        .when(bucket.isin(*medium_buckets), "Medium")
        .otherwise("Low")
    )


def distance_band(metres: Column) -> Column:
    """Distance band label with inclusive upper edges."""
    expr = None
    for edge, label in DISTANCE_BANDS:
        expr = F.when(metres <= edge, label) if expr is None else expr.when(metres <= edge, label)
    return expr.otherwise(FAR_BAND)


def operator_flag(name: Column) -> Column:
    """'Yes' when the lower-cased name mentions the operator's brand, else 'No'."""
    return F.when(F.lower(name).contains(OPERATOR_BRAND), "Yes").otherwise("No")


def price_position(gap: Column) -> Column:
    """Garage minus street price: positive means the street is cheaper."""
    return F.when(gap > 0, PUBLIC_CHEAPER).when(gap < 0, OPERATOR_CHEAPER).otherwise(NO_PUBLIC_DATA)


def price_band(price: Column, rate: Column, low: float = 0.8, high: float = 1.2) -> Column:
    """CHEAP below ``low`` x rate, FAIR up to and including ``high`` x rate, else
    EXPENSIVE; NULL when either price is NULL."""
    return (
        F.when(price.isNull() | rate.isNull(), F.lit(None).cast("string"))
        .when(price < rate * F.lit(low), "CHEAP")
        .when(price <= rate * F.lit(high), "FAIR")
        .otherwise("EXPENSIVE")
    )


def utilization_rate(total: Column, available: Column) -> Column:
    """Occupied share ``(total - available) / total`` when total > 0; not clamped."""
    return F.when(total > 0, (total - available).cast("double") / total.cast("double"))
