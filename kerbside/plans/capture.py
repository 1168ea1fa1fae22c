"""Turn captured browser sessions into raw garage snapshot rows.

Each capture file is one browsing session; each usable search entry lists garages.
Rows come out one per capture file and garage id, taken from the id's first
occurrence in the file (by entry position, then list position), with the scrape
time from the response's ``date`` header and the priced parking window from the
request variables.

The first-occurrence pick is a ``min_by`` aggregate, which combines map-side, so
a garage repeated in thousands of entries does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import times
from kerbside.functions.jsontext import is_json_object
from kerbside.sources import schemas

OUTPUT_COLUMNS = [
    "capture_file",
    "id",
    "name",
    "latitude",
    "longitude",
    "address",
    "pricingAndAvailability",
    "scrape_datetime",
    "parking_from",
    "parking_to",
    "parking_duration_hours",
    "hourly_price",
]


def entry_usable(entries: DataFrame) -> Column:
    """Request and response bodies both present and both JSON objects."""
    return is_json_object(F.col("request.postData.text")) & is_json_object(F.col("response.content.text"))


def scrape_time(headers: Column) -> Column:
    """Instant of the first response header named ``date`` in any case."""
    first = F.get(F.filter(headers, lambda h: F.lower(h["name"]) == "date"), 0)
    return times.http_date(first["value"])


def pricing_window(request_text: Column) -> tuple[Column, Column]:
    """Start and end of the priced window; both NULL if either is missing or empty,
    an unparsable one NULL alone."""
    pricing = F.from_json(request_text, schemas.CAPTURE_REQUEST_DDL)["variables"]["pricing"]
    start = pricing["startDateTime"]
    end = pricing["endDateTime"]
    both = F.coalesce((F.length(start) > 0) & (F.length(end) > 0), F.lit(False))
    return F.when(both, times.iso_instant(start)), F.when(both, times.iso_instant(end))


def capture_candidates(entries: DataFrame) -> DataFrame:
    """Every garage listed by a usable entry, with its file, positions and entry times."""
    usable = entries.where(entry_usable(entries))
    start, end = pricing_window(F.col("request.postData.text"))
    garages = F.from_json(F.col("response.content.text"), schemas.CAPTURE_RESPONSE_DDL)["data"]["searchGarages"]
    listed = usable.select(
        "capture_file",
        "entry_pos",
        scrape_time(F.col("response.headers")).alias("scrape_datetime"),
        start.alias("parking_from"),
        end.alias("parking_to"),
        F.posexplode(garages).alias("garage_pos", "garage"),
    )
    return listed.select(
        "capture_file",
        "entry_pos",
        "garage_pos",
        F.col("garage.id").alias("id"),
        "garage",
        "scrape_datetime",
        "parking_from",
        "parking_to",
    )


def first_occurrences(candidates: DataFrame) -> DataFrame:
    """Per capture file and non-empty id, the candidate seen first."""
    named = candidates.where(F.col("id").isNotNull() & (F.col("id") != ""))
    payload = F.struct("garage", "scrape_datetime", "parking_from", "parking_to", "entry_pos", "garage_pos")
    first = named.groupBy("capture_file", "id").agg(
        F.min_by(payload, F.struct("entry_pos", "garage_pos")).alias("_first")
    )
    return first.select("capture_file", "id", "_first.*")


def garage_rows(first: DataFrame) -> DataFrame:
    """Raw garage columns from first occurrences: duration and rounded hourly price."""
    g = F.col("garage")
    hours = times.hours_between(F.col("parking_from"), F.col("parking_to"))
    cost = g["pricingAndAvailability"]["pricing"]["cost"]
    return first.select(
        "capture_file",
        "id",
        g["name"].alias("name"),
        g["latitude"].alias("latitude"),
        g["longitude"].alias("longitude"),
        g["address"].alias("address"),
        g["pricingAndAvailability"].alias("pricingAndAvailability"),
        "scrape_datetime",
        "parking_from",
        "parking_to",
        hours.alias("parking_duration_hours"),
        times.round_cents_half_even(F.try_divide(cost, hours)).alias("hourly_price"),
    )


def extract_garage_captures(entries: DataFrame) -> DataFrame:
    """One raw garage row per capture file and garage id."""
    return garage_rows(first_occurrences(capture_candidates(entries)))


def as_raw_garages(extracted: DataFrame) -> DataFrame:
    """Extracted rows in the raw garage table's shape (address widened, no file)."""
    address = F.col("address")
    wide = F.when(
        address.isNotNull(),
        F.struct(
            address["city"].alias("city"),
            address["country"].alias("country"),
            F.lit(None).cast("string").alias("street"),
            F.lit(None).cast("string").alias("number"),
            F.lit(None).cast("string").alias("postCode"),
        ),
    )
    return extracted.select(
        "id", "name", "latitude", "longitude", wide.alias("address"), "pricingAndAvailability",
        "scrape_datetime", "parking_from", "parking_to", "parking_duration_hours", "hourly_price",
    )


def capture_entry_audit(entries: DataFrame) -> DataFrame:
    """Per capture file: entries, usable entries, listed garages, dropped empty and
    repeated ids, kept garages and kept ones without a scrape time."""
    per_file = entries.groupBy("capture_file").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(entry_usable(entries)).alias("usable_entries"),
    )
    cands = capture_candidates(entries)
    empty = F.col("id").isNull() | (F.col("id") == "")
    listed = cands.groupBy("capture_file").agg(
        F.count(F.lit(1)).alias("listed_garages"), F.count_if(empty).alias("empty_ids")
    )
    kept = first_occurrences(cands).groupBy("capture_file").agg(
        F.count(F.lit(1)).alias("kept_garages"),
        F.count_if(F.col("scrape_datetime").isNull()).alias("kept_without_scrape_time"),
    )
    out = per_file.join(listed, "capture_file", "left").join(kept, "capture_file", "left")
    zero = F.lit(0).cast("bigint")
    listed_n = F.coalesce(F.col("listed_garages"), zero)
    empty_n = F.coalesce(F.col("empty_ids"), zero)
    kept_n = F.coalesce(F.col("kept_garages"), zero)
    return out.select(
        "capture_file",
        F.col("entries").cast("bigint").alias("entries"),
        F.col("usable_entries").cast("bigint").alias("usable_entries"),
        listed_n.cast("bigint").alias("listed_garages"),
        empty_n.cast("bigint").alias("empty_ids"),
        (listed_n - empty_n - kept_n).cast("bigint").alias("repeated_ids"),
        kept_n.cast("bigint").alias("kept_garages"),
        F.coalesce(F.col("kept_without_scrape_time"), zero).cast("bigint").alias("kept_without_scrape_time"),
    )
