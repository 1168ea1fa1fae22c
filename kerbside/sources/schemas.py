"""Declared schemas of the raw tables and of the JSON bodies inside browser captures.

Raw inputs are always read with these schemas, never inferred: a field that is
absent from a file reads as NULL and an unexpected field is ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

ADDRESS = "struct<city:string,country:string,street:string,number:string,postCode:string>"
PRICING_AND_AVAILABILITY = (
    "struct<pricing:struct<cost:double,currency:string>,"
    "availability:struct<availableSpaces:bigint,totalSpaces:bigint>>"
)

# One row per garage per scrape and priced parking window.
RAW_GARAGES_DDL = (
    "id string, name string, latitude double, longitude double, "
    f"address {ADDRESS}, "
    f"pricingAndAvailability {PRICING_AND_AVAILABILITY}, "
    "scrape_datetime timestamp, parking_from timestamp, parking_to timestamp, "
    "parking_duration_hours double, hourly_price double"
)

# One row per map place per fetch: 21 flat columns.
RAW_PLACES_DDL = (
    "place_id string, name string, address string, lat double, lng double, types string, "
    "rating double, user_ratings_total bigint, google_maps_url string, "
    "search_keyword string, search_radius_m bigint, "
    "connector_type string, power_kw double, available_count double, total_count double, "
    "charging_info_raw string, is_parking boolean, parking_address string, "
    "parking_summary string, parking_types_raw string, fetched_at timestamp"
)

# Ordered key/value list, the shape a JSON object with data-valued keys is stored in.
KV_LIST = "struct<__invalid_keys__:array<struct<key:string,value:string>>>"

# One row per street tariff zone. In ``tarieven`` the outer key is the rate text,
# the inner key the period and the inner value the days.
RAW_TARIFFS_DDL = (
    "zone_id string, location_json string, "
    f"description {KV_LIST}, "
    "tarieven array<struct<__invalid_keys__:array<struct<key:string,"
    f"value:{KV_LIST}>>>>"
)

# One row per entry of a captured browser session. Request headers are left out on
# purpose: they can carry credentials.
HAR_ENTRIES_DDL = (
    "capture_file string, entry_pos bigint, started_at timestamp, "
    "request struct<method:string,url:string,postData:struct<mimeType:string,text:string>>, "
    "response struct<status:bigint,headers:array<struct<name:string,value:string>>,"
    "content:struct<mimeType:string,text:string>>"
)

# A whole capture file (HAR JSON), for reading captures straight from disk.
HAR_FILE_DDL = (
    "log struct<entries:array<struct<startedDateTime:string,"
    "request:struct<method:string,url:string,postData:struct<mimeType:string,text:string>>,"
    "response:struct<status:bigint,headers:array<struct<name:string,value:string>>,"
    "content:struct<mimeType:string,text:string>>>>>"
)

# GraphQL request variables holding the priced parking window.
CAPTURE_REQUEST_DDL = "variables struct<pricing:struct<startDateTime:string,endDateTime:string>>"

# One garage of a search response, as stored in the raw garage table.
CAPTURE_GARAGE_DDL = (
    "id string, name string, latitude double, longitude double, "
    "address struct<city:string,country:string>, "
    f"pricingAndAvailability {PRICING_AND_AVAILABILITY}"
)
CAPTURE_RESPONSE_DDL = (
    "data struct<searchGarages:array<struct<id:string,name:string,latitude:double,longitude:double,"
    f"address:struct<city:string,country:string>,pricingAndAvailability:{PRICING_AND_AVAILABILITY}>>>"
)

# GeoJSON feature table whose geometry and properties stay JSON text.
GEOJSON_FEATURE_DDL = "type string, geometry string, properties string"

# Zone geometry: polygons, rings, [lng, lat] positions.
GEOMETRY_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))
POINT_TYPE = T.StructType([T.StructField("lng", T.DoubleType()), T.StructField("lat", T.DoubleType())])


def struct_type(ddl: str) -> T.StructType:
    """Parse a DDL column list into a ``StructType``."""
    return T._parse_datatype_string(ddl)
