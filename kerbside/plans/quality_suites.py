"""The model set's declared data tests and the garage dimension's expectations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.labels import NO_PUBLIC_DATA, OPERATOR_CHEAPER, PUBLIC_CHEAPER
from kerbside.operators.quality import Check, run_suite
from kerbside.plans.script_set import BUILD_DIM_GARAGES_SQL


def model_checks() -> list[Check]:
    """The 32 data tests declared on the model tables."""
    not_null = {
        "stage_places": ["location_id", "name", "lat", "lng"],
        "stage_garages": ["location_id", "latitude", "longitude", "scrape_datetime_cet"],
        "stage_tariffs": ["zone_id", "hourly_rate", "geom"],
        "build_dim_location": ["location_id", "latitude", "longitude"],
        "mart_nearest_garage": ["location_id", "google_place_name", "parkbee_location_id", "distance_meters", "distance_category"],
        "mart_price_comparison": ["scrape_date", "location_id", "hourly_price"],
        "mart_price_trend": ["country", "city", "name", "location_id"],
    }
    checks = [Check(t, "not_null", c) for t, cols in not_null.items() for c in cols]
    checks += [
        Check("build_dim_location", "unique", "location_id"),
        Check("mart_nearest_garage", "unique", "location_id"),
        Check("build_fact_location", "relationships", "location_id", params={"to": "build_dim_location", "field": "location_id"}),
        Check("mart_nearest_garage", "accepted_values", "on_parkbee", params={"values": ["Yes", "No"]}),
        Check(
            "mart_price_comparison",
            "accepted_values",
            "price_position",
            params={"values": [PUBLIC_CHEAPER, OPERATOR_CHEAPER, NO_PUBLIC_DATA]},
        ),
        Check(
            "mart_price_trend",
            "unique_combination_of_columns",
            "location_id,parking_from_cet",
            severity="warn",
            params={"columns": ["location_id", "parking_from_cet"]},
        ),
    ]
    return checks


def _normalise(check: Check) -> Check:
    test = {"relationships": "relationship", "unique_combination_of_columns": "unique_combination"}.get(check.test, check.test)
    return Check(check.table, test, check.column, check.severity, check.params)


def run_model_tests(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Failures and status of every model test; a failing test never stops the rest."""
    checks = model_checks()
    result = run_suite(spark, tables, [_normalise(c) for c in checks])
    names = {_normalise(c).test: c.test for c in checks}
    rename = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))]), F.col("test")),
        F.col("test"),
    )
    return result.withColumn("test", rename).select("table_name", "test", "column_name", "severity", "failures", "status")


def dim_garage_expectations() -> list[Check]:
    """The garage dimension's ten expectations."""
    checks = [
        Check("dim", "not_null", c)
        for c in ["location_id", "country", "city", "name", "geom", "first_seen_date", "last_seen_date"]
    ]
    checks += [
        Check("dim", "between", "latitude", params={"lo": -90.0, "hi": 90.0}),
        Check("dim", "between", "longitude", params={"lo": -180.0, "hi": 180.0}),
        Check("dim", "pair_less", "first_seen_date", params={"other": "last_seen_date", "or_equal": False}),
    ]
    return checks


EXPECTATION_NAMES = {
    "not_null": "expect_column_values_to_not_be_null",
    "between": "expect_column_values_to_be_between",
    "pair_less": "expect_column_pair_values_A_to_be_less_than_B",
}


def validate_dim_garages(spark: SparkSession, dim: DataFrame) -> DataFrame:
    """Unexpected counts and success of each expectation on the garage dimension."""
    result = run_suite(spark, {"dim": dim}, dim_garage_expectations())
    name = F.create_map(*[x for k, v in EXPECTATION_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return result.select(
        F.element_at(name, F.col("test")).alias("expectation"),
        "column_name",
        F.col("failures").alias("unexpected"),
        (F.col("failures") == 0).alias("success"),
    )


# Reference SQL (DuckDB): the ten expectations over the garage dimension.

VALIDATE_DIM_GARAGES_SQL = f"""
WITH d AS ({BUILD_DIM_GARAGES_SQL})
SELECT 'expect_column_values_to_not_be_null' AS expectation, c AS column_name, n::BIGINT AS unexpected, n = 0 AS success
FROM (
  SELECT 'location_id' AS c, count(*) FILTER (WHERE location_id IS NULL) AS n FROM d
  UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL) FROM d
  UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL) FROM d
  UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM d
  UNION ALL SELECT 'geom', count(*) FILTER (WHERE geom IS NULL) FROM d
  UNION ALL SELECT 'first_seen_date', count(*) FILTER (WHERE first_seen_date IS NULL) FROM d
  UNION ALL SELECT 'last_seen_date', count(*) FILTER (WHERE last_seen_date IS NULL) FROM d
)
UNION ALL
SELECT 'expect_column_values_to_be_between', 'latitude',
       count(*) FILTER (WHERE latitude IS NOT NULL AND NOT latitude BETWEEN -90 AND 90)::BIGINT,
       count(*) FILTER (WHERE latitude IS NOT NULL AND NOT latitude BETWEEN -90 AND 90) = 0 FROM d
UNION ALL
SELECT 'expect_column_values_to_be_between', 'longitude',
       count(*) FILTER (WHERE longitude IS NOT NULL AND NOT longitude BETWEEN -180 AND 180)::BIGINT,
       count(*) FILTER (WHERE longitude IS NOT NULL AND NOT longitude BETWEEN -180 AND 180) = 0 FROM d
UNION ALL
SELECT 'expect_column_pair_values_A_to_be_less_than_B', 'first_seen_date',
       count(*) FILTER (WHERE NOT (first_seen_date IS NULL AND last_seen_date IS NULL)
                          AND NOT coalesce(first_seen_date < last_seen_date, false))::BIGINT,
       count(*) FILTER (WHERE NOT (first_seen_date IS NULL AND last_seen_date IS NULL)
                          AND NOT coalesce(first_seen_date < last_seen_date, false)) = 0 FROM d
"""
