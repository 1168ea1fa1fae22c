"""Analytics queries against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from kerbside import jobs
from kerbside.plans import analytics
from tests.reference import assert_same_rows

CASES = [
    ("garage_hourly_utilization", jobs.garage_hourly_utilization, analytics.GARAGE_HOURLY_UTILIZATION_SQL),
    ("garage_price_changes", jobs.garage_price_changes, analytics.GARAGE_PRICE_CHANGES_SQL),
    ("place_rating_changes", jobs.place_rating_changes, analytics.PLACE_RATING_CHANGES_SQL),
    ("stale_garages", jobs.stale_garages, analytics.STALE_GARAGES_SQL),
    ("charging_connector_availability", jobs.charging_connector_availability, analytics.CHARGING_CONNECTOR_AVAILABILITY_SQL),
    ("weekly_city_price_index", jobs.weekly_city_price_index, analytics.WEEKLY_CITY_PRICE_INDEX_SQL),
    ("garage_availability_daily", jobs.garage_availability_daily, analytics.GARAGE_AVAILABILITY_DAILY_SQL),
    ("charging_brand_summary", jobs.charging_brand_summary, analytics.CHARGING_BRAND_SUMMARY_SQL),
    ("garage_moves", jobs.garage_moves, analytics.GARAGE_MOVES_SQL),
    ("price_outlier_snapshots", jobs.price_outlier_snapshots, analytics.PRICE_OUTLIER_SNAPSHOTS_SQL),
    ("garage_place_pairs_within_radius", jobs.garage_place_pairs_within_radius, analytics.GARAGE_PLACE_PAIRS_WITHIN_RADIUS_SQL),
    ("nearest_charging_station_per_garage", jobs.nearest_charging_station_per_garage, analytics.NEAREST_CHARGING_STATION_PER_GARAGE_SQL),
    ("match_places_to_garages", jobs.match_places_to_garages, analytics.MATCH_PLACES_TO_GARAGES_SQL),
    ("garage_catchment_demand", jobs.garage_catchment_demand, analytics.GARAGE_CATCHMENT_DEMAND_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, job, sql):
    source = f"{data_dir}/sf0.01"
    assert_same_rows(job(spark, source), source, sql)


def test_snapshots_are_spread_before_repeats_are_looked_for(spark, data_dir):
    plan = jobs.garage_hourly_utilization(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    aggregated, read = plan.split("Exchange hashpartitioning")
    assert "HashAggregate" in aggregated and "Aggregate" not in read
