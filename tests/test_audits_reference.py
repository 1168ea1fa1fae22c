"""Audits, profiles and the points-of-interest mart against their reference SQL."""

from __future__ import annotations

import pytest

from kerbside import jobs
from kerbside.plans import approx, audits, model_set, quality_suites
from tests.reference import assert_same_rows

CASES = [
    ("duplicate_place_fetches", jobs.duplicate_place_fetches, audits.DUPLICATE_PLACE_FETCHES_SQL),
    ("table_daily_counts", jobs.table_daily_counts, audits.TABLE_DAILY_COUNTS_SQL),
    ("duplicate_dim_keys", jobs.duplicate_dim_keys, audits.DUPLICATE_DIM_KEYS_SQL),
    ("orphan_fact_locations", jobs.orphan_fact_locations, audits.ORPHAN_FACT_LOCATIONS_SQL),
    ("first_seen_cohorts", jobs.first_seen_cohorts, audits.FIRST_SEEN_COHORTS_SQL),
    ("garage_volume_profile", jobs.garage_volume_profile, audits.GARAGE_VOLUME_PROFILE_SQL),
    ("price_trend_coverage", jobs.price_trend_coverage, audits.PRICE_TREND_COVERAGE_SQL),
    ("reconcile_layers", jobs.reconcile_layers, audits.RECONCILE_LAYERS_SQL),
    ("heavy_hitter_garages", jobs.heavy_hitter_garages, approx.HEAVY_HITTER_GARAGES_SQL),
    ("mart_points_of_interest", jobs.mart_points_of_interest, model_set.MART_POINTS_OF_INTEREST_SQL),
    ("validate_dim_garages", jobs.validate_dim_garages, quality_suites.VALIDATE_DIM_GARAGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, job, sql, scale):
    source = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, source), source, sql)
