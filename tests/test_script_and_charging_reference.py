"""Script-set and charging-star tables against their reference SQL."""

from __future__ import annotations

import pytest

from kerbside import jobs
from kerbside.plans import charging, script_set
from tests.conftest import source_for
from tests.reference import assert_same_rows

CASES = [
    ("stage_garages_v1", jobs.stage_garages_v1, script_set.STAGE_GARAGES_V1_SQL),
    ("build_fact_garages", jobs.build_fact_garages, script_set.BUILD_FACT_GARAGES_SQL),
    ("build_dim_garages", jobs.build_dim_garages, script_set.BUILD_DIM_GARAGES_SQL),
    ("stage_parking_candidates", jobs.stage_parking_candidates, script_set.STAGE_PARKING_CANDIDATES_SQL),
    ("build_dim_places", jobs.build_dim_places, script_set.BUILD_DIM_PLACES_SQL),
    ("build_fact_parking_candidates", jobs.build_fact_parking_candidates, script_set.BUILD_FACT_PARKING_CANDIDATES_SQL),
    ("stage_charging", jobs.stage_charging, charging.STAGE_CHARGING_SQL),
    ("build_fact_charging", jobs.build_fact_charging, charging.BUILD_FACT_CHARGING_SQL),
    ("build_dim_charging", jobs.build_dim_charging, charging.BUILD_DIM_CHARGING_SQL),
    ("mart_charging_summary", jobs.mart_charging_summary, charging.MART_CHARGING_SUMMARY_SQL),
    ("mart_nearest_garage_v1", jobs.mart_nearest_garage_v1, script_set.MART_NEAREST_GARAGE_V1_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, job, sql, scale):
    source = source_for(data_dir, scale)
    assert_same_rows(job(spark, source), source, sql)
