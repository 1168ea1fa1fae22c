"""Model-set tables against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from kerbside import jobs
from kerbside.plans import model_set
from tests.conftest import source_for
from tests.reference import assert_same_rows

CASES = [
    ("stage_garages", jobs.stage_garages, model_set.STAGE_GARAGES_SQL),
    ("stage_places", jobs.stage_places, model_set.STAGE_PLACES_SQL),
    ("build_dim_location", jobs.build_dim_location, model_set.BUILD_DIM_LOCATION_SQL),
    ("build_fact_location", jobs.build_fact_location, model_set.BUILD_FACT_LOCATION_SQL),
    ("mart_price_trend", jobs.mart_price_trend, model_set.MART_PRICE_TREND_SQL),
    ("mart_nearest_garage", jobs.mart_nearest_garage, model_set.MART_NEAREST_GARAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, job, sql, scale):
    source = source_for(data_dir, scale)
    assert_same_rows(job(spark, source), source, sql)
