"""Zone quarantine, garage history and daily street-price positions against
plain Python or brute force."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.functions import geo
from kerbside.plans import analytics, history


def _key(v):
    return (v is not None, v)


def test_history_matches_python(spark, data_dir):
    stg = jobs.Build(spark, f"{data_dir}/sf0.01").stage_garages()
    got = {(r.location_id, r.version): (r.name, r.city, r.country, r.latitude, r.longitude, r.valid_from, r.valid_to, r.is_current)
           for r in history.garage_history(stg).collect()}
    rows = defaultdict(set)
    for r in stg.where(F.col("scrape_datetime_cet").isNotNull()).collect():
        rows[r.location_id].add((r.scrape_datetime_cet, r.name, r.city, r.country, r.latitude, r.longitude))
    want = {}
    for loc, items in rows.items():
        ordered = sorted(items, key=lambda t: (t[0], *[_key(v) for v in t[1:]]))
        starts = [t for i, t in enumerate(ordered) if i == 0 or t[1:] != ordered[i - 1][1:]]
        for v, t in enumerate(starts, start=1):
            nxt = starts[v][0] if v < len(starts) else None
            want[(loc, v)] = (*t[1:], t[0], nxt, nxt is None)
    assert got == want


def test_city_price_position_equals_brute_force(spark, data_dir):
    b = jobs.Build(spark, f"{data_dir}/sf0.001")
    got = {(r.city, r.scrape_date): r for r in analytics.city_price_position_daily(b.stage_garages(), b.stage_tariffs()).collect()}
    rows = b.stage_garages().where(F.col("hourly_price").isNotNull() & F.col("scrape_datetime_cet").isNotNull())
    rows = rows.withColumn("_rid", F.monotonically_increasing_id())
    t = b.stage_tariffs().where(F.col("geom").isNotNull())
    rate = rows.join(t.select("geom", "hourly_rate"), geo.geometry_contains(F.col("geom"), F.col("longitude"), F.col("latitude")), "left")
    per_row = rate.groupBy("_rid", "city", "scrape_datetime_cet", "hourly_price").agg(F.min("hourly_rate").alias("street"))
    want = per_row.groupBy("city", F.to_date("scrape_datetime_cet").alias("scrape_date")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(F.col("hourly_price") < F.col("street")).alias("garage_cheaper"),
        F.count_if(F.col("street").isNull()).alias("no_street_rate"),
    ).collect()
    assert len(want) == len(got)
    for w in want:
        g = got[(w.city, w.scrape_date)]
        assert (g.snapshots, g.garage_cheaper, g.no_street_rate) == (w.snapshots, w.garage_cheaper, w.no_street_rate)
        assert g.garage_cheaper + g.street_cheaper + g.equal + g.no_street_rate == g.snapshots
