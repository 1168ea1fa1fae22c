"""Zone-containment queries against brute force (every row against every zone)
and the tariff staging against a plain-Python reading of the zones."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.functions import geo
from kerbside.plans import model_set
from kerbside.sources.readers import read_raw_tariffs
from tests.reference import normalised


def _py_rate(text):
    head = next(iter(re.split(r"[;\[]+", text.lstrip(";["))))
    number = re.sub(r"\s+", "", head.replace(",", "."))
    return float(number) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", number) else None


def _py_geom(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    kind, coords = obj.get("type"), obj.get("coordinates")
    polys = [coords] if kind == "Polygon" else coords if kind == "MultiPolygon" else None
    if not isinstance(polys, list):
        return None
    for p in polys:
        for r in p:
            if len(r) < 4 or r[0] != r[-1] or any(not isinstance(v, list) or len(v) < 2 for v in r):
                return None
    return polys


def _py_centroid(polys):
    area = cx = cy = 0.0
    for p in polys:
        for i, ring in enumerate(p):
            a = sum(ring[k][0] * ring[k + 1][1] - ring[k + 1][0] * ring[k][1] for k in range(len(ring) - 1))
            mx = sum((ring[k][0] + ring[k + 1][0]) * (ring[k][0] * ring[k + 1][1] - ring[k + 1][0] * ring[k][1]) for k in range(len(ring) - 1))
            my = sum((ring[k][1] + ring[k + 1][1]) * (ring[k][0] * ring[k + 1][1] - ring[k + 1][0] * ring[k][1]) for k in range(len(ring) - 1))
            w = (1 if i == 0 else -1) * (1 if a > 0 else -1 if a < 0 else 0)
            area += w * a
            cx += w * mx
            cy += w * my
    return None if area == 0 else (cx / (3 * area), cy / (3 * area))


def test_stage_tariffs_matches_python(spark, data_dir):
    raw = read_raw_tariffs(spark, f"{data_dir}/sf0.01/tariff_zones.parquet")
    want = []
    for z in raw.collect():
        desc = z.description["__invalid_keys__"] if z.description and z.description["__invalid_keys__"] else []
        description = desc[0]["value"] if desc else None
        polys = _py_geom(z.location_json)
        cen = _py_centroid(polys) if polys is not None else None
        for t in z.tarieven or []:
            for kv in (t["__invalid_keys__"] if t and t["__invalid_keys__"] else []):
                if kv["key"] is None:
                    continue
                periods = kv["value"]["__invalid_keys__"] if kv["value"] and kv["value"]["__invalid_keys__"] else []
                first = periods[0] if periods else None
                want.append((z.zone_id, description, polys, _py_rate(kv["key"]), first["key"] if first else None,
                             first["value"] if first else None, cen[1] if cen else None, cen[0] if cen else None))
    got = model_set.stage_tariffs(raw).collect()
    assert normalised(got, 6) == normalised(want, 6)


def _brute_zone_rows(rows, tariffs, px, py, cols):
    """Every row against every tariff row, containment tested directly."""
    t = tariffs.select(*[F.col(c).alias(f"_t_{c}") for c in cols], F.col("geom").alias("_t_geom"))
    hit = rows.join(t, geo.geometry_contains(F.col("_t_geom"), F.col(px), F.col(py)), "left")
    return hit.select(*rows.columns, *[F.col(f"_t_{c}").alias(c) for c in cols])


def test_price_comparison_equals_brute_force(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    b = jobs.Build(spark, source)
    got = model_set.mart_price_comparison(b.dim_location(), b.fact_location(), b.fact_tariffs())
    # The same steps with a brute-force zone join.
    from kerbside.operators.latest import latest_rows

    latest = latest_rows(b.fact_location(), "location_id", "scrape_datetime_cet")
    dim = b.dim_location().where(F.col("platform") == "parkbee").select("location_id", "name", "city", "country", "latitude", "longitude", "geom")
    rows = latest.join(dim, "location_id").where(F.col("utilization_rate").between(0.0, 1.0) & (F.col("hourly_price") <= 20.0))
    rows = rows.withColumn("_px", F.col("geom.lng")).withColumn("_py", F.col("geom.lat"))
    zoned = _brute_zone_rows(rows, b.fact_tariffs(), "_px", "_py", ["zone_id", "hourly_rate"])
    assert got.count() == zoned.count()
    assert normalised(got.select("location_id", "zone_id").collect()) == normalised(zoned.select("location_id", "zone_id").collect())


def test_garage_zone_prices_equals_brute_force(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    b = jobs.Build(spark, source)
    got = jobs.garage_zone_prices(spark, source)
    zoned = _brute_zone_rows(b.stage_garages_v1(), b.stage_tariffs(), "longitude", "latitude", ["zone_id", "hourly_rate", "periode", "days"])
    assert normalised(got.select("location_id", "scrape_datetime_cet", "zone_id", "city_price_per_hour", "valid_period", "valid_days").collect()) == normalised(
        zoned.select("location_id", "scrape_datetime_cet", "zone_id", "hourly_rate", "periode", "days").collect()
    )


def test_places_in_zones_and_zone_summary(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    b = jobs.Build(spark, source)
    got = jobs.places_in_tariff_zones(spark, source)
    rows = b.stage_places().select("location_id", "location_type", F.col("geom.lng").alias("_x"), F.col("geom.lat").alias("_y"))
    zoned = _brute_zone_rows(rows, b.stage_tariffs(), "_x", "_y", ["zone_id", "hourly_rate", "periode", "days"]).drop("_x", "_y")
    assert normalised(got.collect()) == normalised(zoned.collect())
    summary = {r.zone_id: r for r in jobs.zone_price_summary(spark, source).collect()}
    stg = b.stage_garages().where(F.col("hourly_price").isNotNull())
    shapes = b.stage_tariffs().where(F.col("geom").isNotNull()).select("zone_id", "geom").distinct()
    inside = stg.join(shapes, geo.geometry_contains(F.col("geom"), F.col("longitude"), F.col("latitude")))
    counts = {r.zone_id: r["count"] for r in inside.groupBy("zone_id").count().collect()}
    assert set(summary) == {r.zone_id for r in shapes.collect()}
    for zone, r in summary.items():
        assert r.snapshots == counts.get(zone, 0)
