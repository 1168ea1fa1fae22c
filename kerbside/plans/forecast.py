"""Garage occupancy forecast for later parking windows.

Reference point: the training mean of the same garage, weekday and hour of the
window start, else of the garage, else of all training rows.

Model: a back-off table of training *medians*: per garage, weekday and hour;
else per garage and hour; else per garage; else overall. The median minimises
absolute error, which is how the forecast is judged, and it is robust to the
outlying occupancies that pull means around. The table is checked on the last
training week (fitted on the weeks before it); if it does not beat the reference
point there, the forecast falls back to the reference point. Everything is
grouped aggregation, so training scales with the snapshot history.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.quantiles import exact_median

# Snapshots whose window starts before this instant train the model; later ones test it.
TRAIN_CUTOFF = datetime(2026, 1, 18, tzinfo=timezone.utc)
VALIDATION_DAYS = 7

MODEL_LEVELS = [
    ["location_id", "parking_from_weekday", "parking_from_hour"],
    ["location_id", "parking_from_hour"],
    ["location_id"],
]
FORECAST_COLUMNS = [*MODEL_LEVELS[0], "scrape_datetime_cet", "parking_from_cet", "utilization_rate"]
BASELINE_LEVELS = [
    ["location_id", "parking_from_weekday", "parking_from_hour"],
    ["location_id"],
]


def forecast_rows(stg: DataFrame) -> DataFrame:
    """Distinct snapshots usable for training and testing."""
    return stg.where(
        F.col("location_id").isNotNull()
        & F.col("parking_from_cet").isNotNull()
        & F.col("utilization_rate").between(0.0, 1.0)
    ).distinct()


def split(rows: DataFrame, cutoff: datetime = TRAIN_CUTOFF) -> tuple[DataFrame, DataFrame]:
    before = F.col("parking_from_cet") < F.lit(cutoff)
    return rows.where(before), rows.where(~before)


def fit_tables(train: DataFrame, levels: list[list[str]], statistic: str) -> tuple[list[DataFrame], object]:
    """One table per level (its keys plus ``_est<i>``) and the overall estimate."""
    tables = []
    for i, keys in enumerate(levels):
        if statistic == "median":
            table = exact_median(train, keys, "utilization_rate", f"_est{i}")
        else:
            table = train.groupBy(*keys).agg(F.avg("utilization_rate").alias(f"_est{i}"))
        tables.append(table.cache())
    if statistic == "median":
        overall = exact_median(train.withColumn("_all", F.lit(1)), ["_all"], "utilization_rate", "_o").select("_o").scalar()
    else:
        overall = train.select(F.avg("utilization_rate")).scalar()
    return tables, overall


def apply_tables(rows: DataFrame, levels: list[list[str]], fitted: tuple[list[DataFrame], object], out: str) -> DataFrame:
    """Attach the most specific available estimate, clamped to [0, 1].

    It is looked up once for each distinct key of the first level, so the rows move for one join only.
    """
    tables, overall = fitted
    known = rows.select(*levels[0]).distinct()
    for keys, t in zip(levels, tables):
        known = known.join(t, keys, "left")
    est = F.coalesce(*[F.col(f"_est{i}") for i in range(len(levels))], overall)
    clamped = F.least(F.greatest(est, F.lit(0.0)), F.lit(1.0))
    return rows.join(known.select(*levels[0], clamped.alias(out)), levels[0], "left")


def _mae(col: str) -> Column:
    return F.avg(F.abs(F.col(col) - F.col("utilization_rate")))


def validate(train: DataFrame, cutoff: datetime) -> dict:
    """Model and reference error on the last training week, fitted on the weeks before."""
    valid_from = cutoff - timedelta(days=VALIDATION_DAYS)
    early = train.where(F.col("parking_from_cet") < F.lit(valid_from))
    late = train.where(F.col("parking_from_cet") >= F.lit(valid_from))
    scored = apply_tables(late, MODEL_LEVELS, fit_tables(early, MODEL_LEVELS, "median"), "_m")
    scored = apply_tables(scored, BASELINE_LEVELS, fit_tables(early, BASELINE_LEVELS, "mean"), "_b")
    return scored.select(_mae("_m").alias("validation_mae_model"), _mae("_b").alias("validation_mae_baseline")).first().asDict()


def utilization_forecast(stg: DataFrame, cutoff: datetime = TRAIN_CUTOFF) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Predictions for every test row, the learned model tables (stacked, with the
    cut-off) and a one-row report of model and reference test error."""
    # Repeats are told by all columns, so they go first. What is left is narrow and used many times, mostly by garage and hour.
    rows = forecast_rows(stg).select(*FORECAST_COLUMNS).repartition("location_id", "parking_from_hour").cache()
    train, test = split(rows, cutoff)
    checked = validate(train, cutoff)
    m, b = checked["validation_mae_model"], checked["validation_mae_baseline"]
    use_model = m is None or b is None or m <= b
    model = fit_tables(train, MODEL_LEVELS, "median")
    baseline = fit_tables(train, BASELINE_LEVELS, "mean")
    scored = apply_tables(test, BASELINE_LEVELS, baseline, "_baseline")
    if use_model:
        scored = apply_tables(scored, MODEL_LEVELS, model, "predicted_utilization")
    else:
        scored = scored.withColumn("predicted_utilization", F.col("_baseline"))
    predictions = scored.select(
        "location_id", "scrape_datetime_cet", "parking_from_cet", "utilization_rate", "predicted_utilization", "_baseline"
    )
    report = predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        _mae("predicted_utilization").alias("mae_model"),
        _mae("_baseline").alias("mae_baseline"),
    ).select(
        "*",
        F.lit(cutoff).alias("train_cutoff"),
        F.lit(use_model).alias("uses_model"),
        F.lit(m).cast("double").alias("validation_mae_model"),
        F.lit(b).cast("double").alias("validation_mae_baseline"),
    )
    tables, overall = model
    stacked = None
    for i, (keys, t) in enumerate(zip(MODEL_LEVELS, tables)):
        part = t.select(
            F.lit(i).alias("level"),
            *[
                (F.col(k) if k in keys else F.lit(None)).cast(c_type).alias(k)
                for k, c_type in [("location_id", "string"), ("parking_from_weekday", "string"), ("parking_from_hour", "bigint")]
            ],
            F.col(f"_est{i}").alias("estimate"),
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    stacked = stacked.withColumn("train_cutoff", F.lit(cutoff)).withColumn("overall_estimate", F.lit(overall).cast("double"))
    return predictions.drop("_baseline"), stacked, report
