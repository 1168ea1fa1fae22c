"""The forecast's tables are fitted once, however often they are used."""

from __future__ import annotations

from kerbside.plans.forecast import MODEL_LEVELS, apply_tables, fit_tables


def test_fitted_tables_are_kept_and_the_most_specific_wins(spark):
    rows = [("a", "Mon", 8, 0.2), ("a", "Mon", 8, 0.4), ("a", "Tue", 8, 0.9), ("a", "Tue", 9, 0.5)]
    train = spark.createDataFrame(rows, "location_id string, parking_from_weekday string, parking_from_hour long, utilization_rate double")
    fitted = fit_tables(train, MODEL_LEVELS, "median")
    assert all(table.storageLevel.useMemory for table in fitted[0])

    asked = spark.createDataFrame(
        [("a", "Mon", 8, 1), ("a", "Mon", 8, 1), ("a", "Wed", 8, 2), ("a", "Wed", 10, 3), ("b", "Mon", 8, 4)],
        "location_id string, parking_from_weekday string, parking_from_hour long, n long")
    got = sorted((r.n, round(r.estimate, 9)) for r in apply_tables(asked, MODEL_LEVELS, fitted, "estimate").collect())
    assert got == [(1, 0.3), (1, 0.3), (2, 0.4), (3, 0.45), (4, 0.45)]
