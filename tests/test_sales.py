"""Sales figures compared with reference SQL, and forecasts of made-up series."""

import numpy as np

from shoplake.plans import sales
from tests.conftest import assert_same, duck


def test_reports_match_sql(spark, sf01, odd):
    for tables in (sf01, odd):
        assert_same(sales.revenue_cube(spark, tables), duck(tables), sales.REVENUE_CUBE_SQL)
        assert_same(sales.rolling_spend(spark, tables), duck(tables), sales.ROLLING_SPEND_SQL)


def test_changes_between_snapshots(spark):
    """Made-up rows with NULLs and repeats."""
    schema = "id long, value double"
    before = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0), (3, 3.0), (4, 4.0), (None, 1.0)], schema)
    after = spark.createDataFrame([(1, 2.0), (2, None), (3, 3.0), (5, None), (None, 1.0)], schema)
    found = sorted(tuple(r) for r in sales.snapshot_changes(before, after, "id").collect())
    assert found == [(1, 1.0, "changed", 1, 0), (1, 2.0, "changed", 0, 1), (3, 3.0, "changed", 2, 1),
                     (4, 4.0, "removed", 1, 0), (5, None, "added", 0, 1)]
    assert sales.snapshot_changes(before, before, "id").isEmpty()


def test_smoothing_continues_trend_and_weekdays():
    days = np.arange(395)
    exact = 500 + 2.0 * days + np.array([0, 40, -30, 10, 90, 200, -100])[days % 7]
    forecast, error, constant = sales.smoothed_forecast(exact[:365])
    assert np.allclose(forecast, exact[365:], rtol=0.01) and error < 1 < constant
    noisy = exact + np.random.default_rng(1).normal(0, 20, len(days))
    forecast, error, constant = sales.smoothed_forecast(noisy[:365])
    assert error < constant / 2 and np.sqrt(((forecast - noisy[365:]) ** 2).mean()) < 60
    assert sales.smoothed_forecast(exact[:30])[1:] == (None, None)
    assert np.allclose(sales.smoothed_forecast(np.array([5.0]))[0].shape, (30,))


def test_every_region_is_forecast(spark, sf01):
    rows = sales.forecast_by_smoothing(spark, sf01).toPandas()
    assert (rows.groupby("administrative_unit", dropna=False).size() == 30).all()
    regions = {r[0] for r in duck(sf01).sql(f"SELECT DISTINCT administrative_unit FROM ({sales.REGIONS_SQL})").fetchall()}
    assert set(rows.administrative_unit.where(rows.administrative_unit.notna(), None)) == regions | {None}
    assert rows.forecast.notna().all() and (rows.holdout_rmse <= 1.2 * rows.constant_rmse).mean() > 0.5
