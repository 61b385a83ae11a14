"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import os

import pytest

from farebox import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rides_share_one_shuffle_per_side(spark, data_root, no_broadcast):
    plan = _plan(jobs.build_rides_table(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "PushedFilters: [IsNotNull(total_amount), GreaterThan(total_amount,0.0)" in plan
    assert "store_and_fwd_flag" not in plan and "pickup_longitude" not in plan


@pytest.mark.parametrize(
    "name",
    ["vendor_peak_hour", "zero_tip_drivers", "daily_top_drivers"],
)
def test_top_k_is_cut_before_the_shuffle(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["longest_trips_by_weekday", "fastest_trips", "priciest_by_distance_band", "top_drivers_best_trips"])
def test_top_values_are_found_first_and_tied_rides_stay_in_place(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # The semi-join is above every window, so no window holds whole rides.
    assert plan.index("LeftSemi") < plan.index("Window")


SKIP_PYTHON_CHECK = {"load_rides", "saved_rides", "taxi_batch_report", "csv_folder_report", "write_result_csv", "driver_vehicle_components"}


def test_no_python_in_any_plan(spark, data_root):
    import inspect

    d = os.path.join(data_root, "sf0.001")
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != "farebox.jobs" or name in SKIP_PYTHON_CHECK:
            continue
        if any(k in name for k in ("regression", "classifier", "forecast", "clusters", "anomaly")):
            continue
        plan = _plan(fn(spark, d))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_shifts_reduce_rides_to_time_buckets_before_any_window(spark, data_root):
    lines = _plan(jobs.driver_shift_sessions(spark, os.path.join(data_root, "sf0.01"))).splitlines()
    windows = [i for i, line in enumerate(lines) if "Window [" in line]
    buckets = [i for i, line in enumerate(lines) if "HashAggregate(keys=[hack_license" in line and "count(1)" in line]
    assert windows and buckets and max(windows) < min(buckets)
