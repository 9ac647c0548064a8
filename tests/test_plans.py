"""Physical plans: scans are pruned and filtered, marts stay in the JVM, and the holiday
join never meets individual readings."""
from flowmarts.operators import marts as M
from flowmarts.operators import periods as P
from flowmarts.operators import weather as W
from flowmarts.plans import inputs, jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_is_pruned_and_filtered(spark, small):
    plan = _plan(M.hourly_profile(inputs.clean(spark, small)))
    assert "IsNotNull(q)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "etat_barre" not in scan and "batch_id" not in scan and "geo_point_2d" not in scan


def test_no_python_in_core_marts(spark, small):
    clean = inputs.clean(spark, small)
    for df in [M.hourly_profile(clean), M.segment_ranking(clean),
               P.flow_by_holiday(clean, inputs.periods(spark, small)),
               W.flow_by_weather_history(clean, inputs.city_hours(spark, small))]:
        plan = _plan(df)
        assert "PythonEval" not in plan and "ArrowEval" not in plan


def test_deduplication_sorts_only_after_the_shuffle(spark, small):
    plan = _plan(inputs.deduped(spark, small))
    assert plan.count("Sort [") == 1 and "WindowGroupLimit" not in plan
    without_location = inputs.deduped(spark, small, location=False)
    assert "geo_point_2d" not in _plan(without_location)
    whole = inputs.deduped(spark, small).drop("location")
    assert whole.exceptAll(without_location).isEmpty() and without_location.exceptAll(whole).isEmpty()


def test_deduplication_shuffles_only_what_is_used(spark, small):
    few = ["sensor_id", "ts", "flow", "hour_of_day"]
    flows = inputs.deduped(spark, small, columns=few)
    plan = _plan(flows)
    assert "batch_id" not in plan and "libelle" not in plan and "etat_trafic" not in plan
    whole = inputs.deduped(spark, small).select(*few)
    assert whole.exceptAll(flows).isEmpty() and flows.exceptAll(whole).isEmpty()


def test_traffic_index_saves_only_sums(spark, small, monkeypatch):
    saved, save = [], type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, *a, **b: saved.append(df) or save(df, *a, **b))
    jobs.traffic_index(spark, small)
    assert len(saved) == 1 and "day_of_week" not in saved[0].columns
    assert _plan(saved[0]).split("Initial Plan")[0].count("Exchange") == 1


def test_segment_holiday_profile_deduplicates_once(spark, small):
    plan = _plan(jobs.segment_holiday_weekday_profile(spark, small))
    assert len([line for line in plan.splitlines() if "FileScan" in line and "batch_id" in line]) == 1


def _version_scans(plan):
    """Scans of the readings with their batches, which only de-duplication needs."""
    return len([line for line in plan.splitlines() if "FileScan" in line and "batch_id" in line])


def test_deduplicated_readings_of_a_sensor_stay_together(spark, small):
    assert _plan(jobs.congestion_episodes(spark, small)).count("Exchange") == 1


def test_weekly_change_deduplicates_once(spark, small):
    assert _version_scans(_plan(jobs.week_over_week_change(spark, small))) == 1


def test_outliers_are_found_without_a_join(spark, small):
    assert "Join" not in _plan(jobs.flow_outliers(spark, small))


def test_changeover_traffic_shuffles_the_segments_once(spark, small):
    assert _plan(jobs.holiday_changeover_traffic(spark, small)).count("Exchange hashpartitioning(segment") == 1


def test_batch_report_keeps_no_table_of_distinct_rows(spark, small):
    plan = _plan(jobs.batch_quality_report(spark, small))
    assert not [line for line in plan.splitlines() if "HashAggregate(keys=" in line and "t_1h" in line.split("functions=")[0]]


def test_duplicates_report_shuffles_once(spark, small):
    plan = _plan(jobs.duplicate_readings_report(spark, small))
    all_rows = plan[plan.index("Window"):]  # the steps above only see repeated keys
    assert all_rows.count("Exchange") == 1 and "Expand" not in all_rows


def test_training_table_deduplicates_once(spark, small):
    assert _version_scans(_plan(jobs.forecast_training_table(spark, small))) == 1
