"""Hand-worked results on a tiny landed fixture (all rows made up for the test): two
sensors under one label, null measures, a null label, a zero flow, a time off the hour,
a local midnight that is the previous day in UTC, a repeated batch row, a calendar with
touching and overlapping periods and a weather document whose wind array is short."""

import json

import pytest

from flowmarts.operators import marts as M
from flowmarts.operators import periods as P
from flowmarts.operators import weather as W
from flowmarts.operators.readings import clean_readings
from flowmarts.sources.readers import read_bronze_json, read_calendar_json, read_hourly_documents

BATCH_1 = [
    {"iu_ac": "101", "libelle": "Av_A", "t_1h": "2024-01-07T08:00:00+01:00", "q": 100, "k": 10.0,
     "etat_trafic": "free", "geo_point_2d": {"lon": 2.3, "lat": 48.8}, "extra": "dropped"},
    {"iu_ac": "102", "libelle": "Av_A", "t_1h": "2024-01-07T08:00:00+01:00", "q": 200, "k": None},
    {"iu_ac": "101", "libelle": "Av_A", "t_1h": "2024-01-08T00:00:00+01:00", "q": 30, "k": 2.0},
    {"iu_ac": "101", "libelle": "Av_A", "t_1h": "2024-01-08T08:00:00+01:00", "q": 600, "k": 30.0},
    {"iu_ac": "201", "libelle": "Bd_B", "t_1h": "2024-01-08T08:30:00+01:00", "q": 400, "k": 20.0},
    {"iu_ac": "201", "libelle": "Bd_B", "t_1h": "2024-01-08T09:00:00+01:00", "q": None, "k": 5.0},
    {"iu_ac": "301", "libelle": None, "t_1h": "2024-01-09T09:00:00+01:00", "q": 0, "k": None},
]
BATCH_2 = [{"iu_ac": "201", "libelle": "Bd_B", "t_1h": "2024-01-08T08:30:00+01:00", "q": 400, "k": 20.0}]
CALENDAR = [
    {"description": "winter", "start_date": "2023-12-22T23:00:00+00:00", "end_date": "2024-01-07T23:00:00+00:00",
     "zones": "Zone C"},
    {"description": "bridge", "start_date": "2024-01-07T07:00:00+00:00", "end_date": "2024-01-07T12:00:00+00:00",
     "zones": "Zone C"},
    {"description": "spring", "start_date": "2024-04-05T22:00:00+00:00", "end_date": "2024-04-21T22:00:00+00:00",
     "zones": "Zone C"},
    {"description": "other", "start_date": "2024-01-01T00:00:00+00:00", "end_date": "2024-01-31T00:00:00+00:00",
     "zones": "Zone A"},
]
WEATHER = {"latitude": 48.8566, "longitude": 2.3522,
           "hourly": {"time": ["2024-01-07T08:00", "2024-01-08T00:00", "2024-01-08T08:00", "2024-01-09T09:00"],
                      "temperature_2m": [2.0, -1.0, 2.0, 5.0], "precipitation": [0.0, 0.0, 1.5, 0.2],
                      "windspeed_10m": [10.0, 12.0, 20.0]}}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("landed")
    raw = root / "raw"
    raw.mkdir()
    (raw / "batch_1.json").write_text(json.dumps(BATCH_1))
    (raw / "batch_2.json").write_text(json.dumps(BATCH_2))
    (root / "calendar.json").write_text("\n".join(json.dumps(r) for r in CALENDAR))
    (root / "weather.json").write_text(json.dumps(WEATHER))
    silver = clean_readings(read_bronze_json(spark, str(raw)))
    periods = P.zone_periods(read_calendar_json(spark, str(root / "calendar.json")))
    hours = W.snapshot_hours(read_hourly_documents(spark, str(root / "weather.json")))
    return silver, periods, hours


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_silver(landed):
    silver, _, _ = landed
    assert silver.count() == 7
    assert sorted(r.day_of_week for r in silver.collect()) == [1, 1, 2, 2, 2, 2, 3]


def test_hourly_profile(landed):
    silver, _, _ = landed
    assert rows(M.hourly_profile(silver)) == [(None, 9, 0.0, None, 1), ("Av_A", 0, 30.0, 2.0, 1),
                                             ("Av_A", 8, 300.0, 20.0, 3), ("Bd_B", 8, 400.0, 20.0, 2)]


def test_segment_ranking(landed):
    silver, _, _ = landed
    assert rows(M.segment_ranking(silver)) == [("Bd_B", 400.0), ("Av_A", 232.5), (None, 0.0)]


def test_flow_by_weather(landed):
    silver, _, hours = landed
    got = rows(W.flow_by_weather(silver, hours))
    assert got[:3] == [(None, None, 0.0), (-1.0, 0.0, 30.0), (2.0, 0.0, 150.0)]
    assert got[3][:2] == (2.0, 1.5) and got[3][2] == pytest.approx(466.6666666666667)


def test_flow_by_holiday_pairs(landed):
    silver, periods, _ = landed
    assert sorted(rows(P.flow_by_holiday(silver, periods)), key=str) == [(False, 285.0), (True, 126.0)]


def test_flow_by_holiday_once(landed):
    silver, periods, _ = landed
    got = sorted(rows(P.flow_by_holiday_once(silver, periods)), key=str)
    assert got == [(False, 350.0, 4), (True, 110.0, 3)]


def test_flow_by_period(landed):
    silver, periods, _ = landed
    got = sorted((r.period, r.avg_flow) for r in P.flow_by_period(silver, periods).collect())
    assert got == [("bridge", 150.0), ("winter", 110.0)]


def test_empty_calendar_gives_no_rows(landed):
    silver, periods, _ = landed
    assert P.flow_by_holiday(silver, periods.limit(0)).count() == 0


def test_empty_batch_keeps_schema(spark, tmp_path):
    (tmp_path / "empty.json").write_text("[]")
    df = clean_readings(read_bronze_json(spark, str(tmp_path)))
    assert df.count() == 0 and "hour_of_day" in df.columns


def test_missing_weather_array_fails(spark, tmp_path):
    doc = {"latitude": 1.0, "longitude": 2.0, "hourly": {"time": ["2024-01-01T00:00"], "temperature_2m": [1.0],
                                                        "windspeed_10m": [1.0]}}
    (tmp_path / "w.json").write_text(json.dumps(doc))
    with pytest.raises(Exception):
        W.snapshot_hours(read_hourly_documents(spark, str(tmp_path / "w.json"))).collect()
