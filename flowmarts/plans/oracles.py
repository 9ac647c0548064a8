"""Plain SQL statements of what the jobs compute, for DuckDB over the landed tables
(registered as views under their table names). They restate each result directly —
plain joins and aggregates, no pre-aggregation — so the test suite can check the Spark
jobs against an independent formulation. Timestamps come out as naive UTC.
"""

TZ = "Europe/Paris"

_WALL_FORMATS = "['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']"
_OFFSET_FORMATS = "['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M%z']"


def _wall(col: str) -> str:
    """Wall-clock text in TZ -> instant; ambiguous -> earlier, skipped -> one hour later."""
    naive = f"try_strptime({col}, {_WALL_FORMATS})"
    return (f"least(timezone('{TZ}', {naive}), "
            f"timezone('{TZ}', {naive} - INTERVAL 1 HOUR) + INTERVAL 1 HOUR)")


def _valid_date(col: str) -> str:
    """The leading yyyy-MM-dd is a real calendar date (strptime would roll Feb 30 over)."""
    d = f"try_strptime(substr({col}, 1, 10), '%Y-%m-%d')"
    return f"strftime({d}, '%Y-%m-%d') = substr({col}, 1, 10)"


def _instant(col: str) -> str:
    offset = f"try_strptime(regexp_replace({col}, 'Z$', '+00:00'), {_OFFSET_FORMATS})"
    return f"CASE WHEN {_valid_date(col)} THEN coalesce({offset}, {_wall(col)}) END"


def _instant_wall(col: str) -> str:
    return f"CASE WHEN {_valid_date(col)} THEN {_wall(col)} END"


def _bound(col: str, wall_clock: bool = True) -> str:
    offset = f"try_strptime(regexp_replace({col}, 'Z$', '+00:00'), {_OFFSET_FORMATS})"
    midnight = _wall(col + " || 'T00:00'")
    date_only = f"CASE WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN {midnight} END"
    parts = [offset] + ([_wall(col)] if wall_clock else []) + [date_only]
    return f"CASE WHEN {_valid_date(col)} THEN coalesce({', '.join(parts)}) END"


def _utc(col: str) -> str:
    return f"timezone('UTC', {col})"


def _floor_hour(col: str) -> str:
    return f"to_timestamp(floor(epoch({col}) / 3600) * 3600)"


def _local(col: str) -> str:
    return f"timezone('{TZ}', {col})"


# Typed readings with lineage, all rows (ts as TIMESTAMPTZ).
TYPED = f"""typed AS (
  SELECT batch_id, fetched_at, iu_ac AS sensor_id, libelle AS segment, {_instant('t_1h')} AS ts,
         q AS flow, k AS occupancy, etat_trafic AS state, geo_point_2d AS location
  FROM road_readings),
typed2 AS (
  SELECT *, CAST(hour({_local('ts')}) AS INTEGER) AS hour_of_day,
         CAST(dayofweek({_local('ts')}) + 1 AS INTEGER) AS day_of_week
  FROM typed),
clean AS (SELECT * FROM typed2 WHERE flow IS NOT NULL),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, ts ORDER BY fetched_at DESC, flow DESC, batch_id ASC,
                                  occupancy DESC NULLS LAST, state ASC NULLS LAST, segment ASC NULLS LAST, location.lon ASC NULLS LAST, location.lat ASC NULLS LAST) AS rn
    FROM clean WHERE sensor_id IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1)"""

PERIODS = f"""periods AS (
  SELECT description AS period, {_bound('start_date')} AS starts_at, {_bound('end_date')} AS ends_at
  FROM holiday_calendar WHERE lower(trim(zones)) = 'zone c')"""

FLAGS = """flags AS (
  SELECT c.ts, bool_or(p.period IS NOT NULL) AS in_period
  FROM (SELECT DISTINCT ts FROM clean WHERE ts IS NOT NULL) c
  LEFT JOIN periods p ON p.starts_at IS NOT NULL AND p.ends_at IS NOT NULL
       AND c.ts >= p.starts_at AND c.ts <= p.ends_at
  GROUP BY c.ts)"""

WEATHER_HOURLY = f"""docs AS (
  SELECT *, least(len(hourly.time), len(hourly.temperature_2m), len(hourly.precipitation),
                  len(hourly.windspeed_10m)) AS n
  FROM weather_forecasts
  WHERE hourly IS NOT NULL AND hourly.time IS NOT NULL AND hourly.temperature_2m IS NOT NULL
    AND hourly.precipitation IS NOT NULL AND hourly.windspeed_10m IS NOT NULL),
wh AS (
  SELECT latitude, longitude, fetched_at, CAST(i - 1 AS INTEGER) AS step, hourly.time[i] AS local_time,
         {_instant_wall('hourly.time[i]')} AS ts, hourly.temperature_2m[i] AS temperature,
         hourly.precipitation[i] AS precipitation, hourly.windspeed_10m[i] AS wind
  FROM docs, range(1, n + 1) AS r(i)),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude, ts
                                 ORDER BY fetched_at DESC, step ASC, temperature ASC NULLS LAST) AS rn
    FROM wh WHERE ts IS NOT NULL) WHERE rn = 1),
city AS (SELECT * FROM latest WHERE latitude = 48.86 AND longitude = 2.34)"""

SILVER_COLS = (f"sensor_id, segment, {_utc('ts')} AS ts, flow, occupancy, state, location, "
               "hour_of_day, day_of_week")

BRONZE_TO_SILVER = f"WITH {TYPED}\nSELECT {SILVER_COLS} FROM clean"

HOURLY_PROFILE = f"""WITH {TYPED}
SELECT segment, hour_of_day, avg(flow) AS avg_flow, avg(occupancy) AS avg_occupancy, count(*) AS n_readings
FROM clean GROUP BY segment, hour_of_day
ORDER BY segment ASC NULLS FIRST, hour_of_day ASC NULLS FIRST"""

SEGMENT_RANKING = f"""WITH {TYPED}
SELECT segment, avg(flow) AS avg_flow FROM clean GROUP BY segment
ORDER BY avg_flow DESC, segment ASC NULLS FIRST"""

FILTER_DAY = f"""WITH {TYPED}
SELECT {SILVER_COLS} FROM clean
WHERE ts >= timezone('{TZ}', TIMESTAMP '2024-06-12 00:00:00')
  AND ts < timezone('{TZ}', TIMESTAMP '2024-06-13 00:00:00')"""

DEDUPE_READINGS = f"""WITH {TYPED}
SELECT sensor_id, {_utc('ts')} AS ts, segment, flow, occupancy, state, location, hour_of_day, day_of_week,
       batch_id, {_utc('fetched_at')} AS fetched_at
FROM dedup"""

TOP_SEGMENTS = f"""WITH {TYPED}
SELECT CAST(row_number() OVER (ORDER BY avg_flow DESC, segment ASC NULLS FIRST) AS INTEGER) AS rank, segment, avg_flow
FROM (SELECT segment, avg(flow) AS avg_flow FROM clean GROUP BY segment)
ORDER BY avg_flow DESC, segment ASC NULLS FIRST LIMIT 10"""

SEGMENT_RANK_DENSE = f"""WITH {TYPED}
SELECT segment, avg_flow, CAST(dense_rank() OVER (ORDER BY avg_flow DESC) AS INTEGER) AS flow_rank,
       count(*) OVER () AS n_segments
FROM (SELECT segment, avg(flow) AS avg_flow FROM clean GROUP BY segment)"""

PEAK_HOUR_PER_SEGMENT = f"""WITH {TYPED},
prof AS (SELECT segment, hour_of_day, avg(flow) AS avg_flow, count(*) AS n_readings
         FROM clean WHERE hour_of_day IS NOT NULL GROUP BY segment, hour_of_day)
SELECT segment, hour_of_day AS peak_hour, avg_flow AS peak_avg_flow, n_readings AS peak_n_readings FROM (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY avg_flow DESC, hour_of_day ASC) AS rn FROM prof)
WHERE rn = 1"""

HOURLY_PROFILE_WIDE = f"""WITH {TYPED},
prof AS (SELECT segment, hour_of_day, avg(flow) AS avg_flow, count(*) AS n_readings
         FROM clean WHERE hour_of_day IS NOT NULL GROUP BY segment, hour_of_day)
SELECT segment, {', '.join(f'max(CASE WHEN hour_of_day = {h} THEN avg_flow END) AS h{h:02d}' for h in range(24))},
       CAST(sum(n_readings) AS BIGINT) AS n_readings
FROM prof GROUP BY segment"""

WEEKDAY_HOUR_PROFILE = f"""WITH {TYPED}
SELECT segment, day_of_week, hour_of_day, avg(flow) AS avg_flow, avg(occupancy) AS avg_occupancy,
       count(*) AS n_readings
FROM dedup GROUP BY segment, day_of_week, hour_of_day"""

DAILY = f"""daily AS (
  SELECT segment, CAST({_local('ts')} AS DATE) AS day, count(*) AS n_readings, sum(flow) AS total_flow,
         sum(flow) / count(*) AS avg_flow, max(flow) AS max_flow, count(DISTINCT sensor_id) AS n_sensors
  FROM dedup GROUP BY segment, CAST({_local('ts')} AS DATE))"""

DAILY_SEGMENT_FLOW = f"WITH {TYPED},\n{DAILY}\nSELECT * FROM daily"

TOP_SEGMENTS_PER_DAY = f"""WITH {TYPED},
{DAILY}
SELECT day, CAST(rn AS INTEGER) AS rank, segment, total_flow FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY total_flow DESC, segment ASC NULLS FIRST) AS rn
  FROM daily) WHERE rn <= 3"""

ROLLING_7DAY_SEGMENT_FLOW = f"""WITH {TYPED},
{DAILY}
SELECT a.segment, a.day, a.total_flow, CAST(count(*) AS INTEGER) AS n_days, avg(b.total_flow) AS rolling_avg_flow
FROM daily a JOIN daily b ON a.segment IS NOT DISTINCT FROM b.segment
  AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.segment, a.day, a.total_flow"""

WEEK_OVER_WEEK_CHANGE = f"""WITH {TYPED},
{DAILY},
weekly AS (SELECT segment, CAST(date_trunc('week', day) AS DATE) AS week_start, sum(total_flow) AS week_flow
           FROM daily GROUP BY ALL)
SELECT w.segment, w.week_start, w.week_flow, p.week_flow AS prev_week_flow,
       CASE WHEN p.week_flow <> 0 THEN 100 * (w.week_flow - p.week_flow) / p.week_flow END AS change_pct
FROM weekly w LEFT JOIN weekly p ON w.segment IS NOT DISTINCT FROM p.segment
  AND p.week_start = w.week_start - INTERVAL 7 DAY"""

SEGMENT_FLOW_MEDIAN = f"""WITH {TYPED}
SELECT segment, count(*) AS n_readings, quantile_cont(flow, 0.5) AS median_flow, quantile_cont(flow, 0.9) AS p90_flow
FROM dedup GROUP BY segment"""

OCCUPANCY_FLOW_CURVE = f"""WITH {TYPED}
SELECT CAST(2 * floor(occupancy / 2) AS DOUBLE) AS bin_start, avg(flow) AS avg_flow, max(flow) AS max_flow,
       count(*) AS n_readings
FROM dedup WHERE occupancy BETWEEN 0 AND 100 GROUP BY 1"""

BASELINE_DEVIATION = f"""WITH {TYPED},
base AS (SELECT segment, day_of_week, hour_of_day, avg(flow) AS baseline FROM dedup GROUP BY ALL)
SELECT d.sensor_id, {_utc('d.ts')} AS ts, d.segment, d.flow, b.baseline, d.flow - b.baseline AS deviation,
       CASE WHEN b.baseline <> 0 THEN d.flow / b.baseline END AS ratio
FROM dedup d LEFT JOIN base b ON d.segment IS NOT DISTINCT FROM b.segment
  AND d.day_of_week = b.day_of_week AND d.hour_of_day = b.hour_of_day"""

FLOW_OUTLIERS = f"""WITH {TYPED},
g AS (SELECT segment, day_of_week, hour_of_day, avg(flow) AS group_mean, stddev_pop(flow) AS group_std,
             count(*) AS n FROM dedup GROUP BY ALL)
SELECT d.sensor_id, {_utc('d.ts')} AS ts, d.segment, d.flow, g.group_mean, g.group_std,
       (d.flow - g.group_mean) / g.group_std AS z
FROM dedup d JOIN g ON d.segment IS NOT DISTINCT FROM g.segment AND d.day_of_week = g.day_of_week
  AND d.hour_of_day = g.hour_of_day
WHERE g.n >= 10 AND g.group_std > 0 AND abs(d.flow - g.group_mean) > 4 * g.group_std"""

FLOW_BY_HOLIDAY = f"""WITH {TYPED},
{PERIODS}
SELECT in_period, avg(flow) AS avg_flow FROM (
  SELECT c.flow, (c.ts >= p.starts_at AND c.ts <= p.ends_at) AS in_period FROM clean c CROSS JOIN periods p)
GROUP BY in_period"""

FLOW_BY_HOLIDAY_ONCE = f"""WITH {TYPED},
{PERIODS},
{FLAGS}
SELECT f.in_period, avg(c.flow) AS avg_flow, count(*) AS n_readings
FROM clean c LEFT JOIN flags f ON c.ts = f.ts GROUP BY f.in_period"""

FLOW_BY_PERIOD = f"""WITH {TYPED},
{PERIODS},
dp AS (SELECT DISTINCT period, starts_at, ends_at FROM periods WHERE starts_at IS NOT NULL AND ends_at IS NOT NULL)
SELECT p.period, {_utc('p.starts_at')} AS starts_at, {_utc('p.ends_at')} AS ends_at, avg(c.flow) AS avg_flow,
       count(*) AS n_readings
FROM dp p JOIN clean c ON c.ts >= p.starts_at AND c.ts <= p.ends_at
GROUP BY p.period, p.starts_at, p.ends_at"""

_ZONE_NAME = ("array_to_string(list_transform(string_split(lower(trim(zones)), ' '), "
              "lambda x: upper(x[1]) || x[2:]), ' ')")

CLEAN_PERIODS = f"""cp AS (
  SELECT {_ZONE_NAME} AS zone_name, description, population,
         {_bound('start_date', False)} AS starts_at, {_bound('end_date', False)} AS ends_at,
         count(*) AS n_rows, count(DISTINCT location) AS n_locations
  FROM holiday_calendar GROUP BY ALL)"""

HOLIDAY_PERIODS_CLEAN = f"""WITH {CLEAN_PERIODS}
SELECT zone_name, description, population, {_utc('starts_at')} AS starts_at, {_utc('ends_at')} AS ends_at,
       n_rows, n_locations FROM cp"""

HOLIDAY_DAYS = f"""WITH {CLEAN_PERIODS},
days AS (
  SELECT zone_name, description, CAST(d AS DATE) AS day, starts_at, ends_at
  FROM cp, generate_series(CAST({_local('starts_at')} AS DATE), CAST({_local('ends_at')} AS DATE), INTERVAL 1 DAY) AS g(d)
  WHERE starts_at IS NOT NULL AND ends_at IS NOT NULL)
SELECT zone_name, day, list_sort(list_distinct(list(description))) AS periods FROM days
WHERE starts_at <= timezone('{TZ}', CAST(day AS TIMESTAMP)) AND timezone('{TZ}', CAST(day AS TIMESTAMP)) < ends_at
GROUP BY zone_name, day"""

CALENDAR_ANOMALIES = f"""WITH r AS (
  SELECT description, population, start_date, end_date, location, zones, annee_scolaire, count(*) AS n_rows,
         {_bound('start_date', False)} AS s, {_bound('end_date', False)} AS e
  FROM holiday_calendar GROUP BY ALL),
p AS (
  SELECT *, unnest([
    CASE WHEN s IS NULL THEN 'start_invalid' END, CASE WHEN e IS NULL THEN 'end_invalid' END,
    CASE WHEN regexp_matches(start_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') OR regexp_matches(end_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
         THEN 'date_only' END,
    CASE WHEN e < s THEN 'reversed' END, CASE WHEN e = s THEN 'zero_length' END,
    CASE WHEN n_rows > 1 THEN 'duplicate' END]) AS problem
  FROM r)
SELECT description, population, start_date, end_date, location, zones, annee_scolaire, problem, n_rows
FROM p WHERE problem IS NOT NULL"""

HOLIDAY_EFFECT_BY_SEGMENT = f"""WITH {TYPED},
{PERIODS},
{FLAGS},
r AS (SELECT c.segment, c.flow, f.in_period FROM clean c JOIN flags f ON c.ts = f.ts),
g AS (SELECT segment, avg(CASE WHEN in_period THEN flow END) AS avg_flow_holiday,
             count(CASE WHEN in_period THEN 1 END) AS n_holiday,
             avg(CASE WHEN NOT in_period THEN flow END) AS avg_flow_other,
             count(CASE WHEN NOT in_period THEN 1 END) AS n_other FROM r GROUP BY segment)
SELECT *, CASE WHEN avg_flow_other <> 0 THEN avg_flow_holiday / avg_flow_other END AS ratio FROM g"""

HOLIDAY_HOURLY_PROFILE = f"""WITH {TYPED},
{PERIODS},
{FLAGS}
SELECT c.segment, f.in_period, c.hour_of_day, avg(c.flow) AS avg_flow, avg(c.occupancy) AS avg_occupancy,
       count(*) AS n_readings
FROM clean c JOIN flags f ON c.ts = f.ts GROUP BY ALL"""

WEATHER_HOURLY_ROWS = f"""WITH {WEATHER_HOURLY}
SELECT latitude, longitude, {_utc('fetched_at')} AS fetched_at, step, local_time, {_utc('ts')} AS ts,
       temperature, precipitation, wind FROM wh"""

LATEST_FORECAST_PER_HOUR = f"""WITH {WEATHER_HOURLY}
SELECT latitude, longitude, {_utc('ts')} AS ts, {_utc('fetched_at')} AS fetched_at, temperature, precipitation, wind
FROM latest"""

FORECAST_REVISION_SPREAD = f"""WITH {WEATHER_HOURLY},
d AS (SELECT DISTINCT * FROM wh WHERE ts IS NOT NULL)
SELECT latitude, longitude, {_utc('ts')} AS ts, count(*) AS n_forecasts, min(temperature) AS temp_min,
       max(temperature) AS temp_max, max(temperature) - min(temperature) AS temp_spread,
       min(precipitation) AS precip_min, max(precipitation) AS precip_max
FROM d GROUP BY latitude, longitude, ts"""

WEATHER_DAILY_SUMMARY = f"""WITH {WEATHER_HOURLY}
SELECT CAST({_local('ts')} AS DATE) AS day, count(*) AS n_hours, min(temperature) AS temp_min,
       max(temperature) AS temp_max, avg(temperature) AS temp_mean, sum(precipitation) AS precip_total,
       max(wind) AS wind_max
FROM city GROUP BY 1"""

FLOW_BY_WEATHER = f"""WITH {TYPED},
doc AS (
  SELECT hourly FROM weather_forecasts WHERE latitude = 48.86 AND longitude = 2.34
  ORDER BY fetched_at DESC NULLS LAST, generationtime_ms DESC NULLS LAST LIMIT 1),
cut AS (
  SELECT hourly, coalesce(list_position(list_transform(hourly.time,
           lambda t: coalesce(NOT (try_strptime(t[1:10], '%Y-%m-%d') <
                 try_strptime(hourly.time[1][1:10], '%Y-%m-%d') + INTERVAL 7 DAY), true)), true) - 1,
           len(hourly.time)) AS k
  FROM doc),
arrs AS (SELECT hourly.time[1:k] AS t, hourly.temperature_2m[1:k] AS tp, hourly.precipitation[1:k] AS pr,
                hourly.windspeed_10m[1:k] AS ws FROM cut),
w AS (SELECT {_instant_wall('t[i]')} AS ts, tp[i] AS temperature, pr[i] AS precipitation
      FROM arrs, range(1, least(len(t), len(tp), len(pr), len(ws)) + 1) AS r(i))
SELECT w.temperature, w.precipitation, avg(c.flow) AS avg_flow
FROM clean c LEFT JOIN w ON {_floor_hour('c.ts')} = {_floor_hour('w.ts')}
GROUP BY w.temperature, w.precipitation
ORDER BY w.precipitation ASC NULLS FIRST, w.temperature ASC NULLS FIRST"""

FLOW_BY_WEATHER_HISTORY = f"""WITH {TYPED},
{WEATHER_HOURLY}
SELECT w.temperature, w.precipitation, avg(c.flow) AS avg_flow, count(*) AS n_readings
FROM clean c LEFT JOIN city w ON {_floor_hour('c.ts')} = w.ts GROUP BY ALL"""

_MATCHED = f"""m AS (SELECT d.segment, d.flow, w.temperature, w.precipitation
      FROM dedup d JOIN city w ON {_floor_hour('d.ts')} = w.ts)"""

FLOW_TEMPERATURE_CORRELATION = f"""WITH {TYPED},
{WEATHER_HOURLY},
{_MATCHED}
SELECT segment, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(flow) > 0 AND var_pop(temperature) > 0 THEN corr(flow, temperature) END AS corr
FROM m WHERE temperature IS NOT NULL GROUP BY segment"""

RAIN_EFFECT_BY_SEGMENT = f"""WITH {TYPED},
{WEATHER_HOURLY},
{_MATCHED},
g AS (SELECT segment, avg(CASE WHEN precipitation = 0 THEN flow END) AS avg_flow_dry,
             count(CASE WHEN precipitation = 0 THEN 1 END) AS n_dry,
             avg(CASE WHEN precipitation > 0 THEN flow END) AS avg_flow_wet,
             count(CASE WHEN precipitation > 0 THEN 1 END) AS n_wet
      FROM m WHERE precipitation IS NOT NULL GROUP BY segment)
SELECT *, CASE WHEN avg_flow_dry <> 0 THEN avg_flow_wet / avg_flow_dry END AS ratio FROM g"""

_BAND = ("CASE WHEN p = 0 THEN 'dry' WHEN p > 0 AND p < 2.5 THEN 'light' WHEN p >= 2.5 AND p < 7.6 THEN 'moderate' "
         "WHEN p >= 7.6 THEN 'heavy' ELSE 'unknown' END")

FLOW_BY_PRECIPITATION_BAND = f"""WITH {TYPED},
{WEATHER_HOURLY}
SELECT {_BAND.replace(' p ', ' w.precipitation ')} AS band, avg(d.flow) AS avg_flow,
       count(*) AS n_readings
FROM dedup d LEFT JOIN city w ON {_floor_hour('d.ts')} = w.ts GROUP BY 1"""

FLOW_BY_TEMPERATURE_BAND = f"""WITH {TYPED},
{WEATHER_HOURLY}
SELECT CAST(5 * floor(w.temperature / 5) AS DOUBLE) AS band_start, avg(d.flow) AS avg_flow, count(*) AS n_readings
FROM dedup d LEFT JOIN city w ON {_floor_hour('d.ts')} = w.ts GROUP BY 1"""

FLOW_WITH_ASOF_FORECAST = f"""WITH {TYPED},
{WEATHER_HOURLY},
cand AS (
  SELECT d.sensor_id, d.ts, w.fetched_at AS f, w.temperature, w.precipitation,
         row_number() OVER (PARTITION BY d.sensor_id, d.ts
                            ORDER BY w.fetched_at DESC, w.step ASC, w.temperature ASC NULLS LAST) AS rn
  FROM dedup d JOIN wh w ON w.latitude = 48.86 AND w.longitude = 2.34 AND w.ts = {_floor_hour('d.ts')}
   AND w.fetched_at <= d.ts)
SELECT d.sensor_id, {_utc('d.ts')} AS ts, d.flow, {_utc('c.f')} AS forecast_fetched_at, c.temperature, c.precipitation
FROM dedup d LEFT JOIN cand c ON c.sensor_id = d.sensor_id AND c.ts = d.ts AND c.rn = 1"""

READINGS_WITHOUT_WEATHER = f"""WITH {TYPED},
{WEATHER_HOURLY},
hrs AS (SELECT DISTINCT ts FROM wh WHERE latitude = 48.86 AND longitude = 2.34 AND ts IS NOT NULL)
SELECT CAST({_local('d.ts')} AS DATE) AS day, count(*) AS n_readings,
       CAST(sum(CASE WHEN h.ts IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_unmatched
FROM dedup d LEFT JOIN hrs h ON h.ts = {_floor_hour('d.ts')} GROUP BY 1"""

FLOW_CUBE = f"""WITH {TYPED},
{PERIODS},
{WEATHER_HOURLY},
pf AS (SELECT c.ts, bool_or(p.period IS NOT NULL) AS in_period
       FROM (SELECT DISTINCT ts FROM dedup) c
       LEFT JOIN periods p ON p.starts_at IS NOT NULL AND p.ends_at IS NOT NULL
            AND c.ts >= p.starts_at AND c.ts <= p.ends_at GROUP BY c.ts),
r AS (SELECT d.flow, pf.in_period, w.precipitation > 0 AS is_wet, d.day_of_week IN (1, 7) AS is_weekend
      FROM dedup d JOIN pf ON pf.ts = d.ts LEFT JOIN city w ON w.ts = {_floor_hour('d.ts')})
SELECT in_period, is_wet, is_weekend, CAST(grouping(in_period, is_wet, is_weekend) AS INTEGER) AS level,
       avg(flow) AS avg_flow, count(*) AS n_readings
FROM r GROUP BY CUBE (in_period, is_wet, is_weekend)"""

_KEY = "lower(trim(nfc_normalize({c})))"

SENSOR_LABEL_HISTORY = f"""WITH {TYPED},
r AS (SELECT sensor_id, ts, {_KEY.format(c='segment')} AS label FROM clean
      WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND segment IS NOT NULL),
p AS (SELECT *, lag(label) OVER (PARTITION BY sensor_id ORDER BY ts, label) AS prev FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> label THEN 1 ELSE 0 END)
                OVER (PARTITION BY sensor_id ORDER BY ts, label ROWS UNBOUNDED PRECEDING) AS run FROM p),
g AS (SELECT sensor_id, run, min(ts) AS valid_from, any_value(label) AS label, count(*) AS n_readings
      FROM s GROUP BY sensor_id, run)
SELECT a.sensor_id, {_utc('a.valid_from')} AS valid_from, a.label, {_utc('b.valid_from')} AS valid_to,
       b.valid_from IS NULL AS is_current, a.n_readings
FROM g a LEFT JOIN g b ON a.sensor_id = b.sensor_id AND b.run = a.run + 1"""

SENSOR_MISSING_HOURS = f"""WITH {TYPED},
h AS (SELECT DISTINCT sensor_id, {_floor_hour('ts')} AS hour FROM dedup),
p AS (SELECT *, lag(hour) OVER (PARTITION BY sensor_id ORDER BY hour) AS prev FROM h)
SELECT sensor_id, {_utc('prev + INTERVAL 1 HOUR')} AS gap_start, {_utc('hour - INTERVAL 1 HOUR')} AS gap_end,
       CAST((epoch(hour) - epoch(prev)) / 3600 - 1 AS BIGINT) AS n_missing_hours
FROM p WHERE prev IS NOT NULL AND epoch(hour) - epoch(prev) > 3600"""

STUCK_SENSOR_RUNS = f"""WITH {TYPED},
p AS (SELECT sensor_id, ts, flow, lag(ts) OVER w AS pts, lag(flow) OVER w AS pflow FROM dedup
      WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)),
s AS (SELECT *, sum(CASE WHEN pts IS NOT NULL AND epoch(ts) - epoch(pts) = 3600 AND pflow = flow THEN 0 ELSE 1 END)
                OVER (PARTITION BY sensor_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM p)
SELECT sensor_id, {_utc('min(ts)')} AS run_start, {_utc('max(ts)')} AS run_end, count(*) AS n_hours,
       any_value(flow) AS flow
FROM s GROUP BY sensor_id, run HAVING count(*) >= 4"""

CONGESTION_EPISODES = f"""WITH {TYPED},
c AS (SELECT sensor_id, ts, flow, occupancy, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS pts
      FROM dedup WHERE state IN ('saturated', 'blocked')),
s AS (SELECT *, sum(CASE WHEN pts IS NULL OR epoch(ts) - epoch(pts) > 3600 THEN 1 ELSE 0 END)
                OVER (PARTITION BY sensor_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM c)
SELECT sensor_id, {_utc('min(ts)')} AS episode_start, {_utc('max(ts)')} AS episode_end, count(*) AS n_readings,
       avg(flow) AS avg_flow, max(occupancy) AS max_occupancy
FROM s GROUP BY sensor_id, run"""

_POSITIONS = """pos AS (
  SELECT iu_ac AS sensor_id,
         arg_min(geo_point_2d, (-epoch_us(fetched_at), geo_point_2d.lon, geo_point_2d.lat)) AS p
  FROM road_readings
  WHERE iu_ac IS NOT NULL AND geo_point_2d.lon IS NOT NULL AND geo_point_2d.lat IS NOT NULL
  GROUP BY iu_ac)"""

CONGESTION_SPREAD = f"""WITH {_POSITIONS},
far AS (
  SELECT a.sensor_id, b.sensor_id AS neighbour_id,
         2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(b.p.lat) - radians(a.p.lat)) / 2), 2)
           + cos(radians(a.p.lat)) * cos(radians(b.p.lat)) * pow(sin((radians(b.p.lon) - radians(a.p.lon)) / 2), 2)))) AS distance_km
  FROM pos a JOIN pos b ON a.sensor_id <> b.sensor_id),
near AS (SELECT * FROM far WHERE distance_km <= 1
         QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY round(distance_km, 9), neighbour_id) <= 5),
ep AS ({CONGESTION_EPISODES})
SELECT sensor_id, neighbour_id, distance_km, count(episode_start) AS n_episodes,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ep o WHERE o.sensor_id = neighbour_id AND o.episode_start > x.episode_start
                                        AND o.episode_start <= x.episode_start + INTERVAL 2 HOUR)) AS n_followed,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ep o WHERE o.sensor_id = neighbour_id AND o.episode_start < x.episode_start
                                        AND o.episode_start >= x.episode_start - INTERVAL 2 HOUR)) AS n_preceded
FROM (SELECT near.*, ep.episode_start FROM near LEFT JOIN ep USING (sensor_id)) x GROUP BY ALL"""

GAP_FILL_INTERPOLATION = f"""WITH {TYPED},
o AS (SELECT sensor_id, {_floor_hour('ts')} AS hour_ts, avg(flow) AS flow FROM dedup GROUP BY ALL),
span AS (SELECT sensor_id, min(hour_ts) AS a, max(hour_ts) AS b FROM o GROUP BY sensor_id),
grid AS (SELECT sensor_id, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS hour_ts FROM span),
j AS (SELECT g.sensor_id, g.hour_ts, o.flow,
             max(CASE WHEN o.flow IS NOT NULL OR o.hour_ts IS NOT NULL THEN g.hour_ts END)
               OVER (PARTITION BY g.sensor_id ORDER BY g.hour_ts ROWS UNBOUNDED PRECEDING) AS prev_h,
             min(CASE WHEN o.hour_ts IS NOT NULL THEN g.hour_ts END)
               OVER (PARTITION BY g.sensor_id ORDER BY g.hour_ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_h
      FROM grid g LEFT JOIN o ON o.sensor_id = g.sensor_id AND o.hour_ts = g.hour_ts),
k AS (SELECT j.*, op.flow AS pf, onx.flow AS nf,
             (epoch(next_h) - epoch(prev_h)) / 3600 - 1 AS gap
      FROM j LEFT JOIN o op ON op.sensor_id = j.sensor_id AND op.hour_ts = j.prev_h
             LEFT JOIN o onx ON onx.sensor_id = j.sensor_id AND onx.hour_ts = j.next_h)
SELECT sensor_id, {_utc('hour_ts')} AS hour_ts,
       CASE WHEN flow IS NOT NULL OR hour_ts = prev_h THEN flow
            WHEN gap <= 6 THEN pf + (nf - pf) * ((epoch(hour_ts) - epoch(prev_h)) / 3600) / (gap + 1) END AS flow,
       (hour_ts <> prev_h AND gap <= 6) AS is_filled
FROM k"""

SENSOR_DAILY_COVERAGE = f"""WITH {TYPED},
g AS (SELECT sensor_id, CAST({_local('ts')} AS DATE) AS day, CAST(count(DISTINCT {_floor_hour('ts')}) AS INTEGER) AS hours_reported
      FROM dedup GROUP BY ALL)
SELECT sensor_id, day, hours_reported,
       CAST((epoch(timezone('{TZ}', CAST(day + INTERVAL 1 DAY AS TIMESTAMP))) - epoch(timezone('{TZ}', CAST(day AS TIMESTAMP)))) / 3600 AS INTEGER) AS hours_in_day,
       hours_reported / ((epoch(timezone('{TZ}', CAST(day + INTERVAL 1 DAY AS TIMESTAMP))) - epoch(timezone('{TZ}', CAST(day AS TIMESTAMP)))) / 3600) AS coverage
FROM g"""

BATCH_QUALITY_REPORT = f"""WITH {TYPED}
SELECT batch_id, {_utc('min(fetched_at)')} AS fetched_at, count(*) AS n_rows,
       count(*) FILTER (WHERE flow IS NULL) AS n_null_flow, count(*) FILTER (WHERE flow < 0) AS n_negative_flow,
       count(*) FILTER (WHERE ts IS NULL) AS n_bad_time,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM road_readings r WHERE r.batch_id = t.batch_id)) AS n_repeated,
       {_utc('min(ts)')} AS min_ts, {_utc('max(ts)')} AS max_ts
FROM typed t GROUP BY batch_id"""

LATE_ARRIVAL_REPORT = f"""WITH {TYPED},
d AS (SELECT (epoch(fetched_at) - epoch(ts)) / 3600 AS delay FROM typed WHERE ts IS NOT NULL)
SELECT CASE WHEN delay < 0 THEN 'early' WHEN delay <= 3 THEN 'on_time' WHEN delay <= 48 THEN 'late'
            ELSE 'very_late' END AS bucket, count(*) AS n_rows, max(delay) AS max_delay_hours
FROM d GROUP BY 1"""

DUPLICATE_READINGS_REPORT = f"""WITH {TYPED}
SELECT sensor_id, {_utc('ts')} AS ts, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       count(DISTINCT flow) AS n_flow_values, count(DISTINCT flow) > 1 AS conflicting
FROM typed WHERE sensor_id IS NOT NULL AND ts IS NOT NULL GROUP BY sensor_id, ts HAVING count(*) > 1"""

TRUNCATED_FETCH_REPORT = """SELECT request_day, count(*) AS n_fetches, count(*) FILTER (WHERE status_code <> 200) AS n_errors,
       CAST(max(CASE WHEN status_code = 200 THEN len(results) END) AS INTEGER) AS max_records,
       max(total_count) AS max_total_count,
       coalesce(bool_or(status_code = 200 AND total_count > len(results)), false) AS truncated
FROM traffic_responses GROUP BY request_day"""

SENSOR_REGISTRY = f"""WITH {TYPED},
c AS (SELECT * FROM clean WHERE sensor_id IS NOT NULL),
lab AS (SELECT sensor_id, arg_min(segment, (ts IS NULL, -epoch_us(ts), -epoch_us(fetched_at), segment)) AS current_label
        FROM c WHERE segment IS NOT NULL GROUP BY sensor_id),
pos AS (SELECT sensor_id, arg_min(location, (ts IS NULL, -epoch_us(ts), -epoch_us(fetched_at), location.lon, location.lat)) AS p
        FROM c WHERE location.lon IS NOT NULL AND location.lat IS NOT NULL GROUP BY sensor_id)
SELECT c.sensor_id, {_utc('min(c.ts)')} AS first_ts, {_utc('max(c.ts)')} AS last_ts, count(*) AS n_readings,
       any_value(lab.current_label) AS current_label, any_value(pos.p).lon AS lon, any_value(pos.p).lat AS lat,
       count(DISTINCT {_KEY.format(c='c.segment')}) AS n_labels
FROM c LEFT JOIN lab USING (sensor_id) LEFT JOIN pos USING (sensor_id) GROUP BY c.sensor_id"""

STREAM_BATCH_COUNTS = f"""SELECT batch_id, {_utc('min(fetched_at)')} AS fetched_at, count(*) AS n_read, count(q) AS n_written
FROM road_readings GROUP BY batch_id"""

_BATCH_LIMITS = """lim AS (
  SELECT batch_id, max(m) OVER (ORDER BY f, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
  FROM (SELECT batch_id, min(fetched_at) AS f, max(ts) AS m FROM rows GROUP BY batch_id))"""

STREAM_WINDOWED_SEGMENT_FLOW = f"""WITH {TYPED},
rows AS (SELECT * FROM clean WHERE ts IS NOT NULL),
{_BATCH_LIMITS},
kept AS (SELECT r.*, {_floor_hour('r.ts')} AS ws FROM rows r JOIN lim USING (batch_id)
         WHERE lim.seen_before IS NULL OR {_floor_hour('r.ts')} + INTERVAL 1 HOUR > lim.seen_before - INTERVAL 48 HOURS)
SELECT segment, {_utc('ws')} AS window_start, {_utc('ws + INTERVAL 1 HOUR')} AS window_end, avg(flow) AS avg_flow,
       count(*) AS n_readings
FROM kept GROUP BY segment, ws"""

STREAM_DEDUPE_READINGS = f"""WITH {TYPED},
rows AS (SELECT * FROM clean WHERE ts IS NOT NULL AND sensor_id IS NOT NULL),
{_BATCH_LIMITS},
bf AS (SELECT batch_id, min(fetched_at) AS f FROM rows GROUP BY batch_id),
kept AS (SELECT r.*, bf.f FROM rows r JOIN lim USING (batch_id) JOIN bf USING (batch_id)
         WHERE lim.seen_before IS NULL OR r.ts >= lim.seen_before - INTERVAL 48 HOURS),
firsts AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, ts ORDER BY f, batch_id, occupancy DESC NULLS LAST, state ASC NULLS LAST, segment ASC NULLS LAST, location.lon ASC NULLS LAST, location.lat ASC NULLS LAST) AS rn FROM kept) WHERE rn = 1)
SELECT sensor_id, {_utc('ts')} AS ts, segment, flow, occupancy, state, location, hour_of_day, day_of_week, batch_id
FROM firsts"""

STREAM_CONGESTION_ALERTS = f"""WITH {TYPED},
c AS (SELECT sensor_id, ts, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS pts
      FROM dedup WHERE state IN ('saturated', 'blocked')),
s AS (SELECT *, sum(CASE WHEN pts IS NULL OR epoch(ts) - epoch(pts) > 3600 THEN 1 ELSE 0 END)
                OVER (PARTITION BY sensor_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM c),
n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id, run ORDER BY ts) AS pos FROM s)
SELECT sensor_id, {_utc('min(ts)')} AS episode_start, {_utc('max(CASE WHEN pos = 3 THEN ts END)')} AS alert_ts,
       {_utc('max(ts)')} AS episode_end, count(*) AS n_readings
FROM n GROUP BY sensor_id, run HAVING count(*) >= 3"""

HOURLY_PROFILE_NORMALIZED = f"""WITH {TYPED}
SELECT {_KEY.format(c='segment')} AS segment_key, hour_of_day, avg(flow) AS avg_flow, avg(occupancy) AS avg_occupancy,
       count(*) AS n_readings
FROM clean GROUP BY 1, 2"""

QUARANTINE_BAD_READINGS = f"""WITH {TYPED},
v AS (
  SELECT r.batch_id, r.fetched_at, r.iu_ac, r.t_1h, r.q, r.k, list_sort(list_filter([
    CASE WHEN r.iu_ac IS NULL OR trim(r.iu_ac) = '' THEN 'missing_sensor' END,
    CASE WHEN {_instant('r.t_1h')} IS NULL THEN 'bad_time' END,
    CASE WHEN r.q IS NULL THEN 'missing_flow' END,
    CASE WHEN r.q < 0 THEN 'negative_flow' END,
    CASE WHEN r.k IS NOT NULL AND (r.k < 0 OR r.k > 100) THEN 'occupancy_range' END,
    CASE WHEN r.geo_point_2d IS NULL OR r.geo_point_2d.lon IS NULL OR r.geo_point_2d.lat IS NULL
         THEN 'missing_location' END], lambda x: x IS NOT NULL)) AS reasons
  FROM road_readings r)
SELECT batch_id, {_utc('fetched_at')} AS fetched_at, iu_ac, t_1h, q, k, reasons, len(reasons) = 0 AS is_valid FROM v"""

NEAREST_WEATHER_LOCATION = """WITH pos AS (
  SELECT iu_ac AS sensor_id,
         arg_min(geo_point_2d, (-epoch_us(fetched_at), geo_point_2d.lon, geo_point_2d.lat)) AS p
  FROM road_readings
  WHERE iu_ac IS NOT NULL AND geo_point_2d.lon IS NOT NULL AND geo_point_2d.lat IS NOT NULL
  GROUP BY iu_ac),
grid AS (SELECT DISTINCT latitude AS glat, longitude AS glon FROM weather_forecasts
         WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
  SELECT sensor_id, p.lon AS lon, p.lat AS lat, glat, glon,
         2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(glat) - radians(p.lat)) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(glat)) * pow(sin((radians(glon) - radians(p.lon)) / 2), 2)))) AS dist
  FROM pos, grid)
SELECT sensor_id, lon, lat, arg_min(glat, (round(dist, 9), glat, glon)) AS grid_latitude,
       arg_min(glon, (round(dist, 9), glat, glon)) AS grid_longitude, min(dist) AS distance_km
FROM d GROUP BY sensor_id, lon, lat"""

SILVER_PARTITIONED_BY_DAY = f"WITH {TYPED}\nSELECT {SILVER_COLS}, CAST({_local('ts')} AS DATE) AS day FROM clean"

LAND_HOLIDAY_CALENDAR = """SELECT description, population, start_date, end_date, location, zones, annee_scolaire
FROM holiday_calendar WHERE lower(trim(zones)) = 'zone c'
ORDER BY start_date NULLS LAST, end_date NULLS LAST, location NULLS LAST, description NULLS LAST,
         population NULLS LAST, zones NULLS LAST, annee_scolaire NULLS LAST
LIMIT 100"""

LAND_TRAFFIC_RESPONSES = f"""SELECT 'traffic_' || strftime({_local('fetched_at')}, '%Y%m%d_%H%M%S') AS batch_id,
       {_utc('fetched_at')} AS fetched_at, r.iu_ac, r.libelle, r.t_1h, r.q, r.k, r.etat_trafic, r.etat_barre,
       r.geo_point_2d
FROM (SELECT fetched_at, unnest(results) AS r FROM traffic_responses WHERE status_code = 200)"""

FLOW_BY_WEATHER_NEAREST = f"""WITH {TYPED},
{WEATHER_HOURLY},
near AS (SELECT * FROM ({NEAREST_WEATHER_LOCATION}))
SELECT {_BAND.replace(' p ', ' w.precipitation ')} AS band, avg(d.flow) AS avg_flow, count(*) AS n_readings
FROM dedup d LEFT JOIN near n ON n.sensor_id = d.sensor_id
LEFT JOIN latest w ON w.latitude = n.grid_latitude AND w.longitude = n.grid_longitude AND w.ts = {_floor_hour('d.ts')}
GROUP BY 1"""


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


_MART_COUNTS = f"""SELECT 'debit_horaire' AS mart, {_count(HOURLY_PROFILE)} AS n_rows
UNION ALL SELECT 'top_troncons', {_count(SEGMENT_RANKING)}
UNION ALL SELECT 'trafic_vacances', {_count(FLOW_BY_HOLIDAY)}
UNION ALL SELECT 'trafic_meteo', {_count(FLOW_BY_WEATHER)}"""

SILVER_TO_GOLD = _MART_COUNTS

RUN_ALL_STAGES = f"""SELECT 'silver' AS dataset, {_count(BRONZE_TO_SILVER)} AS n_rows
UNION ALL SELECT mart, n_rows FROM ({_MART_COUNTS})"""

PUBLISH_GOLD_TABLES = f"""SELECT 'trafic_routier.gold_' || mart AS table_name, n_rows FROM ({_MART_COUNTS})"""

_DAY = f"CAST({_local('ts')} AS DATE)"

DAILY_CITY_OVERVIEW = f"""WITH hd AS ({HOLIDAY_DAYS}),
wd AS ({WEATHER_DAILY_SUMMARY}),
{TYPED},
d AS (SELECT {_DAY} AS day, count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors, avg(flow) AS avg_flow,
             avg(CASE WHEN state IN ('saturated', 'blocked') THEN 1.0 WHEN state IN ('free', 'dense') THEN 0.0 END) AS congested_share
      FROM dedup GROUP BY 1)
SELECT d.*, wd.temp_mean, wd.precip_total, d.day IN (SELECT day FROM hd WHERE zone_name = 'Zone C') AS is_holiday,
       dayofweek(d.day) IN (0, 6) AS is_weekend
FROM d LEFT JOIN wd ON wd.day = d.day"""

DAILY_FLOW_RESTATEMENT = f"""WITH {TYPED},
known AS (SELECT *, row_number() OVER (PARTITION BY sensor_id, ts ORDER BY fetched_at DESC, flow DESC, batch_id ASC,
                 occupancy DESC NULLS LAST, state ASC NULLS LAST, segment ASC NULLS LAST, location.lon ASC NULLS LAST, location.lat ASC NULLS LAST) AS rn
          FROM clean WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
            AND timezone('UTC', fetched_at::TIMESTAMP) < timezone('{TZ}', CAST({_DAY} + 2 AS TIMESTAMP))),
a AS (SELECT segment, {_DAY} AS day, count(*) AS n, sum(flow) AS total FROM known WHERE rn = 1 GROUP BY ALL),
b AS (SELECT segment, {_DAY} AS day, count(*) AS n, sum(flow) AS total FROM dedup GROUP BY ALL)
SELECT CASE WHEN a.n IS NULL THEN b.segment ELSE a.segment END AS segment, coalesce(a.day, b.day) AS day,
       coalesce(a.n, 0) AS n_first, coalesce(a.total, 0) AS total_first, coalesce(b.n, 0) AS n_final, coalesce(b.total, 0) AS total_final,
       100 * (coalesce(b.total, 0) - a.total) / nullif(a.total, 0) AS change_pct
FROM a FULL JOIN b ON a.day = b.day AND a.segment IS NOT DISTINCT FROM b.segment"""

FORECAST_SKILL_BY_LEAD_DAY = f"""WITH {WEATHER_HOURLY},
truth AS (SELECT * FROM latest WHERE CAST({_local("timezone('UTC', fetched_at::TIMESTAMP)")} AS DATE) = {_DAY}),
f AS (SELECT DISTINCT *, {_DAY} - CAST({_local("timezone('UTC', fetched_at::TIMESTAMP)")} AS DATE) AS lead FROM wh WHERE ts IS NOT NULL),
j AS (SELECT f.lead, f.temperature AS t, x.temperature AS t0, f.precipitation AS p, x.precipitation AS p0
      FROM f JOIN truth x ON f.ts = x.ts AND f.latitude IS NOT DISTINCT FROM x.latitude AND f.longitude IS NOT DISTINCT FROM x.longitude
      WHERE f.lead > 0)
SELECT CAST(lead AS INTEGER) AS lead_day, count(*) AS n_compared, avg(t) FILTER (t0 IS NOT NULL) AS temp_forecast,
       avg(t0) FILTER (t IS NOT NULL) AS temp_truth, avg(abs(t - t0)) AS temp_error,
       count(*) FILTER (p0 > 0 AND p IS NOT NULL) AS n_wet, count(*) FILTER (p > 0 AND p0 IS NOT NULL) AS n_wet_forecast,
       count(*) FILTER (p > 0 AND p0 > 0) AS n_hits
FROM j GROUP BY lead"""

HOLIDAY_CHANGEOVER_TRAFFIC = f"""WITH hd AS (SELECT day FROM ({HOLIDAY_DAYS}) WHERE zone_name = 'Zone C'),
dev AS (SELECT CAST({_local("timezone('UTC', ts)")} AS DATE) AS day, flow, baseline FROM ({BASELINE_DEVIATION})),
edges AS (SELECT 'start' AS edge, day AS edge_day FROM hd WHERE day - 1 NOT IN (SELECT day FROM hd)
          UNION ALL SELECT 'end', day + 1 FROM hd WHERE day + 1 NOT IN (SELECT day FROM hd))
SELECT edge, edge_day, CAST(dev.day - edge_day AS INTEGER) AS day_offset, dev.day, count(*) AS n_readings,
       sum(flow) / nullif(sum(baseline), 0) AS flow_ratio
FROM edges JOIN dev ON dev.day BETWEEN edge_day - 7 AND edge_day + 7 GROUP BY ALL"""

CONGESTION_FACTORS = f"""WITH {TYPED},
{PERIODS},
{FLAGS},
{WEATHER_HOURLY},
r AS (SELECT d.segment, d.day_of_week IN (1, 7) AS weekend, d.hour_of_day, d.state IN ('saturated', 'blocked') AS jam,
             f.in_period, w.precipitation > 0 AS wet
      FROM dedup d JOIN flags f ON f.ts = d.ts LEFT JOIN city w ON w.ts = {_floor_hour('d.ts')}
      WHERE d.state IN ('free', 'dense', 'saturated', 'blocked')),
x AS (SELECT 'holiday' AS factor, in_period AS yes, * FROM r UNION ALL SELECT 'rain', wet, * FROM r),
s AS (SELECT factor, segment, weekend, hour_of_day, count(*) FILTER (yes) AS n1, count(*) FILTER (NOT yes) AS n0,
             avg(jam::INT) FILTER (yes) AS p1, avg(jam::INT) FILTER (NOT yes) AS p0 FROM x GROUP BY ALL),
w AS (SELECT *, CASE WHEN n1 > 0 AND n0 > 0 THEN n1 * n0 / (n1 + n0) END AS w FROM s)
SELECT k.factor, CAST(coalesce(sum(n1), 0) AS BIGINT) AS n_with, CAST(coalesce(sum(n0), 0) AS BIGINT) AS n_without,
       count(w) AS n_strata, sum(w * p1) / sum(w) AS share_with, sum(w * p0) / sum(w) AS share_without
FROM (VALUES ('holiday'), ('rain')) AS k(factor) LEFT JOIN w ON w.factor = k.factor GROUP BY k.factor"""

RECOVER_MISSING_READINGS = f"""WITH {TYPED},
raw AS (SELECT fetched_at, unnest(results, recursive := false) AS r FROM traffic_responses WHERE status_code = 200),
rec AS (SELECT r.iu_ac AS sensor_id, {_instant('r.t_1h')} AS ts, r.libelle AS segment, r.q AS flow, r.k AS occupancy,
               r.etat_trafic AS state, r.geo_point_2d AS location, fetched_at FROM raw),
best AS (SELECT *, row_number() OVER (PARTITION BY sensor_id, ts ORDER BY fetched_at DESC, flow DESC, occupancy DESC NULLS LAST,
                state ASC NULLS LAST, segment ASC NULLS LAST, location.lon ASC NULLS LAST, location.lat ASC NULLS LAST) AS rn
         FROM rec WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND flow IS NOT NULL)
SELECT sensor_id, {_utc('ts')} AS ts, segment, flow, occupancy, state, location, CAST(hour({_local('ts')}) AS INTEGER) AS hour_of_day,
       CAST(dayofweek({_local('ts')}) + 1 AS INTEGER) AS day_of_week, fetched_at
FROM best WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM dedup d WHERE d.sensor_id = best.sensor_id AND d.ts = best.ts)"""

STREAM_SENSOR_BOARD = f"""WITH {TYPED}
SELECT sensor_id, {_utc('ts')} AS ts, segment, flow, occupancy, state, fetched_at,
       epoch((SELECT max(ts) FROM dedup) - ts) / 3600 AS silent_hours
FROM dedup QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC) = 1"""


def _changes(mart: str, sql: str, keys: list[str], values: list[str]) -> str:
    """Changes of one mart from what was fetched before October 2024 to all data."""
    before = sql
    for table in ("road_readings", "weather_forecasts"):
        before = before.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE fetched_at < TIMESTAMP '2024-10-01')")
    on = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in keys)
    changed = " OR ".join(f"coalesce(abs(a.{v} - b.{v}) > 1e-9 * greatest(abs(a.{v}), abs(b.{v})), (a.{v} IS NULL) <> (b.{v} IS NULL))"
                          for v in values)
    return f"""SELECT '{mart}' AS mart, count(a.x) AS n_rows, count(*) FILTER (b.x IS NULL) AS n_added,
       count(*) FILTER (a.x IS NULL) AS n_removed, count(*) FILTER (a.x = 1 AND b.x = 1 AND ({changed})) AS n_changed
FROM (SELECT 1 AS x, * FROM ({sql})) a FULL JOIN (SELECT 1 AS x, * FROM ({before})) b ON {on}"""


RELEASE_GOLD_MARTS = "\nUNION ALL\n".join([
    _changes("debit_horaire", HOURLY_PROFILE, ["segment", "hour_of_day"], ["avg_flow", "avg_occupancy", "n_readings"]),
    _changes("top_troncons", SEGMENT_RANKING, ["segment"], ["avg_flow"]),
    _changes("trafic_vacances", FLOW_BY_HOLIDAY, ["in_period"], ["avg_flow"]),
    _changes("trafic_meteo", FLOW_BY_WEATHER, ["temperature", "precipitation"], ["avg_flow"])])

TRAFFIC_INDEX = f"""WITH RECURSIVE {TYPED},
levels AS (
  SELECT CAST(date_trunc('month', {_local('ts')}) AS DATE) AS month, sensor_id, day_of_week, hour_of_day, avg(flow) AS level
  FROM dedup GROUP BY ALL),
months AS (
  SELECT month, count(DISTINCT sensor_id) AS n_sensors, row_number() OVER (ORDER BY month) AS i FROM levels GROUP BY month),
ratios AS (
  SELECT m.month, m.i, m.n_sensors, count(b.level) AS n_slots,
         CASE WHEN sum(b.level) <> 0 THEN sum(CASE WHEN b.level IS NOT NULL THEN a.level END) / sum(b.level) END AS ratio
  FROM months m JOIN levels a ON a.month = m.month LEFT JOIN months p ON p.i = m.i - 1
  LEFT JOIN levels b ON b.month = p.month AND b.sensor_id = a.sensor_id AND b.day_of_week = a.day_of_week
    AND b.hour_of_day = a.hour_of_day
  GROUP BY ALL),
chain AS (
  SELECT i, CAST(100 AS DOUBLE) AS index_value FROM ratios WHERE i = 1
  UNION ALL SELECT r.i, c.index_value * r.ratio FROM chain c JOIN ratios r ON r.i = c.i + 1)
SELECT month, n_sensors, n_slots, ratio, index_value FROM ratios JOIN chain USING (i)"""

FORECAST_TRAINING_TABLE = f"""WITH {TYPED},
{PERIODS},
{FLAGS},
{WEATHER_HOURLY},
pairs AS (
  SELECT d.sensor_id, d.ts, c.ts AS seen_ts, c.flow,
         row_number() OVER (PARTITION BY d.sensor_id, d.ts, c.ts ORDER BY c.fetched_at DESC, c.flow DESC, c.batch_id) AS rn
  FROM dedup d JOIN clean c ON c.sensor_id = d.sensor_id AND c.ts < d.ts AND c.fetched_at <= d.ts),
known AS (
  SELECT sensor_id, ts, max(seen_ts) AS last_ts, arg_max(flow, seen_ts) AS last_flow,
         max(CASE WHEN seen_ts = ts - INTERVAL 24 HOUR THEN flow END) AS flow_day_ago,
         max(CASE WHEN seen_ts = ts - INTERVAL 168 HOUR THEN flow END) AS flow_week_ago
  FROM pairs WHERE rn = 1 GROUP BY sensor_id, ts),
forecast AS (
  SELECT k.ts, w.temperature, w.precipitation,
         row_number() OVER (PARTITION BY k.ts ORDER BY w.fetched_at DESC, w.step, w.temperature NULLS LAST) AS rn
  FROM (SELECT DISTINCT ts FROM dedup) k JOIN wh w ON w.latitude = 48.86 AND w.longitude = 2.34
    AND w.ts = {_floor_hour('k.ts')} AND w.fetched_at <= k.ts)
SELECT d.sensor_id, {_utc('d.ts')} AS ts, d.hour_of_day, d.day_of_week, d.flow, {_utc('k.last_ts')} AS last_ts, k.last_flow,
       k.flow_day_ago, k.flow_week_ago, f.temperature, f.precipitation, g.in_period
FROM dedup d LEFT JOIN known k ON k.sensor_id = d.sensor_id AND k.ts = d.ts
LEFT JOIN forecast f ON f.ts = d.ts AND f.rn = 1 LEFT JOIN flags g ON g.ts = d.ts"""

WITHDRAW_LANDED_BATCHES = f"""WITH {TYPED},
rest AS (
  SELECT sensor_id, ts, flow, batch_id, row_number() OVER (PARTITION BY sensor_id, ts ORDER BY fetched_at DESC, flow DESC, batch_id) AS rn
  FROM clean WHERE NOT starts_with(batch_id, 'traffic_20240612_'))
SELECT d.sensor_id, {_utc('d.ts')} AS ts, d.flow AS old_flow, d.batch_id AS old_batch_id, r.flow AS new_flow,
       r.batch_id AS new_batch_id, CASE WHEN r.batch_id IS NULL THEN 'removed' ELSE 'restored' END AS outcome
FROM dedup d LEFT JOIN rest r ON r.sensor_id = d.sensor_id AND r.ts = d.ts AND r.rn = 1
WHERE starts_with(d.batch_id, 'traffic_20240612_')"""
