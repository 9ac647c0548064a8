"""flowmarts: road-sensor traffic analytics on Spark.

Landed JSON/Parquet feeds of traffic readings, school-holiday calendars and hourly
weather forecasts are typed into a silver readings table and aggregated into marts
(hourly profiles, segment rankings, flow by holiday status and by weather), plus
quality reports, sensor-series analyses, streaming jobs and models built on them.

Every operator is a DataFrame-to-DataFrame function built from Spark expressions;
times are instants (``TimestampType``) and every local-time derivation takes an
explicit zone, so results do not depend on the session time zone.
"""

CITY_TZ = "Europe/Paris"
CITY_LATITUDE = 48.86
CITY_LONGITUDE = 2.34
