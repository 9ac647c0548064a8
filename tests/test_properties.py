"""Laws of the segment marts on generated readings."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowmarts.operators import marts as M

ROW = st.tuples(st.sampled_from(["A", "B", " b", None]), st.integers(0, 23),
                st.integers(-1, 3000).map(float), st.one_of(st.none(), st.integers(0, 100).map(float)))
SCHEMA = "segment string, hour_of_day int, flow double, occupancy double"


@settings(max_examples=8, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_profile_laws(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    prof = M.hourly_profile(df, sort=False)
    assert prof.agg(F.sum("n_readings")).first()[0] == len(rows)
    doubled = M.hourly_profile(df.unionAll(df), sort=False)
    a = {(r.segment, r.hour_of_day): (r.avg_flow, r.n_readings) for r in prof.collect()}
    b = {(r.segment, r.hour_of_day): (r.avg_flow, r.n_readings) for r in doubled.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert abs(a[k][0] - b[k][0]) < 1e-6 and b[k][1] == 2 * a[k][1]
    rank = {r.segment: r.avg_flow for r in M.segment_ranking(df, sort=False).collect()}
    for seg, mean in rank.items():
        parts = [(v[0], v[1]) for (s, _), v in a.items() if s == seg]
        weighted = sum(m * n for m, n in parts) / sum(n for _, n in parts)
        assert abs(weighted - mean) < 1e-6
