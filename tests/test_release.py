"""Releases of the gold marts, and recovery into silver, on small made-up marts and the small tables."""

import pytest
from pyspark.sql import functions as F

from flowmarts.plans import release


def _marts(spark, flow):
    """Made-up marts of one row each, plus a road per unit of flow in the ranking."""
    return {
        "debit_horaire": spark.createDataFrame([("a", 1, flow)], "segment string, hour_of_day int, avg_flow double"),
        "top_troncons": spark.createDataFrame([(None, 1.0), *((f"r{i}", 2.0) for i in range(int(flow)))],
                                              "segment string, avg_flow double"),
        "trafic_vacances": spark.createDataFrame([(None, 5.0)], "in_period boolean, avg_flow double"),
        "trafic_meteo": spark.createDataFrame([(None, 0.0, None)], "temperature double, precipitation double, avg_flow double"),
    }


def test_releases_change_over_together(spark, tmp_root):
    assert release.current_release(spark, tmp_root) is None
    first = release.release_marts(spark, _marts(spark, 3.0), tmp_root)
    broken = _marts(spark, 9.0) | {"trafic_meteo": spark.range(1).select(F.raise_error(F.lit("no weather")).alias("x"))}
    with pytest.raises(Exception, match="no weather"):
        release.release_marts(spark, broken, tmp_root)
    assert release.current_release(spark, tmp_root) == first
    assert release.read_release(spark, tmp_root)["debit_horaire"].first().avg_flow == 3.0

    second = release.release_marts(spark, _marts(spark, 2.0), tmp_root)
    release.publish_release(spark, tmp_root, "release_test")
    assert spark.table("release_test.gold_debit_horaire").first().avg_flow == 2.0
    assert release.read_release(spark, tmp_root, first)["debit_horaire"].first().avg_flow == 3.0
    changes = {tuple(r) for r in release.release_changes(spark, tmp_root, second, first).collect()}
    assert changes == {("debit_horaire", 1, 0, 0, 1), ("top_troncons", 3, 0, 1, 0), ("trafic_vacances", 1, 0, 0, 0),
                       ("trafic_meteo", 1, 0, 0, 0)}
