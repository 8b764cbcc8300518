"""A district and place name that most of the catalogue shares is spread over tasks."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from monutally.operators import resolve
from tests.test_resolve_reports import CROSSWALK, place, places_df

# Small enough for the test's rows to count as skewed, with no side small enough to broadcast.
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@contextmanager
def settings(spark, values):
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.mark.parametrize("operator", ["name_matches", "resolve_places", "resolution_status"])
def test_hot_place_name_is_split(spark, operator):
    names = [("Сад", 1), ("Лан", 2), ("Гай", 3), ("Яр", 4), ("Став", 5)]
    codes = [(f"UA510200300400500{n:02d}", f"51101000{n:02d}", "C", name) for name, n in names]
    code_map = spark.createDataFrame(codes, CROSSWALK)
    places = places_df(spark, [place("UA5102003004", "Sad", "Сад")])
    monuments = spark.range(0, 40_000, 1, 16).select(
        F.format_string("51-101-%05d", "id").alias("id"),
        F.sha2(F.col("id").cast("string"), 256).alias("name"),
        F.when(F.col("id") % 50 > 0, "Сад").otherwise("Лан").alias("municipality"),
        F.lit(None).cast("string").alias("image"),
    )
    arguments = [monuments, code_map] + [places] * (operator != "name_matches")
    with settings(spark, SETTINGS):
        found = getattr(resolve, operator)(*arguments)
        assert len(found.collect()) == 40_000
        plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan, plan
