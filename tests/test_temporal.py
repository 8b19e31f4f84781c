"""Point-in-time joins through time buckets against the plain join."""

import datetime as dt
import random

import pytest

from tidemark.functions.dates import MAX_DATE, MIN_DATE
from tidemark.operators.temporal import point_in_time_join


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("days", [1, 7, 400])
def test_buckets_change_no_row(spark, how, days):
    rng, origin = random.Random(days), dt.date(1969, 11, 1)
    day = lambda most: origin + dt.timedelta(days=rng.randrange(most))
    versions = [(1, d, d + dt.timedelta(days=rng.randrange(-2, 30)), i) for i in range(600) for d in [day(300)]]
    versions += [(2, MIN_DATE, MAX_DATE, 1000), (2, MIN_DATE, day(300), 1001), (3, day(300), MAX_DATE, 1002), (None, MIN_DATE, MAX_DATE, 1003)]
    facts = [(rng.choice([1, 1, 2, 3, 4, None]), rng.choice([day(300), day(300), None]), i) for i in range(400)]
    facts = spark.createDataFrame(facts + facts[:5], "key int, at date, fact int")
    versions = spark.createDataFrame(versions, "v_key int, start date, end date, version int")
    join = lambda f, **more: sorted(map(str, point_in_time_join(f, versions, {"key": "v_key"}, "at", "start", "end", how, **more).collect()))
    assert join(facts, bucket_days=days) == join(facts)
    assert join(facts.limit(0), bucket_days=days) == []
    assert join(facts.where("at IS NULL"), bucket_days=days) == join(facts.where("at IS NULL"))
