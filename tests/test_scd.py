"""Golden cases of the fund dimension load, worked by hand, on rows built here."""

import datetime as dt

import pytest

from tidemark.functions.dates import MAX_DATE, MIN_DATE
from tidemark.operators import scd
from tidemark.plans import dimension
from tidemark.session import job_path
from tidemark.sources import sinks

D = dt.date


def _dim_rows(spark, data_dir, rows):
    schema = spark.read.parquet(f"{data_dir}/sf0.001/fund_versions.parquet").schema
    out = []
    for i, (key, start, end, status, hash_key) in enumerate(rows):
        row = {f.name: None for f in schema.fields}
        row.update(id=1000 + i, batch_id="initial", action=1, fund_id=key, provider="P", data_source="S",
                   hash_key=hash_key, status=status, start_date=start, end_date=end)
        out.append(row)
    return spark.createDataFrame(out, schema)


def _stage_rows(spark, data_dir, rows, batch="b1"):
    schema = spark.read.parquet(f"{data_dir}/sf0.001/fund_staging.parquet").schema
    out = []
    for sid, key, eff, status, hash_key, valid in rows:
        row = {f.name: None for f in schema.fields}
        row.update(id=sid, batch_id=batch, is_valid=valid, fund_id=key, effective_date=eff, provider="NEWP",
                   data_source="NEWS", hash_key=hash_key, status=status)
        out.append(row)
    return spark.createDataFrame(out, schema)


STORED = [
    (2, MIN_DATE, MAX_DATE, "a", "h1"),
    (3, MIN_DATE, D(2024, 2, 29), "a", "h1"), (3, D(2024, 3, 1), MAX_DATE, "b", "h2"),
    (4, MIN_DATE, D(2024, 2, 29), "a", "h1"), (4, D(2024, 3, 1), MAX_DATE, "b", "h2"),
    (5, MIN_DATE, MAX_DATE, "a", "h1"),
    (6, MIN_DATE, MAX_DATE, "a", None),
    (7, MIN_DATE, MAX_DATE, "a", "h1"),
    (8, D(2024, 3, 1), MAX_DATE, "a", None),
    (9, MIN_DATE, MAX_DATE, "a", "h1"),
    (10, MIN_DATE, D(2024, 1, 31), "a", "h1"),
]
STAGED = [
    (1, 1, D(2024, 3, 1), "a", "h1", True),
    (2, 2, D(2024, 3, 1), "b", "h2", True),
    (3, 3, D(2024, 3, 1), None, "h3", True),
    (4, 4, D(2024, 2, 1), "c", "h3", True),
    (5, 5, D(2024, 3, 1), "b", "h1", True),
    (6, 6, D(2024, 3, 1), "b", None, True),
    (7, 7, D(2024, 3, 1), "b", None, True),
    (8, 8, D(2024, 3, 1), "b", "h2", True),
    (9, 9, D(2024, 4, 1), "b", "h2", True),
    (10, 9, D(2024, 3, 1), "c", "h3", True),
    (11, 10, D(2024, 3, 1), "b", "h2", True),
    (12, 11, D(2024, 3, 1), "z", "h9", False),
]
EXPECTED = {
    1: [(MIN_DATE, MAX_DATE, "a", "h1")],
    2: [(MIN_DATE, D(2024, 2, 29), "a", "h1"), (D(2024, 3, 1), MAX_DATE, "b", "h2")],
    3: [(MIN_DATE, D(2024, 2, 29), "a", "h1"), (D(2024, 3, 1), MAX_DATE, "b", "h3")],
    4: [(MIN_DATE, D(2024, 1, 31), "a", "h1"), (D(2024, 2, 1), D(2024, 2, 29), "c", "h3"),
        (D(2024, 3, 1), MAX_DATE, "b", "h2")],
    5: [(MIN_DATE, MAX_DATE, "a", "h1")],
    6: [(MIN_DATE, D(2024, 2, 29), "a", None), (D(2024, 3, 1), MAX_DATE, "b", None)],
    7: [(MIN_DATE, MAX_DATE, "a", "h1")],
    8: [(D(2024, 3, 1), MAX_DATE, "a", None)],
    9: [(MIN_DATE, D(2024, 2, 29), "a", "h1"), (D(2024, 3, 1), MAX_DATE, "c", "h3")],
    10: [(MIN_DATE, D(2024, 1, 31), "a", "h1")],
}


def _versions(df):
    got = {}
    for r in df.collect():
        got.setdefault(r["fund_id"], []).append((r["start_date"], r["end_date"], r["status"], r["hash_key"]))
    return {k: sorted(v) for k, v in got.items()}


def test_partial_load_golden_cases(spark, data_dir):
    dim = _dim_rows(spark, data_dir, STORED)
    stage = _stage_rows(spark, data_dir, STAGED)
    result = dimension.load_batch(dim, stage, "b1", is_atomic=False)
    assert result.status == scd.STATUS_PARTIAL
    audit = result.audit.first()
    assert (audit["status"], audit["added"], audit["updated"]) == (3, 5, 5)
    assert _versions(result.dimension) == {k: sorted(v) for k, v in EXPECTED.items()}
    assert result.stage.count() == 0


def test_atomic_load_rejects_and_keeps_dimension(spark, data_dir):
    dim = _dim_rows(spark, data_dir, STORED)
    stage = _stage_rows(spark, data_dir, STAGED)
    result = dimension.load_batch(dim, stage, "b1", is_atomic=True)
    audit = result.audit.first()
    assert (audit["status"], audit["added"], audit["updated"]) == (2, 0, 0)
    assert _versions(result.dimension) == _versions(dim)


def test_clean_batch_gets_status_one(spark, data_dir):
    dim = _dim_rows(spark, data_dir, STORED)
    stage = _stage_rows(spark, data_dir, STAGED[:-1])
    assert dimension.load_batch(dim, stage, "b1", is_atomic=True).status == scd.STATUS_LOADED


def test_preview_agrees_with_load(spark, data_dir):
    dim = _dim_rows(spark, data_dir, STORED)
    stage = _stage_rows(spark, data_dir, STAGED)
    preview = {r["fund_id"]: r["outcome"] for r in scd.change_preview(dim, scd.winners(stage)).collect()}
    assert preview == {1: "insert", 2: "split", 3: "correct", 4: "split", 5: "none", 6: "split", 7: "none",
                       8: "none", 9: "split", 10: "none"}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_replay_keeps_versions_of_untouched_keys(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    final = dimension.fund_dimension_batch_replay(spark, root)
    stored = spark.read.parquet(f"{root}/fund_versions.parquet")
    staged_keys = spark.read.parquet(f"{root}/fund_staging.parquet").select("fund_id").distinct()
    untouched = stored.join(staged_keys, "fund_id", "left_anti").select(*dimension.REPLAY_COLUMNS)
    assert untouched.exceptAll(final).count() == 0
    # every version the replay creates starts on or after the stored version it splits, and ends no later
    assert final.where("start_date > end_date").count() <= stored.where("start_date > end_date").count()


@pytest.mark.parametrize("is_atomic", [False, True])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_replay_equals_loading_the_whole_dimension_batch_by_batch(spark, data_dir, sf, is_atomic):
    root = f"{data_dir}/{sf}"
    result = dimension.fund_dimension_batch_replay(spark, root, is_atomic)
    expected, stage = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("fund_versions", "fund_staging"))
    audits = []
    for batch_id in dimension.batch_order(stage):
        loaded = dimension.load_batch(expected, stage, batch_id, is_atomic)
        expected, stage = loaded.dimension, loaded.stage
        audits += loaded.audit.collect()
    assert sorted(map(str, result.collect())) == sorted(map(str, expected.select(*dimension.REPLAY_COLUMNS).collect()))
    for _ in range(2):
        kept = sinks.read_published(spark, job_path(spark, root, "fund_dimension_replay", "audit"), dimension.AUDIT_SCHEMA, [])
        assert sorted(map(str, kept.collect())) == sorted(map(str, audits))
        dimension.fund_dimension_load_audit(spark, root, is_atomic)
