"""Type-2 slowly changing dimension maintenance for the fund dimension.

A load applies one staged batch to the stored versions:

* the gate counts invalid staged rows: none gives status 1; some give status 2 (load nothing) under atomic
  loading, otherwise status 3 (load the valid rows);
* the winner of each key is its valid staged row with the highest staging id;
* a stored version starting on the winner's effective date whose hash differs (both non-NULL) is corrected
  in place: attributes take the staged value unless it is NULL, the hash the staged hash;
* a stored version with ``start < effective <= end`` whose hash is NULL, or differs from a non-NULL staged
  hash, is split: it closes the day before and a new version ``[effective, old end]`` takes the patched
  attributes, provider and data source;
* a key without any stored version gets one version covering all time, whatever its effective date.

Correction, split and insertion never touch the same stored version, so one join of the dimension to the
winners applies them all in a single pass and returns the next snapshot of the dimension; nothing is
updated in place. Staged hashes are carried, never recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import MAX_DATE, MIN_DATE

FUND_ATTRIBUTES = (
    "status", "fund_commencement_date", "fund_category", "fund_family_number", "fund_family_description",
    "fund_type", "asset_manager_number", "reg28_compliant", "fund_range_option", "bda_number", "price_source",
    "total_expense_ratio", "asset_manager_description",
)

INSERTED = 1
UPDATED = 2

STATUS_LOADED = 1
STATUS_REJECTED = 2
STATUS_PARTIAL = 3


@dataclass(frozen=True)
class DimensionSpec:
    """Column names of one type-2 dimension and its staging table."""

    key: str = "fund_id"
    attributes: Sequence[str] = FUND_ATTRIBUTES
    hash: str = "hash_key"
    effective: str = "effective_date"
    start: str = "start_date"
    end: str = "end_date"
    version_id: str = "id"
    staging_id: str = "id"

    def dimension_columns(self) -> list[str]:
        return [self.version_id, "batch_id", "action", self.key, "provider", "data_source", self.hash,
                *self.attributes, self.start, self.end]


FUND_DIMENSION = DimensionSpec()


# ---------------------------------------------------------------------------------------------------
# Gate and winners
# ---------------------------------------------------------------------------------------------------
def batch_counts(stage: DataFrame, key: str = "fund_id") -> DataFrame:
    """Per batch: invalid, unflagged (NULL) and valid rows, distinct valid keys and the gate statuses."""
    return stage.groupBy("batch_id").agg(
        F.count_if(F.col("is_valid") == F.lit(False)).alias("invalid_rows"),
        F.count_if(F.col("is_valid").isNull()).alias("unflagged_rows"),
        F.count_if(F.col("is_valid")).alias("valid_rows"),
        F.countDistinct(F.when(F.col("is_valid"), F.col(key))).alias("valid_keys"),
    ).withColumns({
        "status_atomic": gate_status(F.col("invalid_rows"), True),
        "status_partial": gate_status(F.col("invalid_rows"), False),
    })


def gate_status(invalid_rows: Column, is_atomic: bool) -> Column:
    failed = STATUS_REJECTED if is_atomic else STATUS_PARTIAL
    return F.when(invalid_rows == 0, F.lit(STATUS_LOADED)).otherwise(F.lit(failed)).cast("smallint")


def winners(stage: DataFrame, spec: DimensionSpec = FUND_DIMENSION) -> DataFrame:
    """Per batch and key, the valid staged row with the highest staging id, and the key's valid row count.

    ``max_by`` combines partially on the map side, so a key staged many times is never gathered whole.
    """
    valid = stage.where(F.col("is_valid"))
    payload = [c for c in valid.columns if c not in ("batch_id", spec.key)]
    return valid.groupBy("batch_id", spec.key).agg(
        F.max_by(F.struct(*payload), F.col(spec.staging_id)).alias("_w"),
        F.count(F.lit(1)).alias("rows_for_key"),
    ).select("batch_id", spec.key, "_w.*", "rows_for_key")


# ---------------------------------------------------------------------------------------------------
# Change detection
# ---------------------------------------------------------------------------------------------------
# Reads a column of a stored version or of a staged row by its name.
Read = Callable[[str], Column]


def _is_correction(stored: Read, staged: Read, spec: DimensionSpec) -> Column:
    old, new = stored(spec.hash), staged(spec.hash)
    return (stored(spec.start) == staged(spec.effective)) & old.isNotNull() & new.isNotNull() & (old != new)


def _is_split(stored: Read, staged: Read, spec: DimensionSpec) -> Column:
    old, new, effective = stored(spec.hash), staged(spec.hash), staged(spec.effective)
    return (stored(spec.start) < effective) & (effective <= stored(spec.end)) & (old.isNull() | (new.isNotNull() & (old != new)))


def _prefixed(name: str) -> Column:
    return F.col("s_" + name)


def _staged(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Winners with every column prefixed ``s_``."""
    return df.select(*[F.col(c).alias("s_" + c) for c in df.columns])


def change_preview(dimension: DataFrame, winners_df: DataFrame, spec: DimensionSpec = FUND_DIMENSION) -> DataFrame:
    """For each winner, alone against the stored versions: new key, corrected and split version counts."""
    staged = _staged(winners_df, spec)
    stored = dimension.select(spec.key, spec.start, spec.end, spec.hash)
    joined = staged.join(stored, F.col("s_" + spec.key) == F.col(spec.key), "left")
    return joined.groupBy("s_batch_id", "s_" + spec.key, "s_" + spec.staging_id).agg(
        (F.count(F.col(spec.key)) == 0).alias("is_new_key"),
        F.count_if(F.col(spec.key).isNotNull() & _is_correction(F.col, _prefixed, spec)).cast("int").alias("corrected_versions"),
        F.count_if(F.col(spec.key).isNotNull() & _is_split(F.col, _prefixed, spec)).cast("int").alias("split_versions"),
    ).select(
        F.col("s_batch_id").alias("batch_id"), F.col("s_" + spec.key).alias(spec.key),
        F.col("s_" + spec.staging_id).alias("staging_id"), "is_new_key", "corrected_versions", "split_versions",
        F.when(F.col("is_new_key"), F.lit("insert"))
        .when(F.col("corrected_versions") > 0, F.lit("correct"))
        .when(F.col("split_versions") > 0, F.lit("split"))
        .otherwise(F.lit("none")).alias("outcome"),
    )


# ---------------------------------------------------------------------------------------------------
# Applying a batch
# ---------------------------------------------------------------------------------------------------
def new_version_id(key: Column, start: Column, origin: Column) -> Column:
    """A stable id for a version the load creates, from its key, start date and originating version."""
    return F.abs(F.xxhash64(key, start, origin))


def next_versions(stored: Read, staged: Read, batch: Column, spec: DimensionSpec = FUND_DIMENSION) -> Column:
    """The array of versions that take the place of one stored version when a staged row of its key is applied."""
    columns = spec.dimension_columns()

    def patched(name: str) -> Column:
        return F.coalesce(staged(name), stored(name))

    def version(changes: dict[str, Column]) -> Column:
        return F.struct(*[changes.get(c, stored(c)).alias(c) for c in columns])

    updated, inserted = F.lit(UPDATED).cast("smallint"), F.lit(INSERTED).cast("smallint")
    attributes = {a: patched(a) for a in (spec.hash, *spec.attributes)}
    corrected = version({"batch_id": batch, "action": updated, **attributes})
    closed = version({"batch_id": batch, "action": updated, spec.end: F.date_sub(staged(spec.effective), 1)})
    opened = version({
        spec.version_id: new_version_id(stored(spec.key), staged(spec.effective), stored(spec.version_id)),
        "batch_id": batch, "action": inserted, "provider": patched("provider"), "data_source": patched("data_source"),
        **attributes, spec.start: staged(spec.effective),
    })
    return (
        F.when(_is_split(stored, staged, spec), F.array(closed, opened))
        .when(_is_correction(stored, staged, spec), F.array(corrected))
        .otherwise(F.array(version({})))
    )


def first_version(staged: Read, batch: Column, spec: DimensionSpec = FUND_DIMENSION) -> Column:
    """The version of a key that had none: the staged values, valid for all time."""
    own = {
        spec.version_id: new_version_id(staged(spec.key), F.lit(MIN_DATE), F.lit(None).cast("bigint")),
        "batch_id": batch, "action": F.lit(INSERTED).cast("smallint"), spec.start: F.lit(MIN_DATE), spec.end: F.lit(MAX_DATE),
    }
    return F.struct(*[(own[c] if c in own else staged(c)).alias(c) for c in spec.dimension_columns()])


def apply_winners(dimension: DataFrame, winners_df: DataFrame, batch_id: str,
                  spec: DimensionSpec = FUND_DIMENSION) -> DataFrame:
    """The next snapshot of the dimension after applying one batch's winners (one pass, see module doc)."""
    dimension, batch = dimension.select(*spec.dimension_columns()), F.lit(batch_id)
    staged = _staged(winners_df.where(F.col("batch_id") == batch_id), spec)
    joined = dimension.join(staged, F.col(spec.key) == F.col("s_" + spec.key), "left")
    existing = joined.select(F.inline(next_versions(F.col, _prefixed, batch, spec)))
    keys = dimension.select(F.col(spec.key).alias("d_key")).distinct()
    fresh = staged.join(keys, F.col("s_" + spec.key) == F.col("d_key"), "left_anti")
    return existing.unionByName(fresh.select(F.inline(F.array(first_version(_prefixed, batch, spec)))))


def replay(dimension: DataFrame, stage: DataFrame, batches: DataFrame, spec: DimensionSpec = FUND_DIMENSION) -> DataFrame:
    """Apply the winners of many batches in order; returns (key, versions, counts), one row for each key.

    ``batches`` (batch_id, place) lists the batches to apply and their order. All versions of a key and all its winners, at most one
    for each batch, meet in one row, where the winners are folded into the versions one after another; the number of jobs
    doesn't depend on the number of batches. ``counts`` holds, for each batch that left its id on versions of the
    key, how many of them it had added and updated when it was done.
    """
    columns, payload = spec.dimension_columns(), [c for c in stage.columns if c != "batch_id"]
    step = F.struct("place", "batch_id", F.struct(*payload).alias("staged"))
    steps = winners(stage, spec).join(batches, "batch_id").groupBy(spec.key).agg(F.collect_list(step).alias("steps"))
    # A batch id that a stored version carries already is counted too, even where the batch stages nothing for the key.
    stored = dimension.select(*columns).join(batches, "batch_id", "left")
    carried = F.collect_set(F.when(F.col("place").isNotNull(), F.struct("place", "batch_id")))
    versions = stored.groupBy(spec.key).agg(F.collect_list(F.struct(*columns)).alias("versions"), carried.alias("carried"))
    joined = versions.join(steps, spec.key, "full").withColumns({
        name: F.coalesce(name, F.array().cast(kind)) for name, kind in
        [(c, df.schema[c].dataType) for df, names in ((versions, ("versions", "carried")), (steps, ("steps",))) for c in names]
    })
    no_row = F.lit(None).cast(steps.schema["steps"].dataType.elementType["staged"].dataType)
    only_carried = F.filter("carried", lambda c: ~F.exists("steps", lambda s: s["place"] == c["place"]))
    waiting = F.transform(only_carried, lambda c: F.struct(c["place"].alias("place"), c["batch_id"].alias("batch_id"), no_row.alias("staged")))
    ordered = joined.withColumn("steps", F.array_sort(F.concat("steps", waiting)))

    def applied(versions_: Column, step_: Column) -> Column:
        staged, batch = step_["staged"], step_["batch_id"]
        changed = F.flatten(F.transform(versions_, lambda v: next_versions(v.getField, staged.getField, batch, spec)))
        fresh = F.array(first_version(staged.getField, batch, spec))
        return F.when(staged.isNull(), versions_).when(F.size(versions_) == 0, fresh).otherwise(changed)

    def count(versions_: Column, batch: Column) -> Column:
        def of(action: int) -> Column:
            return F.size(F.filter(versions_, lambda v: (v["batch_id"] == batch) & (v["action"] == action)))

        return F.struct(batch.alias("batch_id"), of(INSERTED).alias("added"), of(UPDATED).alias("updated"))

    def onward(state: Column, step_: Column) -> Column:
        # The one-element array holds the new versions, so that they are computed once and used twice.
        after = F.transform(F.array(applied(state["versions"], step_)), lambda v: F.struct(
            v.alias("versions"), F.concat(state["counts"], F.array(count(v, step_["batch_id"]))).alias("counts")))
        return F.get(after, F.lit(0))

    start = F.struct(F.col("versions"), F.array().cast("array<struct<batch_id:string,added:int,updated:int>>").alias("counts"))
    return ordered.select(spec.key, F.aggregate("steps", start, onward).alias("state")).select(spec.key, "state.*")


def load_counts(dimension: DataFrame, batch_id: str) -> DataFrame:
    """Rows of the dimension added (action 1) and updated (action 2) by a batch, read after the load."""
    mine = F.col("batch_id") == batch_id
    return dimension.agg(
        F.count_if(mine & (F.col("action") == INSERTED)).cast("int").alias("added"),
        F.count_if(mine & (F.col("action") == UPDATED)).cast("int").alias("updated"),
    )


def purge_batch(stage: DataFrame, batch_id: str) -> DataFrame:
    """The staging table without any row of ``batch_id``, valid or not."""
    return stage.where(~F.col("batch_id").eqNullSafe(batch_id))


def validation_reasons(stage: DataFrame) -> DataFrame:
    """Reasons a staged row is set apart before a load, in a fixed order; rows without reasons drop out."""
    reasons = F.array_compact(F.array(
        F.when(F.col("is_valid") == F.lit(False), F.lit("is_valid_false")),
        F.when(F.col("is_valid").isNull(), F.lit("is_valid_null")),
        F.when(F.col("effective_date").isNull(), F.lit("effective_date")),
        F.when(F.col("hash_key").isNull() | (F.trim("hash_key") == ""), F.lit("hash_key")),
        F.when(F.col("provider") != F.trim("provider"), F.lit("provider_spaces")),
    ))
    return stage.select(
        F.col("id").alias("staging_id"), "batch_id", "fund_id", reasons.alias("reasons")
    ).where(F.size("reasons") > 0)
