"""Operators on unit transactions: switch legs, leg pairing and manager classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A switch is booked under this transaction group and sub type.
SWITCH_GROUP = "Switches"
SWITCH_SUB_TYPE = "40A"

HOUSE = "MM"
THIRD_PARTY = "TP"

# Columns that make an out-leg distinct: equal out-legs booked against two funds count once.
OUT_LEG_GRAIN = ("policy_id", "policy_transaction_number", "price_date", "gross_amount", "net_amount")


def switch_rows(transactions: DataFrame) -> DataFrame:
    """Rows of switch transactions (exact codes)."""
    return transactions.where(
        (F.col("transaction_sub_type_code") == SWITCH_SUB_TYPE) & (F.col("group_name") == SWITCH_GROUP)
    )


def in_legs(df: DataFrame, amount: str = "net_amount") -> DataFrame:
    """Money into a fund; zero and NULL amounts are no leg."""
    return df.where(F.col(amount) > 0)


def out_legs(df: DataFrame, amount: str = "net_amount") -> DataFrame:
    return df.where(F.col(amount) < 0)


def manager_split(col: Column | str, house: str) -> Column:
    """``MM`` when the manager equals the house manager exactly, otherwise ``TP`` (NULL included)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col == house, F.lit(HOUSE)).otherwise(F.lit(THIRD_PARTY))


def pair_legs(ins: DataFrame, outs: DataFrame, in_amount: str, out_amount: str) -> DataFrame:
    """Pair in-legs and out-legs of one policy transaction whose amounts cancel exactly; many-to-many.

    Both frames carry ``policy_id`` and ``policy_transaction_number`` under the names ``{side}_policy_id``
    and ``{side}_ptn`` (side ``in`` or ``out``). The amount test is part of the equi-join key.
    """
    return ins.join(
        outs,
        (F.col("in_policy_id") == F.col("out_policy_id"))
        & (F.col("in_ptn") == F.col("out_ptn"))
        & (F.col(in_amount) == -F.col(out_amount)),
        "inner",
    )


def third_party_amount(split: Column | str, amount: Column | str) -> Column:
    """The absolute amount when the out-leg is third-party managed, otherwise 0."""
    split = F.col(split) if isinstance(split, str) else split
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.when(split == THIRD_PARTY, F.abs(amount)).otherwise(F.lit(0).cast(amount_type()))


def amount_type() -> str:
    return "decimal(18,2)"
