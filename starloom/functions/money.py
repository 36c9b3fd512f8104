"""Money arithmetic.

The warehouse computes unit amounts as doubles and rounds each one to cents once. All downstream
calculations use exact decimal arithmetic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


def to_double_or_zero(column: str) -> Column:
    """Cast an amount to the nearest double, treating null as 0."""
    return expr(f"coalesce(double(`{column}`), 0D)")


def try_round_money(column: str) -> Column:
    """Round the exact binary value of a double column to cents, ties to even.

    Spark's `round` and `bround` use the decimal string representation, so they treat 2.675 as a tie although
    the double is slightly smaller. Here an apparent tie in `x * 100` is broken by that product's rounding
    error. Since 100 = 128 - 32 + 4, the error can be computed by multiplying by powers of two and subtracting
    nearby values, both of which are exact. Returns null if the amount overflows the money type; the caller
    must reject or report those rows.
    """
    x = f"`{column}`"
    scaled = f"({x} * 100D)"
    rounding_error = f"({x} * 128D - {scaled} - {x} * 32D + {x} * 4D)"
    tiebreaker = f"if(abs({scaled} - rint({scaled})) = 0.5D, signum({rounding_error}) * 0.5D, 0D)"
    cents = f"if(abs({x}) < 1e16D, bigint(rint({scaled} + {tiebreaker})) + bigint(rint({rounding_error})), null)"
    return expr(f"cast(cast({cents} as decimal(18,0)) * 0.01 as {MONEY_TYPE})")


def with_money_columns(df: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns with the given double expressions, each rounded by `try_round_money`."""
    return df.withColumns(dict(amounts)).withColumns(
        {name: try_round_money(name) for name in amounts}
    )


def extended_amount(unit_amount: str) -> Column:
    """Multiply a fact row's per-unit amount by its quantity."""
    return col(unit_amount) * col("quantity")


def sum_money(amount: Column | str) -> Column:
    """Return the exact decimal sum of an amount, with two decimal places."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def total_revenue() -> Column:
    """Aggregate fact rows into `revenue`. Prices are per unit, so they must be multiplied by quantity before summing."""
    return sum_money(extended_amount("transaction_price")).alias("revenue")


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns without rounding, returning null if the denominator is 0."""
    return expr(f"try_divide(double(`{numerator}`), double(`{denominator}`))")
