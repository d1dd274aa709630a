"""Arithmetic on wei, gas and other 64-bit quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

WEI = DecimalType(38, 0)


def to_exact_decimal(column: str) -> Column:
    """Cast a bigint to decimal so that sums, differences and products can exceed 64 bits."""
    return col(column).cast("decimal(19,0)")


def cost_wei(price_column: str, gas_column: str = "receipt_gas_used") -> Column:
    """Multiply a gas price by a gas amount to get the exact cost in wei."""
    return to_exact_decimal(price_column) * to_exact_decimal(gas_column)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def is_positive_finite(column: str = "value") -> Column:
    """Check that a double is positive and finite. Spark orders NaN above infinity, so NaN fails."""
    return (col(column) > 0) & (col(column) < float("inf"))


def transferred_value() -> Column:
    """Return the value transferred, or null unless the transaction succeeded with a positive, finite value."""
    return when((col("receipt_status") == 1) & is_positive_finite(), col("value"))


def min_transaction_fee_percent() -> Column:
    """Return a block's base fee times its transaction count, as a percentage of gas used.

    Empty blocks return null so that division by zero does not fail the load.
    """
    base_fees = col("base_fee_per_gas").cast("double") * col("transaction_count")
    return F.round(try_divide(base_fees, col("gas_used")) * 100, 2)
