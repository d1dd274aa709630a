"""Data drift detection: days on which a column's distribution shifts, even if every row passes validation.

An exporter that switches from wei to gwei, or starts writing 0 for null, changes no types and may
violate no row-level rules. It does change a column's order of magnitude, or its null and zero rates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    log10,
    struct,
    try_divide,
    unix_date,
    when,
)

from ledgerloom.functions.amounts import is_positive_finite
from ledgerloom.functions.cells import parse_day
from ledgerloom.functions.rows import join_matching_names
from ledgerloom.sources.deliveries import RAW_TRANSACTIONS
from ledgerloom.spec import PARTITION_DATE_FIELD
from ledgerloom.tables import TEXT, TRANSACTIONS

# Maximum deviation of each metric from its baseline. Prices can legitimately move tenfold within a week.
_TOLERANCES = {"magnitude": 1.5, "null_share": 0.25, "zero_share": 0.25}


def compute_daily_drift(
    df: DataFrame, columns: Sequence[str], baseline_days: int = 7
) -> DataFrame:
    """Compute three drift metrics per valid date and numeric column, each with its trailing baseline.

    `magnitude` is the mean log10 of the positive, finite values. `drifted` lists the metrics that are
    out of tolerance. After the single aggregation, cost scales with the number of days rather than rows.
    """
    daily_totals_df = (
        df.groupBy(PARTITION_DATE_FIELD.source)
        .agg(array(*map(_aggregate_metric_totals, columns)).alias("columns"))
        .select(
            parse_day(col(PARTITION_DATE_FIELD.source)).alias(
                PARTITION_DATE_FIELD.name
            ),
            inline("columns"),
        )
        .dropna(subset=PARTITION_DATE_FIELD.name)
    )
    baseline_window = (
        Window.partitionBy("column_name")
        .orderBy(unix_date(PARTITION_DATE_FIELD.name))
        .rangeBetween(-baseline_days, -1)
    )
    metrics, drift_conditions = [], {}
    for name, tolerance in _TOLERANCES.items():
        metric_sum = col(f"{name}.sum")
        metric_count = col(f"{name}.cells")
        baseline = try_divide(
            F.sum(metric_sum).over(baseline_window),
            F.sum(metric_count).over(baseline_window),
        )
        metrics += try_divide(metric_sum, metric_count).alias(name), baseline.alias(
            f"usual_{name}"
        )
        drift_conditions[name] = F.abs(col(name) - col(f"usual_{name}")) > tolerance
    return daily_totals_df.select(
        PARTITION_DATE_FIELD.name, "column_name", *metrics
    ).withColumn("drifted", join_matching_names(drift_conditions))


def _aggregate_metric_totals(column: str) -> Column:
    """Build an aggregate expression with the sum and count needed to compute each metric's mean."""
    value = col(column)
    metric_exprs = {
        "magnitude": when(is_positive_finite(column), log10(value)),
        "null_share": value.isNull().cast("int"),
        "zero_share": value.eqNullSafe(0).cast("int"),
    }
    totals = (
        struct(F.sum(expr).alias("sum"), count(expr).alias("cells")).alias(name)
        for name, expr in metric_exprs.items()
    )
    return struct(lit(column).alias("column_name"), *totals)


def transactions_drift_daily(spark: SparkSession, root: str) -> DataFrame:
    """Compare each numeric transaction column's daily magnitude, null rate and zero rate with the previous week."""
    numeric_columns = [
        field.source for field in TRANSACTIONS.fields if field.data_type != TEXT
    ]
    return compute_daily_drift(RAW_TRANSACTIONS.read(spark, root), numeric_columns)
