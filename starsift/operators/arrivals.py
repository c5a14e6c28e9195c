"""Split a table's history into time periods, to replay it through an incremental job in order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_seconds, zeroifnull

NUM_ARRIVAL_PERIODS = 3


def arrival_period_index(
    df: DataFrame, time_column: str, n_periods: int = NUM_ARRIVAL_PERIODS
) -> Column:
    """Return the 0-based index of the equal-length period in which each row arrived.

    Unlike approximate quantiles, these boundaries are deterministic across restarts. Rows with
    a null timestamp are assigned to the first period.
    """
    seconds = unix_seconds(time_column)
    min_ts, max_ts = df.agg(
        zeroifnull(F.min(seconds)), zeroifnull(F.max(seconds))
    ).first()
    return zeroifnull(floor((seconds - min_ts) * n_periods / (max_ts - min_ts + 1)))
