"""Late-arriving booking rows, from the log of the hourly loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import rows


def late_arrivals(arrivals: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Per arrival day and booking type: rows, late rows, and the delay of late rows in hours.

    ``arrivals`` has one row per loaded booking row with its ``booked_at`` and
    ``arrived_at``.  A row is late when it arrived more than
    ``threshold_hours`` after it was booked; rows without a booking time are
    counted apart and never late.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("booked_at"), F.col("arrived_at")) / 3.6e9
    late_delay = F.when(delay > threshold_hours, delay)
    return arrivals.groupBy(F.to_date("arrived_at").alias("arrival_date"), "booking_type").agg(
        rows().alias("rows_arrived"),
        F.count(F.when(F.col("booked_at").isNull(), 1)).alias("rows_without_time"),
        F.count(late_delay).alias("late_rows"),
        F.max(late_delay).alias("max_delay_hours"),
        F.avg(late_delay).alias("avg_late_delay_hours"),
    )
