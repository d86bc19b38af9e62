"""Zone-free arithmetic on TIMESTAMP_NTZ values.

Log times are local wall-clock times without a zone. Working from their
calendar fields keeps every result independent of the session time zone
(no daylight-saving shifts).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_hour(ts: Column) -> Column:
    """The wall-clock hour of a TIMESTAMP_NTZ, as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def hour_number(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 of a TIMESTAMP_NTZ (a bigint)."""
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 24 + F.hour(ts).cast("bigint")


def epoch_seconds_of_ntz(ts: Column) -> Column:
    """Seconds since the epoch of a TIMESTAMP_NTZ read as UTC (a double)."""
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("double")
    return days * 86400.0 + F.hour(ts) * 3600.0 + F.minute(ts) * 60.0 + F.second(ts)
