"""Start times are read as Python's own strptime reads them."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from trafficsentry.functions import parse_with_formats

FORMATS = [
    "%d-%m-%Y %H:%M:%S", "%Y-%m-%d %H:%M:%S", "%Y%m%d%H%M%S", "%d/%m/%y %H:%M", "%Y-%m-%dT%H:%M:%S", "%H:%M", "%m", "%S", "%Y",
]
TEXTS = [
    "05-03-2024 10:20:30", "5-3-2024 1:2:3", "2024-03-05 10:20:30", "2024-03- 5 10:20:30", "31-02-2024 10:00:00", "05-03-2024 10:20:60",
    "05-03-0000 10:20:30", "0000-03-05 10:20:30", "20240305102030", "2024030510203", "202435123", "05/03/68 10:20", "05/03/69 10:20",
    "2024-03-05T10:20:30", "2024-03-05t10:20:30", "05-03-2024  10:20:30", "05-03-2024 10:20:30 ", "05-03-2024 10:20:30\n", "05-03-2024 10:20:30Z",
    "05-03-2024 10:20:30.5", "10:20", "7", "59", "2024", "", "junk", "2024-03-05",
]


def expected(text, fmt):
    try:
        return datetime.strptime(text, fmt)
    except ValueError:
        return None


@pytest.mark.parametrize("fmt", FORMATS)
def test_times_match_strptime(spark, fmt):
    rows = spark.createDataFrame([(t, fmt) for t in TEXTS], "text string, fmt string")
    parsed = rows.select("text", parse_with_formats(F.col("text"), F.col("fmt"), [*FORMATS, "%Q", None]).alias("time"))
    assert {r.text: r.time for r in parsed.collect()} == {t: expected(t, fmt) for t in TEXTS}
