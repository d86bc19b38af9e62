"""Switch codes from landing file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def switch_code(file_name: Column) -> Column:
    """The second '_'-separated token of a file name whose first token is exactly 'psx'.

    Case matters and any extension stays on the token, so 'psx_10.1.csv' gives
    '10.1.csv' (which matches no switch) and 'PSX_10.1_x.csv' gives null. The
    token may be empty ('psx__x.csv'); that empty code is kept as written.
    """
    return F.when(
        file_name.startswith("psx_"),
        F.split(file_name, "_", -1).getItem(1),
    )
