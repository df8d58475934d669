"""Calendar expressions: years held as text and hours named in file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def four_digit_year(period: Column | str) -> Column:
    """The year of a period that is exactly four ASCII digits, else null.

    Periods such as ``' 2012'`` or ``'2012.0'`` have no year, so they never
    link to a neighbouring year.
    """
    col = F.col(period) if isinstance(period, str) else period
    return F.when(col.rlike(r"\A[0-9]{4}\z"), col.cast("int"))


def hour_of_view_file(file_name: Column | str) -> Column:
    """The UTC hour named in ``views-YYYYMMDD-HH0000-NN.txt``, else null."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    stamp = F.regexp_extract(col, r"^views-([0-9]{8})-([0-9]{2})0000-", 1)
    hour = F.regexp_extract(col, r"^views-([0-9]{8})-([0-9]{2})0000-", 2)
    return F.when(
        stamp != "", F.try_to_timestamp(F.concat(stamp, hour, F.lit("+0000")), F.lit("yyyyMMddHHZ"))
    )
