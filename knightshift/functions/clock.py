"""Date and time columns of games."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def start_time(utc_date: Column, utc_time: Column) -> Column:
    """Start of play as a UTC timestamp from `yyyy.MM.dd` and `HH:mm:ss`; NULL if unreadable."""
    text = F.concat(utc_date, F.lit(" "), utc_time, F.lit(" +0000"))
    return F.try_to_timestamp(text, F.lit("yyyy.MM.dd HH:mm:ss Z"))


def month(utc_date: Column) -> Column:
    """`yyyy.MM`: the first seven characters of the date text."""
    return F.substring(utc_date, 1, 7)
