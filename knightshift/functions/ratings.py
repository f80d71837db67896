"""Rating arithmetic: mean rating, bucket and band label as Column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating bucket boundaries: [0,1500) -> 0, [1500,2000) -> 1, [2000,9999] -> 2.
SPLITS = (0.0, 1500.0, 2000.0, 9999.0)
# Band labels of the three buckets as the reports print them.
LABELS = ("Below1500", "1500-2000", "Above2000")
# Column names of the bands in the openings reports.
BAND_COLUMNS = ("Below1500", "From1500To2000", "Above2000")


def mean_rating(white: Column, black: Column) -> Column:
    """Unrounded mean of two ratings, as double; NULL if either is NULL."""
    return (white + black) / F.lit(2.0)


def rating_bucket(elo: Column, splits=SPLITS) -> Column:
    """Bucket number as double; the last bucket includes its upper bound."""
    expr = None
    last = len(splits) - 2
    for i in range(len(splits) - 1):
        lo, hi = splits[i], splits[i + 1]
        cond = (elo >= lo) & ((elo <= hi) if i == last else (elo < hi))
        expr = F.when(cond, F.lit(float(i))) if expr is None else expr.when(cond, F.lit(float(i)))
    return expr


def rating_band(elo: Column, splits=SPLITS, labels=LABELS) -> Column:
    """Band label of a mean rating, NULL outside the splits."""
    return F.get(F.array(*[F.lit(x) for x in labels]), rating_bucket(elo, splits).cast("int"))
