"""Feature transformations shared across models."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, log1p, nanvl

_LARGEST_FLOAT = 3.4028235e38


def log_capital(capital: Column) -> Column:
    """Return ln(1 + capital), clamped to stay finite. Null, NaN and negatives count as zero."""
    amount = greatest(nanvl(capital.cast("double"), lit(0.0)), lit(0.0))
    return log1p(least(amount, lit(_LARGEST_FLOAT)))
