"""Split a stored table into batches by arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, when


def split_by_arrival(df: DataFrame, arrival: Column, n_batches: int) -> list[DataFrame]:
    """Split all rows into disjoint batches of roughly equal size, in order of ``arrival``."""
    quantiles = [batch / n_batches for batch in range(1, n_batches)]
    cutoffs = (
        df.agg(percentile_approx(arrival, quantiles, 100)).first()[0]
        if quantiles
        else []
    )
    batch_no = sum(
        (when(arrival > cutoff, 1).otherwise(0) for cutoff in cutoffs or []), lit(0)
    )
    return [df.filter(batch_no == batch) for batch in range(n_batches)]
