"""Order-preserving binning of numeric values for rank-based statistics.

Counting rows per bin is an ordinary aggregation with a map-side combine. The counts identify the few bins that can
contain the target rank, and only those are split further. This gives exact ranks without sorting or collecting the
rows, and a heavily duplicated value occupies just one bin.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A bin with at most this many rows is split into its distinct values, which are then sorted in a single task.
MAX_SORT_ROWS = 200_000
_BINS_PER_DOUBLING = 64
_NUM_SUB_BINS = 4096
# Greater than -log2 of the smallest positive double, so the offset exponent is always positive.
_EXPONENT_OFFSET = 1100


def coarse_bin(bins_per_doubling: int = _BINS_PER_DOUBLING) -> Column:
    """Return the log-scale bin of `value`, about 1% wide by default. No statistics about the data are needed."""
    magnitude_sql = (
        f"rint((log2(abs(value)) + {_EXPONENT_OFFSET}) * {bins_per_doubling})"
    )
    return expr(f"coalesce(signum(value) * {magnitude_sql}, 0)")


def refine_bin(max_sort_rows: int) -> Column:
    """Return the sub-bin of `value` within a bin of `n` rows spanning [`lo`, `hi`]. Requires `lo` < `hi`."""
    return expr(
        f"IF(n <= {max_sort_rows}, value, rint((value - lo) / (hi - lo) * {_NUM_SUB_BINS}))"
    )
