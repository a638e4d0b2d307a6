"""Moving averages over each sensor's points."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, count

from gaugeflow.functions.numbers import is_finite
from gaugeflow.operators.series import BY_TIME, SeriesOrder, Slices

MOVING_AVERAGE_SIZE = 10


def moving_average(
    points: DataFrame,
    field: str = "temperature",
    size: int = MOVING_AVERAGE_SIZE,
    output: str = "m_average",
    series: SeriesOrder = BY_TIME,
) -> DataFrame:
    """Add the mean of `field` over each point and the `size - 1` preceding points, with the point count as `n_used`.

    Points whose field is null, NaN or infinite are dropped and do not count toward the window size.
    """
    slices = Slices.of(points.filter(is_finite(field)), series)
    return slices.look_back(
        size - 1,
        lambda df, window: with_moving_average(df, window, field, size, output),
    )


def with_moving_average(
    df: DataFrame, window: WindowSpec, field: str, size: int, output: str
) -> DataFrame:
    """Add the `moving_average` columns over the given window, for operators that reuse the same window spec."""
    if size < 1:
        raise ValueError("a moving average needs a size of at least 1")
    frame = window.rowsBetween(1 - size, Window.currentRow)
    return df.withColumns(
        {output: avg(field).over(frame), "n_used": count(field).over(frame).cast("int")}
    )
