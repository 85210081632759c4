"""CUPED variance reduction: remove the part of a unit's result predicted by its pre-exposure value.

See Deng, Xu, Kohavi and Walker, "Improving the Sensitivity of Online Controlled Experiments by
Utilizing Pre-Experiment Data", WSDM 2013. With result ``y`` and covariate ``x``, the adjusted
result is ``y - theta * (x - mean(x))``, or plain ``y`` where ``x`` or ``theta`` is null, and::

    theta = sum((x - mean(x)) * (y - mean(y))) / (sample variance of x * number of all units)

The count includes units without a covariate, making ``theta`` smaller than the regression slope.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from armsize.functions.frames import exprs
from armsize.functions.statistics import sample_variance
from armsize.operators.joins import MaterializedLookup
from armsize.operators.segments import explode_segments, explode_unit_segments
from armsize.storage import snapshot
from armsize.vocabulary import REPORTED_PLATFORMS

_MOMENT_EXPRS = (
    "count(*) AS units",
    "count(x) AS covariate_units",
    "count(y) AS result_units",
    "avg(x) AS covariate_mean",
    "avg(y) AS result_avg",
    "regr_count(y, x) AS pairs",
    "regr_avgx(y, x) - avg(x) AS x_offset",
    "regr_avgy(y, x) - avg(y) AS y_offset",
    "regr_sxx(y, x) AS x_squares",
    "regr_sxy(y, x) AS products",
)

# Each expression may reference earlier aliases. Units with both x and y are shifted by
# theta * (x - mean(x)). The offsets correct for their means differing from the overall means.
_ADJUSTMENT_EXPRS = (
    # A constant result gives exactly 0, or null if no unit has both values.
    "if(y_variance = 0, 0 * products, products + pairs * x_offset * y_offset) AS cross_sum",
    "try_divide(cross_sum, x_variance * units) AS theta",
    "coalesce(try_divide(theta * pairs * x_offset, result_units), 0) AS mean_shift",
    "theta * theta * (x_squares + pairs * x_offset * x_offset) AS shift_squares",
    # var(y - shift) = var(y) + var(shift) - 2 * cov(y, shift)
    "shift_squares - result_units * mean_shift * mean_shift - 2 * theta * cross_sum AS gained",
    "y_variance + coalesce(try_divide(gained, result_units - 1), 0) AS cuped_variance",
    "result_avg - mean_shift AS avg_cuped_result",
    "sqrt(if(cuped_variance < 0, 0, cuped_variance)) AS std_cuped_result",
    "sqrt(y_variance) AS result_std",
    "try_divide(std_cuped_result * std_cuped_result, y_variance) AS variance_ratio",
)

FIT_COLUMNS = ("units", "covariate_units", "covariate_mean", "theta")
SUMMARY_COLUMNS = (
    "size",
    "result_avg",
    "result_std",
    "avg_cuped_result",
    "std_cuped_result",
    "variance_ratio",
)


def compute_cuped_statistics(
    units: DataFrame, by: Sequence[str], size: str = "count(DISTINCT device_id)"
) -> DataFrame:
    """Compute each group's ``size``, CUPED fit, and raw and adjusted mean and standard deviation.

    Adjusted statistics are derived from the group's moments, so one aggregation replaces fitting,
    joining the fit back and aggregating again. A group's rows are never gathered in a single task.
    """
    variances = [sample_variance(name).alias(f"{name}_variance") for name in "xy"]
    moments = (
        units.withColumnsRenamed({"metric_covariate": "x", "metric_result": "y"})
        .groupBy(*by)
        .agg(*exprs(f"{size} AS size", *_MOMENT_EXPRS), *variances)
    )
    return moments.selectExpr("*", *_ADJUSTMENT_EXPRS).select(
        *by, *FIT_COLUMNS, *SUMMARY_COLUMNS
    )


def fit_cuped(
    units: DataFrame, platforms: Sequence[str] = REPORTED_PLATFORMS
) -> DataFrame:
    """Estimate the covariate mean and ``theta`` for each metric and segment."""
    keys = ["metric_name", "level", "segment"]
    return compute_cuped_statistics(explode_segments(units, platforms), keys).select(
        *keys, *FIT_COLUMNS
    )


def apply_cuped(
    units: DataFrame, platforms: Sequence[str] = REPORTED_PLATFORMS
) -> DataFrame:
    """Add ``cuped_result``, returning one row per unit and segment it belongs to."""
    keys = ["metric_name", "level", "segment"]
    units = snapshot(units, "units")
    fit = MaterializedLookup.of(
        fit_cuped(units, platforms).select(*keys, "covariate_mean", "theta"), "fit"
    )
    adjusted_expr = (
        "metric_result - coalesce(theta * (metric_covariate - covariate_mean), 0)"
    )
    return fit.join_to(
        explode_segments(units, platforms), keys, spread_by=["device_id"]
    ).select(
        "level", "segment", *units.columns, expr(adjusted_expr).alias("cuped_result")
    )


def summarize_cuped(
    units: DataFrame,
    by: Sequence[str] = (),
    platforms: Sequence[str] = REPORTED_PLATFORMS,
) -> DataFrame:
    """Summarize raw and adjusted results per metric and segment, with the segment in ``platform``.

    ``size`` counts distinct devices, while means and standard deviations are computed over units.
    """
    keys = [*by, "metric_name"]
    segmented = explode_unit_segments(units, keys, platforms)
    statistics = compute_cuped_statistics(
        segmented, [*keys, "segment"], size="count_if(counts_device)"
    )
    return statistics.selectExpr(*keys, "segment AS platform", *SUMMARY_COLUMNS)


def scale_observations(
    summary: DataFrame, sample_factor: float | Column = 1
) -> DataFrame:
    """Add ``observations``, the device count extrapolated from a 1-in-``sample_factor`` sample."""
    return summary.withColumn(
        "observations", col("size") * lit(sample_factor).cast("double")
    )
