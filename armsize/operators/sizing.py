"""Compute an experiment's required sample size and duration from segment statistics.

A *scenario* is a row with ``observations``, a mean, a standard deviation and the design columns.
The operators accept any number of scenarios, so all metrics, segments and designs are sized in a
single query plan.
"""

from __future__ import annotations

import math
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from armsize.functions import ttest
from armsize.functions.frames import exprs, first_failed_constraint, union_all
from armsize.settings import Design, check_arm_limits, check_design_limits
from armsize.storage import is_planning

# Fraction of the lookback window's devices that an experiment is assumed to reach each week.
WEEKLY_REACH = 0.5
DESIGNS_PER_BLOCK = 10_000

SIZE_COLUMNS = (
    "observations",
    "avg_cuped_result",
    "std_cuped_result",
    "sample_required",
    "weeks_required",
)

# Bonferroni correction: each treatment is compared with control, so alpha is split among them.
_ADJUSTED_ALPHA = "alpha / treatments"
_NUM_TAILS = "if(alternative = 'larger', 1, 2)"
_WEEKLY_ARM_SIZE = f"observations * {WEEKLY_REACH}D * allocation"


def validate_designs(designs: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each design's first failed constraint, or null if valid.

    A missing or null ratio defaults to equal arms, and a missing or null alternative defaults to a
    two-sided test.
    """
    defaults = {"ratio": Design.ratio, "alternative": Design.alternative}
    missing_cols = {
        name: lit(value)
        for name, value in defaults.items()
        if name not in designs.columns
    }
    filled = designs.withColumns(missing_cols)
    filled = filled.withColumns(
        {name: coalesce(name, lit(v)) for name, v in defaults.items()}
    )
    return filled.withColumn(
        "problem",
        first_failed_constraint(check_design_limits(filled) | check_arm_limits(filled)),
    )


def with_design(statistics: DataFrame, design: Design) -> DataFrame:
    """Add the design's fields as literal columns, turning each statistics row into a scenario."""
    return statistics.withColumns(
        {name: lit(value) for name, value in asdict(design).items()}
    )


def cross_join_designs(
    statistics: DataFrame, designs: DataFrame, block_rows: int = DESIGNS_PER_BLOCK
) -> DataFrame:
    """Cross join ``statistics`` with the valid rows of ``designs``, giving one scenario per pair.

    Designs are sent to the tasks as an array through a scalar subquery. They are counted first and
    split into blocks if there are too many for a single array.
    """
    valid_designs = validate_designs(designs).where("problem IS NULL").drop("problem")
    num_blocks = (
        1 if is_planning() else max(math.ceil(valid_designs.count() / block_rows), 1)
    )
    block_id = pmod(xxhash64(*valid_designs.columns), lit(num_blocks))
    arrays = [
        valid_designs.where(block_id == b).agg(collect_list(struct("*")))
        for b in range(num_blocks)
    ]
    return union_all(statistics.select("*", inline(array.scalar())) for array in arrays)


def compute_required_sample(
    scenarios: DataFrame,
    mean: str = "avg_cuped_result",
    deviation: str = "std_cuped_result",
) -> DataFrame:
    """Add the standardized ``effect_size`` and ``first_arm``, the unrounded size of the first arm.

    Both are null if the mean or standard deviation is zero or null, because a relative change
    cannot be tested in that case.
    """
    first_arm = ttest.first_arm_size(
        *exprs("effect_size", _ADJUSTED_ALPHA, "power", "ratio", _NUM_TAILS)
    )
    with_effect_size = scenarios.withColumn(
        "effect_size", col("effect") * _standardized_mean(mean, deviation)
    )
    return with_effect_size.withColumn("first_arm", first_arm)


def size_experiments(
    scenarios: DataFrame,
    mean: str = "avg_cuped_result",
    deviation: str = "std_cuped_result",
) -> DataFrame:
    """Add ``sample_required``, rounded to whole devices, and the weeks needed to fill that arm."""
    rounded_size = expr("try_cast(bround(first_arm) AS BIGINT)")
    sized = compute_required_sample(scenarios, mean, deviation).withColumn(
        "sample_required", rounded_size
    )
    return weeks_required(sized)


def weeks_required(scenarios: DataFrame) -> DataFrame:
    """Add fractional ``weeks_required``, assuming a constant enrollment rate."""
    return scenarios.withColumn(
        "weeks_required", expr(f"try_divide(sample_required, {_WEEKLY_ARM_SIZE})")
    )


def compute_power(scenarios: DataFrame) -> DataFrame:
    """Set ``arm_size`` and the ``power`` achieved after each scenario's ``weeks``."""
    effect_size = col("effect") * _standardized_mean(
        "avg_cuped_result", "std_cuped_result"
    )
    power = ttest.achieved_power(
        effect_size, _testable_arm_size(), *exprs(_ADJUSTED_ALPHA, "ratio", _NUM_TAILS)
    )
    return _with_arm_size(scenarios).withColumn("power", power)


def compute_detectable_effect(scenarios: DataFrame) -> DataFrame:
    """Add ``arm_size`` and the relative ``detectable_effect`` after each scenario's ``weeks``."""
    effect_size = ttest.detectable_effect_size(
        _testable_arm_size(), *exprs(_ADJUSTED_ALPHA, "power", "ratio", _NUM_TAILS)
    )
    relative_effect = effect_size / _standardized_mean(
        "avg_cuped_result", "std_cuped_result"
    )
    return _with_arm_size(scenarios).withColumn("detectable_effect", relative_effect)


def _standardized_mean(mean: str, deviation: str) -> Column:
    return expr(f"nullif(try_divide(abs({mean}), {deviation}), 0)")


def _with_arm_size(scenarios: DataFrame) -> DataFrame:
    return scenarios.withColumn("arm_size", expr(f"{_WEEKLY_ARM_SIZE} * weeks"))


def _testable_arm_size() -> Column:
    return expr(
        f"if(arm_size * least(ratio, 1) >= {ttest.MIN_ARM_SIZE}, arm_size, NULL)"
    )
