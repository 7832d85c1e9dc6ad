"""Tests for exact quantiles and Kolmogorov-Smirnov distances against NumPy, on distributions that stress the binning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from panelmill.operators.quantiles import exact_quantiles, winsorize
from panelmill.operators.value_cells import MAX_SORT_ROWS
from panelmill.storage.scratch import create_local_df
from tests.support.tables import collect_by_date, day, series

SAMPLE_SIZE = 6000


def sample_distributions() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    return {
        "normal": rng.normal(size=SAMPLE_SIZE),
        "one_hot_value": np.where(
            rng.random(SAMPLE_SIZE) < 0.4, 0.0, rng.normal(size=SAMPLE_SIZE)
        ),
        "all_in_one_cell": 1000 + rng.random(SAMPLE_SIZE) ** 8 * 1e-3,
        "every_magnitude": rng.choice([-1, 1], SAMPLE_SIZE)
        * 10 ** rng.uniform(-320, 307, SAMPLE_SIZE),
        "few_values": rng.choice([-0.0, 0.0, 1.0, 2.0], SAMPLE_SIZE),
        "constant": np.full(SAMPLE_SIZE, 0.1),
    }


@pytest.mark.parametrize("sortable_rows", [MAX_SORT_ROWS, 5])
def test_quantiles_are_exact(spark, sortable_rows):
    columns = sample_distributions()
    probabilities = [0, 0.001, 0.01, 0.25, 0.5, 0.99, 1]
    df = spark.createDataFrame(pa.table(columns)).repartition(5)
    actual = exact_quantiles(df, list(columns), probabilities, sortable_rows)
    for name, values in columns.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, probabilities), rtol=1e-13, err_msg=name
        )


def test_quantiles_skip_nulls(spark):
    df = create_local_df(spark, [(None, 4.0), (None, None)], "none double, one double")
    assert exact_quantiles(df, ["none", "one"], [0.01, 0.99]) == {
        "none": (None, None),
        "one": (4.0, 4.0),
    }


def test_winsorize_clips_all_rows_to_bounds_fitted_on_training_rows(spark):
    df = series(spark, [1.0, 2.0, 4.0, 10.0, None, 100.0])
    bounds = exact_quantiles(df.where(col("date") <= day(4)), ["value"], [0.01, 0.99])
    assert collect_by_date(winsorize(df, bounds), "value") == pytest.approx(
        [1.03, 2, 4, 9.82, None, 9.82]
    )
