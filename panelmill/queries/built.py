"""Run a batch of reports against a built dataset."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from panelmill.concurrency import run_in_parallel
from panelmill.operators.summaries import profile_tables
from panelmill.plans import tables
from panelmill.plans.dataset import build_dataset
from panelmill.plans.stored import load_build_settings, has_full_build
from panelmill.queries import (
    completeness,
    distributions,
    model_input,
    discover_queries,
    stages,
    suites,
    universe,
)
from panelmill.settings import DEFAULTS, Settings
from panelmill.sources.tables import RawTables
from panelmill.storage.store import Store

DEFAULT_REPORTS = (
    "extreme_returns",
    "return_summary",
    "cross_section_volatility",
    "ticker_lifecycles",
    "coverage_by_year",
    "staleness_summary",
    "series_gap_report",
    "subsector_counts",
    "correlation_matrix",
    "pca_variance",
    "feature_subsets",
    "training_samples",
    "baseline_errors",
)


def dataset_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    reports: Sequence[str] = DEFAULT_REPORTS,
) -> DataFrame:
    """Run queries on the stored layers of the dataset in `output`, and write each result to `results/<name>`.

    The dataset is built with `settings` if it does not exist, and is otherwise reused as is. The returned rows profile
    each result, plus the feature matrix as read back after the run, under the name assemble_features.

    Columns: report, n_rows, last_date, abs_sum.
    """
    read_queries = _discover_layer_queries(universe, completeness, distributions)
    write_queries = _discover_layer_queries(stages, model_input, suites)
    if unknown_reports := set(reports) - read_queries.keys() - write_queries.keys():
        raise ValueError(
            f"not a query on a dataset's layers: {', '.join(sorted(unknown_reports))}"
        )
    raw = RawTables(spark, data_dir)
    store = Store(spark, output)
    if not has_full_build(store):
        build_dataset(raw, store, settings, strict=False)

    def run_queries(*names: str) -> dict[str, DataFrame]:
        return {
            name: (read_queries | write_queries)[name](
                spark, data_dir, store.root, load_build_settings(store)
            )
            for name in names
        }

    # A store supports only one writer at a time, so queries that commit their own tables run sequentially.
    batches = [
        [name for name in reports if name in write_queries],
        *[[name] for name in reports if name in read_queries],
    ]
    with raw.sized_tasks():
        results = run_in_parallel(
            spark, *[partial(run_queries, *names) for names in batches]
        )
        with Store(spark, store.root) as latest_store:
            latest_store.write_all(
                {
                    f"results/{name}": result
                    for batch_results in results
                    for name, result in batch_results.items()
                }
            )

    result_tables = {name: f"results/{name}" for name in reports} | {
        "assemble_features": tables.X_TS
    }
    profiles = profile_tables(
        {name: latest_store.read(table) for name, table in result_tables.items()},
        "report",
    )
    return profiles.select("report", "n_rows", "last_date", "abs_sum")


def _discover_layer_queries(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    queries = discover_queries(*modules).items()
    return {
        name: query
        for name, query in queries
        if "output" in inspect.signature(query).parameters
    }
