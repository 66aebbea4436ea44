"""Command-line interface: `python -m quaymart <job>`. Exits with code 1 if a load or a check fails."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quaymart.dashboard.filters import Selection
from quaymart.dashboard.refresh import refresh_panels, refresh_selections
from quaymart.ingest import load, repair
from quaymart.ml import (
    dataset,
    evaluation,
    explanation,
    reports,
    scenarios,
    scoring,
    shapley,
    training,
)
from quaymart.ml.boosting import Fitting
from quaymart.ml.features import add_engineered_features
from quaymart.ml.model import with_models
from quaymart.ml.split import TEST, TRAIN
from quaymart.plans import build, daily, exports, incremental, recovery
from quaymart.plans.publish import publish
from quaymart.quality import inspection, load_rules, model_tests, profile, reconcile
from quaymart.session import get_session
from quaymart.sources.catalog import BRONZE, ORDERS_RAW, Warehouse
from quaymart.sources.csv_files import save_numeric_report, save_report, write_csv
from quaymart.sources.tables import stream_files
from quaymart.streaming import jobs as streams
from quaymart.warehouse.marts import FEATURE_MART, KPI_MART
from quaymart.warehouse.models import FACT_TABLE, read_model

MAX_DISPLAY_ROWS = 60

Job = Callable[[SparkSession, Namespace], bool]

_OPTIONS = {
    "source": {"help": "file, folder or glob pattern to read"},
    "name": {"help": "an object as layer.name"},
    "--warehouse": {"required": True, "help": "location of the warehouse"},
    "--target": {"required": True, "help": "location of the published warehouse"},
    "--output": {
        "required": True,
        "help": "folder below which the results are written",
    },
    "--models": {"required": True, "help": "Parquet table of saved models"},
    "--bronze": {"help": "Parquet files to use as the bronze table from now on"},
    "--mirror": {"help": "location of a warehouse that receives a copy of bronze"},
    "--min-rows": {"type": int, "help": "fewest rows of a valid load"},
    "--max-rows": {"type": int, "help": "most rows of a valid load"},
    "--expected-rows": {"type": int, "help": "default: the rows of the bronze table"},
    "--stop-on-failure": {
        "action": "store_true",
        "help": "build nothing on a model whose tests fail",
    },
    "--execute": {
        "action": "store_true",
        "help": "copy; without it, only show the plan",
    },
    "--date-from": {"type": date.fromisoformat},
    "--date-to": {"type": date.fromisoformat},
    "--market": {},
    "--shipping-mode": {},
    "--customer-segment": {},
    "--experiment": {"required": True, "choices": list(training.EXPERIMENTS)},
    "--bins": {
        "type": int,
        "default": Fitting.bins,
        "help": "most split points of a number",
    },
    "--sample-rows": {
        "type": int,
        "default": Fitting.sample_rows,
        "help": "most items that boosted trees learn from",
    },
    "--whole-orders": {
        "action": "store_true",
        "help": "keep an order's items in one of the three sets",
    },
    "--explain": {
        "action": "store_true",
        "help": "also explain the model on the test items",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--files-per-batch": {"type": int},
}

_JOBS: dict[str, tuple[Job, tuple[str, ...]]] = {}


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = job, options
        return job

    return register


def _show_and_check(df: DataFrame, failure_condition: str = "false") -> bool:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
    return df.filter(failure_condition).isEmpty()


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse, args.schema_prefix)
    if getattr(args, "bronze", None):
        warehouse.link_table(BRONZE, ORDERS_RAW, args.bronze)
    return warehouse


def _get_target_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.target, f"{args.schema_prefix}published_")


def _resolve_row_bounds(
    args: Namespace, defaults: load_rules.RowCountBounds
) -> load_rules.RowCountBounds:
    overrides = (args.min_rows, args.max_rows)
    return load_rules.RowCountBounds(
        *(
            default if override is None else override
            for override, default in zip(overrides, defaults, strict=True)
        )
    )


def _run_with_models(
    spark: SparkSession, args: Namespace, job: Callable[..., DataFrame]
) -> DataFrame:
    return with_models(spark.read.parquet(args.models), job)


def _prepare_training_data(
    spark: SparkSession, args: Namespace
) -> training.TrainingData:
    warehouse = Warehouse(spark, args.source, args.schema_prefix)
    features_df = (
        read_model(warehouse, FEATURE_MART)
        if warehouse.objects()
        else exports.read_ml_dataset(spark, args.source)
    )
    return training.prepare(
        features_df, Fitting(args.bins, args.sample_rows), args.whole_orders
    )


_LOAD_OPTIONS = ("source", "--warehouse", "--min-rows", "--max-rows")


@_register_job("daily", *_LOAD_OPTIONS, "--target", "--stop-on-failure")
def _run_daily(spark: SparkSession, args: Namespace) -> bool:
    """Run the daily pipeline: load, build, test, reconcile and publish."""
    bounds = _resolve_row_bounds(args, load_rules.EXTRACT_ROW_BOUNDS)
    warehouse = _get_warehouse(spark, args)
    target = _get_target_warehouse(spark, args)
    run = daily.run_daily(args.source, warehouse, target, bounds, args.stop_on_failure)
    return _show_and_check(run.summary) and run.succeeded


@_register_job("ingest", *_LOAD_OPTIONS, "--mirror")
def _ingest(spark: SparkSession, args: Namespace) -> bool:
    """Overwrite the bronze table with the CSV extracts that pass every load rule."""
    mirror = (
        Warehouse(spark, args.mirror, f"{args.schema_prefix}mirror_")
        if args.mirror
        else None
    )
    bounds = _resolve_row_bounds(args, load_rules.EXTRACT_ROW_BOUNDS)
    run = load.ingest(args.source, _get_warehouse(spark, args), bounds, mirror)
    return _show_and_check(run.extracts) and run.succeeded


@_register_job("restore", "source", "--warehouse")
def _restore(spark: SparkSession, args: Namespace) -> bool:
    """Overwrite the bronze table with all readable rows from CSV or Parquet files, without validation."""
    load.restore(args.source, _get_warehouse(spark, args))
    return True


@_register_job("recover", "source", "--warehouse")
def _recover(spark: SparkSession, args: Namespace) -> bool:
    """Restore the bronze table from raw files, repair and verify it, and rebuild every model."""
    return _show_and_check(
        recovery.recover(args.source, _get_warehouse(spark, args)), "status = 'ERROR'"
    )


@_register_job("normalize-columns", "--warehouse", "--bronze")
def _normalize(spark: SparkSession, args: Namespace) -> bool:
    """Normalize the bronze table's column names and make them unique."""
    return _show_and_check(
        repair.normalize_columns(_get_warehouse(spark, args), [ORDERS_RAW])
    )


@_register_job("merge", "source", "--warehouse")
def _merge(spark: SparkSession, args: Namespace) -> bool:
    """Merge incremental updates into bronze and refresh the affected months of the executive summary."""
    return _show_and_check(
        incremental.merge_and_refresh(
            _get_warehouse(spark, args), spark.read.parquet(args.source)
        )
    )


@_register_job("build", "--warehouse", "--bronze", "--stop-on-failure")
def _build(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild all silver and gold models and run their tests."""
    warehouse = _get_warehouse(spark, args)
    build.build_and_test(warehouse, args.stop_on_failure)
    return _show_and_check(build.describe_models(warehouse))


@_register_job("validate", "--warehouse", "--min-rows", "--max-rows")
def _validate(spark: SparkSession, args: Namespace) -> bool:
    """Validate the bronze table against the load rules."""
    warehouse = _get_warehouse(spark, args)
    bounds = _resolve_row_bounds(args, load_rules.FULL_TABLE_ROW_BOUNDS)
    validation = load_rules.validate(
        read_model(warehouse, ORDERS_RAW), warehouse.reports, bounds
    )
    return _show_and_check(validation.results) and validation.passed


@_register_job("test", "--warehouse")
def _test(spark: SparkSession, args: Namespace) -> bool:
    """Run the data quality tests declared for the warehouse models."""
    results_df = model_tests.run_model_tests(
        spark, partial(read_model, _get_warehouse(spark, args))
    )
    return _show_and_check(results_df, "status != 'PASS'")


@_register_job("reconcile", "--warehouse")
def _reconcile(spark: SparkSession, args: Namespace) -> bool:
    """Reconcile the warehouse layers with each other and the KPIs with the fact table."""
    read = partial(read_model, _get_warehouse(spark, args))
    layers_match = _show_and_check(reconcile.reconcile_layers(read), "status != 'PASS'")
    return (
        _show_and_check(
            reconcile.reconcile_kpis(read(FACT_TABLE), read(KPI_MART)),
            "status != 'PASS'",
        )
        and layers_match
    )


@_register_job("verify-bronze", "--warehouse")
def _verify_bronze(spark: SparkSession, args: Namespace) -> bool:
    """Describe the bronze table and check that it has the required columns."""
    return _show_and_check(
        inspection.describe_bronze(_get_warehouse(spark, args)), "status = 'MISSING'"
    )


@_register_job("verify-layers", "--warehouse")
def _verify_layers(spark: SparkSession, args: Namespace) -> bool:
    """Count the rows of every warehouse object. Bronze errors are ignored, as a published copy may lack that layer."""
    counts_df = inspection.check_objects(_get_warehouse(spark, args))
    return _show_and_check(
        counts_df, "status = 'ERROR' AND NOT startswith(object_name, 'bronze.')"
    )


@_register_job("profile", "--warehouse", "--output", "--expected-rows")
def _profile(spark: SparkSession, args: Namespace) -> bool:
    """Profile the staged orders and show their value frequencies."""
    warehouse = _get_warehouse(spark, args)
    _show_and_check(
        profile.compute_value_frequencies(read_model(warehouse, "stg_orders"))
    )
    return _show_and_check(
        profile.profile_staging(warehouse, args.output, args.expected_rows),
        "status = 'CHECK'",
    )


@_register_job("show", "name", "--warehouse")
def _preview(spark: SparkSession, args: Namespace) -> bool:
    """Print an object's schema, then preview its first rows without the PII columns."""
    df = _get_warehouse(spark, args).table(*args.name.split("."))
    df.printSchema()
    return _show_and_check(df.drop(*inspection.PII_COLUMNS))


@_register_job("superseded", "--warehouse")
def _list_superseded(spark: SparkSession, args: Namespace) -> bool:
    """List the directories of superseded table versions, for cleanup by a retention policy."""
    print(*_get_warehouse(spark, args).superseded_folders(), sep="\n")
    return True


@_register_job("publish", "--warehouse", "--target", "--execute")
def _publish(spark: SparkSession, args: Namespace) -> bool:
    """Copy the models to the target warehouse and check their row counts there."""
    return _show_and_check(
        publish(
            _get_warehouse(spark, args),
            _get_target_warehouse(spark, args),
            args.execute,
        ),
        "status = 'CHECK'",
    )


@_register_job("export-bi", "--warehouse", "--output")
def _export_bi(spark: SparkSession, args: Namespace) -> bool:
    """Export ten gold tables as CSV for a BI tool."""
    return _show_and_check(
        exports.export_bi_tables(_get_warehouse(spark, args), args.output)
    )


@_register_job("export-dataset", "--warehouse", "--output")
def _export_dataset(spark: SparkSession, args: Namespace) -> bool:
    """Export the feature mart as CSV for training."""
    features_df = read_model(_get_warehouse(spark, args), FEATURE_MART)
    return _show_and_check(
        dataset.target_distribution(exports.export_ml_dataset(features_df, args.output))
    )


@_register_job("export-samples", "--warehouse", "--output")
def _export_samples(spark: SparkSession, args: Namespace) -> bool:
    """Export a sample of every warehouse object as CSV."""
    return _show_and_check(
        exports.export_samples(_get_warehouse(spark, args), args.output)
    )


_FILTER_OPTIONS = (
    "--date-from",
    "--date-to",
    "--market",
    "--shipping-mode",
    "--customer-segment",
)


@_register_job("dashboard", "--warehouse", "--output", *_FILTER_OPTIONS)
def _refresh_dashboard(spark: SparkSession, args: Namespace) -> bool:
    """Compute and write every dashboard panel for one filter selection."""
    selection = Selection(
        args.date_from,
        args.date_to,
        args.market,
        args.shipping_mode,
        args.customer_segment,
    )
    return _show_and_check(
        refresh_panels(_get_warehouse(spark, args), args.output, selection)
    )


@_register_job("selections", "source", "--warehouse", "--output")
def _refresh_selections(spark: SparkSession, args: Namespace) -> bool:
    """Write the KPIs, insights and assistant briefing for a table of saved filters."""
    return _show_and_check(
        refresh_selections(
            _get_warehouse(spark, args), spark.read.parquet(args.source), args.output
        )
    )


_TRAINING_OPTIONS = ("source", "--output", "--bins", "--sample-rows", "--whole-orders")


@_register_job("train", *_TRAINING_OPTIONS, "--explain")
def _train(spark: SparkSession, args: Namespace) -> bool:
    """Train, select, save and evaluate the late-delivery model, using a warehouse or an exported dataset."""
    data = _prepare_training_data(spark, args)
    result = training.train_final(data, args.output)
    if args.explain:
        explanation.explain_model(
            result.model, data.items(TEST), data.items(TRAIN), args.output
        )
    return _show_and_check(result.metrics)


@_register_job("experiment", *_TRAINING_OPTIONS, "--experiment")
def _run_experiment(spark: SparkSession, args: Namespace) -> bool:
    """Run one of the comparison experiments used to develop the final model."""
    return _show_and_check(
        training.EXPERIMENTS[args.experiment](
            _prepare_training_data(spark, args), args.output
        )
    )


@_register_job("evaluate", "source", "--output")
def _evaluate(spark: SparkSession, args: Namespace) -> bool:
    """Select a model and threshold from a prediction log, and report the test set results."""
    scores_df = evaluation.get_valid_scores(spark.read.parquet(args.source))
    return _show_and_check(
        reports.report_test(
            scores_df, reports.report_choice(scores_df, args.output), args.output
        )
    )


@_register_job("score", "source", "--models", "--output")
def _score(spark: SparkSession, args: Namespace) -> bool:
    """Score new order items with saved models."""
    predictions_df = _run_with_models(
        spark,
        args,
        partial(scoring.score, scoring.distinct_items(spark.read.parquet(args.source))),
    )
    return _show_and_check(
        save_numeric_report(predictions_df, args.output, "predictions")
    )


@_register_job("scenarios", "source", "--warehouse", "--models", "--output")
def _score_scenarios(spark: SparkSession, args: Namespace) -> bool:
    """Score what-if scenarios defined as overrides of a typical baseline order."""
    features_df = read_model(_get_warehouse(spark, args), FEATURE_MART)
    predictions_df = _run_with_models(
        spark,
        args,
        partial(
            scenarios.score_scenarios, spark.read.parquet(args.source), features_df
        ),
    )
    return _show_and_check(
        save_report(predictions_df, args.output, "scenario_predictions")
    )


@_register_job("explain", "source", "--warehouse", "--models", "--output")
def _explain(spark: SparkSession, args: Namespace) -> bool:
    """Write the Shapley values of new order items and the resulting global feature importance."""
    items_df = scoring.distinct_items(spark.read.parquet(args.source))
    background_df = add_engineered_features(
        read_model(_get_warehouse(spark, args), FEATURE_MART)
    )
    contributions_df = _run_with_models(
        spark, args, partial(shapley.contributions, items_df, background=background_df)
    )
    write_csv(contributions_df, args.output, "contributions")
    importance_df = _run_with_models(
        spark,
        args,
        partial(shapley.global_importance, items_df, background=background_df),
    )
    return _show_and_check(
        save_report(importance_df, args.output, "shapley_importance")
    )


_STREAM_OPTIONS = ("source", "--warehouse", "--every", "--files-per-batch")


@_register_job("stream-load", *_STREAM_OPTIONS)
def _stream_load(spark: SparkSession, args: Namespace) -> bool:
    """Load a stream of order updates, quarantining those that fail validation."""
    updates_df = stream_files(spark, args.source, "order_updates", args.files_per_batch)
    streams.load_validated(
        updates_df, _get_warehouse(spark, args), args.every
    ).awaitTermination()
    return True


@_register_job("stream-kpis", *_STREAM_OPTIONS)
def _stream_kpis(spark: SparkSession, args: Namespace) -> bool:
    """Update the KPIs for each month and market from a stream of order items."""
    orders_df = stream_files(spark, args.source, ORDERS_RAW, args.files_per_batch)
    streams.track_market_month_kpis(
        orders_df, _get_warehouse(spark, args), args.every
    ).awaitTermination()
    return True


@_register_job("stream-alerts", *_STREAM_OPTIONS, "--models")
def _stream_alerts(spark: SparkSession, args: Namespace) -> bool:
    """Raise an alert for each incoming order item that a model predicts will be late."""
    items_df = stream_files(spark, args.source, "new_orders", args.files_per_batch)
    streams.raise_alerts(
        items_df,
        spark.read.parquet(args.models),
        _get_warehouse(spark, args),
        args.every,
    ).awaitTermination()
    return True


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quaymart", description=__doc__)
    parser.add_argument("--master", help="Spark master; default: that of spark-submit")
    parser.add_argument(
        "--schema-prefix",
        default="",
        help="put before the schema names bronze, silver and gold",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quaymart").setLevel(logging.INFO)
    return 0 if args.job(get_session(args.master), args) else 1
