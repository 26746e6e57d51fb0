"""Run a model lifecycle task in the workspace defined by a JSON config file."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coppice.plans import (
    backtests,
    branch_checks,
    datasets,
    features,
    inference,
    ingestion,
    promotion,
    releases,
    synthesis,
    training,
    validation,
)
from coppice.streaming import jobs as incremental
from coppice.streaming.feeds import FileStreamSource
from coppice.support.session import local_session, with_defaults
from coppice.workspace import Workspace

# Maps each task name to its function and the type converters for parameters exposed as CLI options.
TASKS = {
    "seed-datasets": (datasets.seed_datasets, {}),
    "prepare-data": (datasets.prepare_data, {}),
    "learn-mixtures": (synthesis.learn_mixtures, {}),
    "synthesize": (
        synthesis.write_synthetic_dataset,
        {"size": int, "seed": int, "only_class": int},
    ),
    "ingest": (ingestion.ingest_arrivals, {}),
    "ingest-synthetic": (
        ingestion.ingest_synthetic_batch,
        {"run_time": dt.datetime.fromisoformat},
    ),
    "create-features": (features.create_features, {}),
    "refresh-features": (
        features.refresh_features,
        {"start": dt.date.fromisoformat, "end": dt.date.fromisoformat, "name": str},
    ),
    "backfill-features": (features.backfill_weeks, {}),
    "feature-history": (features.feature_history, {}),
    "publish-features": (features.publish_features, {"table": str}),
    "publish-feature-view": (features.publish_feature_view, {}),
    "create-named-features": (features.create_named_features, {"table": str}),
    "named-feature-versions": (features.named_feature_versions, {"name": str}),
    "split-history": (training.split_history, {}),
    "train": (training.train_model, {}),
    "train-manually": (training.train_with_holdout, {}),
    "train-for-branch": (branch_checks.train_for_branch, {}),
    "compare-with-branch": (branch_checks.compare_with_branch, {"run_id": str}),
    "check-branch": (
        branch_checks.check_branch,
        {"name": str, "experiment": str, "branch": str, "margin": float},
    ),
    "compare-runs": (promotion.compare_automated_runs, {}),
    "register-runs": (promotion.register_finished_runs, {}),
    "evaluate-best-run": (validation.evaluate_best_run, {"metric_key": str}),
    "validate": (validation.validate_newest, {}),
    "validate-all": (validation.validate_every_model, {}),
    "validate-stored-scores": (validation.validate_from_stored_scores, {}),
    "promote": (promotion.promote_newest, {}),
    "promote-all": (promotion.promote_every_model, {}),
    "infer": (inference.run_inference, {"version": int}),
    "score-all": (
        inference.score_all_observations,
        {"model_name": str, "stage": str, "version": int},
    ),
    "rescore": (inference.rescore, {"version": int, "model_name": str}),
    "report-drift": (inference.report_drift, {}),
    "shadow-score": (backtests.compare_staging_with_production, {}),
    "backtest-production": (backtests.backtest_production, {}),
    "backtest-retraining": (backtests.backtest_weekly_retraining, {}),
    "train-and-validate": (releases.train_and_validate, {"name": str}),
    "release-to-staging": (releases.release_to_staging, {"name": str}),
    "release-to-production": (releases.release_to_production, {"name": str}),
    "lifecycle": (releases.run_lifecycle, {"period_days": int}),
    "stream-ingest": (incremental.ingest_new_arrivals, {"arrivals": FileStreamSource}),
    "stream-features": (
        incremental.merge_new_features,
        {"observations": FileStreamSource},
    ),
    "stream-scores": (
        incremental.score_new_observations,
        {"observations": FileStreamSource},
    ),
    "stream-labels": (
        incremental.pair_new_rows,
        {"observations": FileStreamSource, "labels": FileStreamSource},
    ),
    "stream-drift": (
        incremental.monitor_new_features,
        {"feature_rows": FileStreamSource},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coppice", description=__doc__)
    subparsers = parser.add_subparsers(metavar="task", required=True)
    for name, (function, options) in TASKS.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "--conf-file", required=True, help="the workspace's JSON settings"
        )
        subparser.add_argument(
            "--environment", help="an entry of the file's 'environments' to apply"
        )
        subparser.add_argument(
            "--local",
            action="store_true",
            help="run on this machine, with settings for small data",
        )
        for option, converter in options.items():
            default = inspect.signature(function).parameters[option].default
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag,
                type=converter,
                default=default,
                required=default is inspect.Parameter.empty,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("coppice").setLevel(logging.INFO)
    is_local = options.pop("local")
    spark = (
        local_session()
        if is_local
        else with_defaults(SparkSession.builder.appName("coppice").getOrCreate())
    )
    workspace = Workspace.from_file(
        spark, options.pop("conf_file"), options.pop("environment")
    )
    result = options.pop("function")(workspace, **options)
    if isinstance(result, DataFrame):
        result.show(50)
    elif result is not None:
        print(result)
