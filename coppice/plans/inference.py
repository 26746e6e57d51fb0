"""Batch inference with registered models, and drift monitoring for the scored data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from coppice.functions.dates import timestamp_literal, utc_now
from coppice.operators.drift import drift_report, two_sides
from coppice.operators.lookups import FeatureReader, join_features, prefilter_reader
from coppice.operators.skew import NO_HOT_KEYS, SaltCounts
from coppice.schemas import FEATURES, KEY, MEASUREMENTS
from coppice.stores.registry import ModelVersion
from coppice.support.scratch import materialize
from coppice.workspace import SCALED_FEATURES, Workspace

SCORED_DAY_TABLE = "scored_day"
SCORED_HISTORY_TABLE = "scored_history"
MONITORING_TABLE = "monitoring"
HISTORY_DRIFT_TABLE = "history_drift"


def get_scoring_model(workspace: Workspace) -> ModelVersion | None:
    """Return the configured model's latest version in the configured scoring stage (any stage by default)."""
    return workspace.registry.latest(
        workspace.config.model_name, workspace.config.scoring_stage
    )


def model_version_column(model: ModelVersion | None) -> Column:
    return lit(model and model.version).cast("bigint")


def read_training_snapshot(
    workspace: Workspace, model: ModelVersion | None
) -> DataFrame:
    """Read the training snapshot referenced by the model's run; return no rows if it cannot be resolved."""
    return workspace.snapshots.pinned(workspace.runs, model and model.run_id, "train")


def score(
    workspace: Workspace,
    df: DataFrame,
    model: ModelVersion | None,
    read_table: FeatureReader | None = None,
    hot: SaltCounts | None = None,
) -> DataFrame:
    """Join features by key and add ``version`` and ``prediction``. Rows that cannot be scored get a null prediction."""
    scored = workspace.models.score(
        df, model and model.source, read_table or workspace.read, hot
    )
    input_columns = scored.drop("probability", "prediction").columns
    return scored.select(
        *input_columns, model_version_column(model).alias("version"), "prediction"
    )


def score_all_observations(
    workspace: Workspace,
    model_name: str | None = None,
    stage: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Score every observation, labelled or not, and store the result.

    Uses ``version`` if given, otherwise the latest version in ``stage``. The model name and stage default to the
    configured values.
    """
    registry = workspace.registry
    name = model_name or workspace.config.model_name
    stage = stage or workspace.config.scoring_stage
    model = (
        registry.latest(name, stage)
        if version is None
        else registry.numbered(name, version)
    )
    return _score_history(workspace, model)


def rescore(
    workspace: Workspace, version: int, model_name: str | None = None
) -> DataFrame:
    """Score every observation with ``version``, regardless of stage, and report drift from its training snapshot.

    Returns the stored scores. An unknown model or version raises ``ModelNotFoundError`` before anything is written.
    """
    model = workspace.registry.numbered(
        model_name or workspace.config.model_name, version
    )
    scored = _score_history(workspace, model)
    _write_drift_report(workspace, model, scored, table=HISTORY_DRIFT_TABLE)
    return scored


def score_latest_day(workspace: Workspace, model: ModelVersion | None) -> DataFrame:
    """Overwrite the scored table with the latest labelled day's scores, and return them.

    Labels and features are looked up across all date partitions, but only rows matching the day's keys are shuffled.
    """
    day = workspace.labelled().newest_day()
    table = workspace.table(SCORED_DAY_TABLE)
    df = day.pairs().select(*KEY, "date", *MEASUREMENTS)
    table.overwrite(
        score(
            workspace,
            df,
            model,
            prefilter_reader(day.observations, KEY, workspace.read),
            day.hot,
        )
    )
    return table.read()


def run_inference(workspace: Workspace, version: int | None = None) -> DataFrame:
    """Score the latest labelled day, overwrite the scored table, report drift, and return the stored scores.

    Uses the configured scoring model unless ``version`` is given.
    """
    name = workspace.config.model_name
    model = (
        get_scoring_model(workspace)
        if version is None
        else workspace.registry.numbered(name, version)
    )
    scored = score_latest_day(workspace, model)
    _write_drift_report(workspace, model, scored)
    return scored


def report_drift(workspace: Workspace) -> DataFrame:
    """Report drift for the latest labelled day without scoring it, and return the stored report."""
    day = workspace.labelled().newest_day()
    read_table = prefilter_reader(day.observations, KEY, workspace.read)
    pairs = join_features(
        day.pair_counts(), [SCALED_FEATURES], read_table, hot=NO_HOT_KEYS
    )
    current = materialize(pairs.select("date", *FEATURES, "n_pairs"), "newest-day")
    _write_drift_report(
        workspace, get_scoring_model(workspace), current, weight="n_pairs"
    )
    return workspace.read(MONITORING_TABLE)


def _score_history(workspace: Workspace, model: ModelVersion | None) -> DataFrame:
    table = workspace.table(SCORED_HISTORY_TABLE)
    table.overwrite(
        score(
            workspace,
            workspace.read("raw_data").select(*KEY, "date", *MEASUREMENTS),
            model,
        )
    )
    return table.read()


def _write_drift_report(
    workspace: Workspace,
    model: ModelVersion | None,
    current: DataFrame,
    weight: str | None = None,
    table: str = MONITORING_TABLE,
) -> None:
    """Write the drift report as a new table version, so earlier reports remain readable."""
    samples = two_sides(
        read_training_snapshot(workspace, model), current, FEATURES, weight=weight
    )
    report = drift_report(samples, FEATURES).select(
        lit(model.name if model else workspace.config.model_name).alias("name"),
        model_version_column(model).alias("version"),
        current.agg(F.max("date")).scalar().alias("date"),
        timestamp_literal(utc_now()).alias("written_at"),
        "*",
    )
    workspace.table(table).overwrite(report)
