"""Pre-merge check: prepare the specimen data, train a model, and compare it with the branch's other runs.

The model is saved so that its run can be inspected, but it is not registered and so cannot be released.
"""

from dataclasses import replace

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from coppice.functions.numeric import is_finite
from coppice.models.training import training_rows
from coppice.operators.runs import artifact, pivot_logged_values, metric, tag
from coppice.operators.signatures import get_signature
from coppice.plans.datasets import prepare_data
from coppice.plans.training import new_run_id, build_search_log_entries, tune
from coppice.plans.validation import CONFUSION_MATRIX_TABLE, evaluate
from coppice.schemas import SPECIES_BY_MEASUREMENTS as PROBLEM
from coppice.stores.journal import Journal
from coppice.stores.models import ModelCard
from coppice.workspace import Workspace


def check_branch(
    workspace: Workspace,
    name: str,
    experiment: str | None = None,
    branch: str | None = None,
    margin: float | None = None,
) -> dict:
    """Prepare the data, train a forest and compare it with the branch's runs; return the ``run_id`` and the result.

    ``experiment``, ``branch`` and ``margin`` default to the configured values. Tasks share state only through
    storage, and rerunning a check with the same ``name`` resumes where it stopped.
    """
    overrides = {"experiment": experiment, "branch": branch, "peer_margin": margin}
    config = replace(
        workspace.config,
        **{key: value for key, value in overrides.items() if value is not None},
    )
    workspace = replace(workspace, config=config)
    journal = Journal(workspace.spark, workspace.path(f"branch_checks/{name}"))
    journal.once("prepare", lambda: prepare_data(workspace))
    run_id = journal.once("start", new_run_id)
    journal.once("train", lambda: train_for_branch(workspace, run_id))
    return {"run_id": run_id} | journal.once(
        "compare", lambda: compare_with_branch(workspace, run_id)
    )


def train_for_branch(workspace: Workspace, run_id: str | None = None) -> str:
    """Tune a forest on ``datasets/train``, evaluate it on ``datasets/validation``, log the run and return its id."""
    run_id = run_id or new_run_id()
    train_df = training_rows(workspace.read("datasets/train"), PROBLEM)
    search = tune(workspace.config, train_df, PROBLEM)
    card = ModelCard(get_signature(train_df, PROBLEM.features), lookups=[])
    source = workspace.models.of(PROBLEM).save(search.forests[search.best], card)
    entries = build_search_log_entries(workspace.config, search) | {
        artifact("model"): source
    }
    if evaluation := evaluate(
        workspace, run_id, source, workspace.read("datasets/validation"), PROBLEM
    ):
        entries |= {
            metric("accuracy"): evaluation.accuracy,
            artifact("confusion_matrix"): workspace.path(CONFUSION_MATRIX_TABLE),
        }
    workspace.runs.log(run_id, entries)
    return run_id


def compare_with_branch(workspace: Workspace, run_id: str) -> dict:
    """Compare a run with the best other run in its branch and experiment, and log the result as a ``comparison`` tag.

    Only runs with a finite accuracy count as peers. A run with no peers passes; a run with peers but no accuracy fails.
    """
    entries = {"branch": tag("branch"), "accuracy": metric("accuracy")}
    branch, accuracy = workspace.runs.current(run_id, **entries).values()
    runs = pivot_logged_values(
        workspace.runs.read().where(col("experiment") == workspace.config.experiment),
        **entries,
    )
    peers = runs.where(
        (col("branch") == lit(branch))
        & (col("run_id") != run_id)
        & is_finite("accuracy")
    )
    n_peers, best_accuracy = peers.agg(count("*"), F.max("accuracy")).first()
    passed = n_peers == 0 or (
        accuracy is not None
        and accuracy >= best_accuracy - workspace.config.peer_margin
    )
    workspace.runs.log(run_id, {tag("comparison"): "passed" if passed else "failed"})
    return {
        "accuracy": accuracy,
        "n_peers": n_peers,
        "best_peer_accuracy": best_accuracy,
        "passed": passed,
    }
