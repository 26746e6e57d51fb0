"""Fit a mixture model per species and sample synthetic datasets from the fitted models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coppice.models.mixtures import fit_mixtures
from coppice.models.sampling import synthesize
from coppice.schemas import MEASUREMENTS, SPECIES_BY_MEASUREMENTS
from coppice.workspace import Workspace


def learn_mixtures(workspace: Workspace) -> DataFrame:
    """Fit a mixture model per class to ``specimens`` and overwrite the ``mixtures`` table."""
    table = workspace.table("mixtures")
    table.overwrite(
        fit_mixtures(
            workspace.read("specimens"),
            SPECIES_BY_MEASUREMENTS,
            workspace.config.mixture,
        )
    )
    return table.read()


def load_or_fit_mixtures(workspace: Workspace) -> DataFrame:
    """Load the stored mixtures, fitting them on first use. Call ``learn_mixtures`` to refit them."""
    table = workspace.table("mixtures")
    return table.read() if table.exists() else learn_mixtures(workspace)


def write_synthetic_dataset(
    workspace: Workspace, size: int, seed: int = 0, only_class: int | None = None
) -> DataFrame:
    """Write ``size`` sampled rows, from one class or balanced across classes, to ``synthetic_dataset``."""
    samples_df = synthesize(
        load_or_fit_mixtures(workspace), MEASUREMENTS, size, seed, only_class
    )
    table = workspace.table("synthetic_dataset")
    table.overwrite(
        samples_df.select(
            "draw", col("label").cast("bigint").alias("target"), *MEASUREMENTS
        )
    )
    return table.read()
