"""Workspace and job configuration, loaded from a JSON file."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from coppice.models.mixtures import MixtureSettings
from coppice.models.training import Grid
from coppice.operators.runs import CI_RUN_TYPE
from coppice.operators.versions import STAGES


@dataclass(frozen=True)
class Config:
    # Root directory for all output tables.
    root: str
    # Existing Parquet tables by name. Each is the read-only initial version of that table.
    inputs: Mapping[str, str] = field(default_factory=dict)
    # Catalog schema for features. Must be unique per workspace.
    feature_schema: str = "flower_features"

    model_name: str = "species_forest"
    experiment: str = "/experiments/species_forest"
    run_type: str = CI_RUN_TYPE
    branch: str | None = None

    # Paths for the train and test dataset snapshots.
    train_dataset: str = "prod/train_dataset"
    test_dataset: str = "prod/test_dataset"
    # Training fraction for automated runs and holdout fraction for manual runs.
    train_share: float = 0.7
    holdout_share: float = 0.25
    split_seed: int = 123

    # Random forest hyperparameter grid and cross-validation settings.
    grid: Grid = Grid()
    n_folds: int = 5
    model_seed: int = 21
    # Whether to weight training rows so that all classes contribute equally.
    balance_classes: bool = False

    # Minimum test accuracy for a model version to pass validation.
    min_accuracy: float = 0.8
    # Maximum margin by which an automated run may trail the best other run on its branch.
    peer_margin: float = 0.02
    # Scoring uses the latest model version in this stage, or in any stage if None.
    scoring_stage: str | None = None

    # Per-class mixture model settings and periodic batch size for synthetic data.
    mixture: MixtureSettings = MixtureSettings()
    synthetic_rows_per_class: int = 50

    def __post_init__(self):
        if self.scoring_stage not in (None, *STAGES):
            raise ValueError(
                f"scoring_stage must be one of {STAGES}, not {self.scoring_stage!r}"
            )

    @classmethod
    def from_dict(cls, settings: Mapping, environment: str | None = None) -> "Config":
        """Build a config, applying the given environment's overrides from ``environments`` to the base settings."""
        settings = dict(settings)
        environments = settings.pop("environments", {})
        if environment is not None:
            if environment not in environments:
                raise ValueError(
                    f"Unknown environment {environment!r}; there are {sorted(environments)}"
                )
            settings |= environments[environment]
        grid = Grid(**settings.pop("grid", {}))
        mixture = MixtureSettings(**settings.pop("mixture", {}))
        return cls(**settings, grid=grid, mixture=mixture)
