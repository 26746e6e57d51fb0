"""Jobs that build the initial datasets from the labelled specimens."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coppice.operators.batches import as_dataset
from coppice.operators.ordering import shuffle_positions
from coppice.operators.splits import two_way_split
from coppice.schemas import SPECIES_BY_MEASUREMENTS
from coppice.workspace import Workspace

SPECIMEN_KEY = ("specimen_id",)


def decode_specimen_labels(specimens: DataFrame) -> DataFrame:
    """Cast the measurements and label to double, and decode each row's label into ``species``."""
    return as_dataset(specimens, SPECIES_BY_MEASUREMENTS, SPECIMEN_KEY, "species")


def seed_datasets(workspace: Workspace) -> None:
    """Shuffle ``specimens`` into ``datasets/full``; split that into ``datasets/train_val`` and ``datasets/test``."""
    specimens = decode_specimen_labels(workspace.read("specimens"))
    full_table = workspace.table("datasets/full")
    full_table.overwrite(
        shuffle_positions(specimens, SPECIMEN_KEY, workspace.config.split_seed)
    )
    _write_stratified_splits(workspace, full_table.read(), ("train_val", "test"))


def prepare_data(workspace: Workspace) -> None:
    """Split ``datasets/train_val`` into ``datasets/train`` and ``datasets/validation``."""
    train_val_df = decode_specimen_labels(workspace.read("datasets/train_val"))
    _write_stratified_splits(workspace, train_val_df, ("train", "validation"))


def write_splits(
    workspace: Workspace, df: DataFrame, split_names: tuple[str, ...], folder: str
) -> None:
    """Overwrite each ``<folder>/<split_name>`` table with the rows of that ``split``."""
    for split_name in split_names:
        workspace.table(f"{folder}/{split_name}").overwrite(
            df.where(col("split") == split_name).drop("split")
        )


def _write_stratified_splits(
    workspace: Workspace, df: DataFrame, split_names: tuple[str, str]
) -> None:
    # Use a separate seed per split: rows selected by an earlier split no longer hash uniformly under its seed.
    seed = f"{split_names[0]}/{workspace.config.split_seed}"
    split_df = two_way_split(
        df, SPECIMEN_KEY, workspace.config.train_share, seed, "label", split_names
    )
    write_splits(workspace, split_df, split_names, folder="datasets")
