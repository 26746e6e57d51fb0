"""Model signatures: the names and types of the input columns that a model was trained on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from coppice.functions.numeric import is_finite
from coppice.support.bounded import create_local_df

Signature = Sequence[tuple[str, str]]


def get_signature(df: DataFrame, features: Sequence[str]) -> Signature:
    dtypes = dict(df.dtypes)
    return [(feature, dtypes[feature]) for feature in features]


def validate_signature(df: DataFrame, signature: Signature) -> None:
    """Raise ``ValueError`` if a model input column is missing or has the wrong type."""
    dtypes = dict(df.dtypes)
    if mismatches := [
        f"{feature} {dtype}"
        for feature, dtype in signature
        if dtypes.get(feature) != dtype
    ]:
        raise ValueError(
            f"The model needs the inputs {mismatches}, but the rows have {dtypes}"
        )


def check_signatures(
    versions: DataFrame, inputs: DataFrame, weight: str | None = None
) -> DataFrame:
    """Validate a scoring input against multiple signatures, returning a ``status`` for each signature entry.

    The status is the first match among ``missing_column``, ``wrong_type``, ``bad_values`` and ``ok``.
    ``n_bad`` counts the input rows where the feature is null, NaN or infinite. ``weight`` names a frequency
    weight column, which holds the number of rows that each row represents and is not treated as a feature.
    """
    row_weight, features = (
        (col(weight), inputs.drop(weight)) if weight else (lit(1), inputs)
    )
    validity_checks = (
        (
            is_finite(field.name)
            if isinstance(field.dataType, NumericType)
            else isnotnull(field.name)
        )
        for field in features.schema
    )
    n_invalid = inputs.agg(
        *(zeroifnull(F.sum(when(~check, row_weight))) for check in validity_checks)
    ).first()
    column_stats = create_local_df(
        inputs.sparkSession,
        [(name, dtype, n) for (name, dtype), n in zip(features.dtypes, n_invalid)],
        "feature string, input_dtype string, n_bad bigint",
    )
    entries = versions.select(
        "name", "version", posexplode("signature").alias("position", "entry")
    )
    entries = entries.select("name", "version", "position", "entry.*")
    status = (
        when(isnull("input_dtype"), "missing_column")
        .when(~col("dtype").eqNullSafe(col("input_dtype")), "wrong_type")
        .when(col("n_bad") > 0, "bad_values")
        .otherwise("ok")
    )
    # The stats are safe to broadcast, as they have only one row per input column.
    checked = entries.join(broadcast(column_stats), "feature", "left")
    return checked.select(
        "name",
        "position",
        "version",
        "feature",
        "dtype",
        "n_bad",
        status.alias("status"),
    )
