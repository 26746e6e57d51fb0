"""Batch inference with custom Python models.

Models are stored as pickles. Unpickling can execute arbitrary code, so only load models from trusted storage.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, struct

from coppice.support import files

# Maps a pandas DataFrame of inputs to one prediction per row. An object with an equivalent `predict` method also works.
PythonModel = Callable[[pd.DataFrame], Sequence[float]]


def save_python_model(spark: SparkSession, model: PythonModel, folder: str) -> str:
    """Pickle a model to a uniquely named file in ``folder`` and return its path."""
    path = f"{folder}/model-{uuid4().hex}.pkl"
    files.create_file_atomically(spark, path, cloudpickle.dumps(model))
    return path


def predict_with_python_model(
    df: DataFrame, path: str, input_cols: Sequence[str]
) -> DataFrame:
    """Add a ``prediction`` column using a saved model. Only rows with finite inputs are scored; others get null.

    Each executor fetches the model directly from storage, and each task loads it once for all its batches.
    """
    df.sparkSession.sparkContext.addFile(files.qualify_path(df.sparkSession, path))
    file_name = path.rpartition("/")[2]

    @pandas_udf("double")
    def predict_udf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        model = pickle.loads(Path(SparkFiles.get(file_name)).read_bytes())
        predict = getattr(model, "predict", model)
        for batch in batches:
            is_finite = np.isfinite(batch.to_numpy(dtype=float)).all(axis=1)
            predictions = np.full(len(batch), np.nan)
            if is_finite.any():
                predictions[is_finite] = np.ravel(
                    predict(batch[is_finite].reset_index(drop=True))
                )
            yield pd.Series(predictions)

    return df.withColumn("prediction", predict_udf(struct(*input_cols)))
