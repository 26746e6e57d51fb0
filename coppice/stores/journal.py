"""A journal of completed steps that lets a multi-step job resume after an interruption."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from coppice.support import files
from coppice.support.scratch import scratch_scope

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Journal:
    spark: SparkSession
    folder: str

    def once(self, step: str, step_fn: Callable):
        """Run a step unless it is recorded as complete, and return its result, which must be JSON-serializable.

        ``step_fn`` must be idempotent: it runs again if the job stops before the result is recorded.
        """
        path = f"{self.folder}/{step}.json"
        if files.exists(self.spark, path):
            logger.info("Step %s is already done in %s", step, self.folder)
        else:
            with scratch_scope(self.spark):
                files.write_json(self.spark, path, step_fn())
        return files.read_json(self.spark, path)
