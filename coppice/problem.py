"""The classification problem definition shared by operators and models."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when

from coppice.functions.columns import ColumnOrName, as_column
from coppice.functions.numeric import all_finite


@dataclass(frozen=True)
class Problem:
    """Numeric feature columns, a label column, and class names indexed by zero-based class ID."""

    features: tuple[str, ...]
    label: str
    classes: tuple[str, ...]

    @property
    def class_ids(self) -> list[int]:
        return list(range(len(self.classes)))

    def is_class(self, column: ColumnOrName) -> Column:
        """Return whether a value is a known class ID. The result is never null."""
        return as_column(column).isNotNull() & as_column(column).isin(self.class_ids)

    def class_name(self, column: ColumnOrName) -> Column:
        """Map a class ID to its name, or to null if the ID is unknown."""
        names = lit(list(self.classes))
        return when(
            self.is_class(column), get(names, as_column(column).try_cast("int"))
        )

    def is_usable(self) -> Column:
        """Return whether a row is valid for training or evaluation: finite features and a known class label."""
        return all_finite(self.features) & self.is_class(self.label)
