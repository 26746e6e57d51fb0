"""Model storage: one table for the trees of all forests, files for custom Python models, and a card per model."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coppice.models.custom import (
    PythonModel,
    predict_with_python_model,
    save_python_model,
)
from coppice.models.forest import Forest
from coppice.models.scoring import predict_with_stored_trees
from coppice.operators.lookups import FeatureLookup, FeatureReader, join_features
from coppice.operators.signatures import Signature, validate_signature
from coppice.operators.skew import SaltCounts
from coppice.problem import Problem
from coppice.sources.versioned import VersionedTable
from coppice.support import files
from coppice.support.bounded import scalar, create_local_df


@dataclass(frozen=True)
class ModelCard:
    """A model's input signature and the feature lookups that retrieve those inputs by key."""

    signature: Signature
    lookups: Sequence[FeatureLookup]
    # Path to the serialized custom Python model; None for forests.
    python_model: str | None = None


@dataclass(frozen=True)
class ModelStore:
    """A store of models keyed by ``source``. Forests imported without a model card use the default lookups."""

    trees: VersionedTable
    card_folder: str
    problem: Problem
    default_lookups: Sequence[FeatureLookup]

    def of(self, problem: Problem) -> "ModelStore":
        """Return a view of this store for forests that use another problem's features."""
        return replace(self, problem=problem)

    def save(self, forest: Forest, card: ModelCard) -> str:
        """Save a forest and return its new source."""
        spark = self.trees.spark
        source = self._new_source(card)
        first_tree_id = (scalar(self.trees.read(), F.max("tree_id")) or 0) + 1
        trees = enumerate(forest.to_stored(self.problem.features), first_tree_id)
        trees_df = create_local_df(
            spark,
            [(tree_id, source, nodes) for tree_id, nodes in trees],
            self.trees.schema,
        )
        self.trees.append(trees_df.coalesce(1))
        return source

    def save_python(self, model: PythonModel, card: ModelCard) -> str:
        """Save a custom Python model whose inputs match the card's signature, and return its new source."""
        path = save_python_model(self.trees.spark, model, self.card_folder)
        return self._new_source(replace(card, python_model=path))

    def card(self, source: str | None) -> ModelCard:
        if source is None or not files.exists(
            self.trees.spark, self._card_path(source)
        ):
            return ModelCard(
                [(feature, "double") for feature in self.problem.features],
                self.default_lookups,
            )
        card = files.read_json(self.trees.spark, self._card_path(source))
        lookups = [FeatureLookup(**lookup) for lookup in card["lookups"]]
        return ModelCard(
            [tuple(entry) for entry in card["signature"]],
            lookups,
            card.get("python_model"),
        )

    def predict(self, df: DataFrame, source: str | None) -> DataFrame:
        """Add ``probability`` and ``prediction`` to a feature DataFrame. Both are null if the model does not exist.

        ``probability`` is always null for custom Python models.
        """
        card = self.card(source)
        validate_signature(df, card.signature)
        if card.python_model:
            df = df.withColumn("probability", lit(None).cast("array<double>"))
            return predict_with_python_model(
                df, card.python_model, [feature for feature, _ in card.signature]
            )
        trees_df = self.trees.read().where(col("source") == lit(source))
        return predict_with_stored_trees(df, trees_df, lit(source), self.problem)

    def score(
        self,
        df: DataFrame,
        source: str | None,
        read_table: FeatureReader,
        hot: SaltCounts | None,
    ) -> DataFrame:
        """Join the model's features to a DataFrame of lookup keys, then call ``predict``."""
        return self.predict(
            join_features(df, self.card(source).lookups, read_table, hot=hot), source
        )

    def _new_source(self, card: ModelCard) -> str:
        source = f"artifacts/{uuid4().hex}/model"
        files.write_json(self.trees.spark, self._card_path(source), asdict(card))
        return source

    def _card_path(self, source: str) -> str:
        return f"{self.card_folder}/{quote(source, safe='')}.json"
