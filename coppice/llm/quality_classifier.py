"""Weakly supervised document quality classifier that requires no manual labels.

Overlapping labelling functions vote on every document. Expectation-maximisation uses their agreement to estimate
each function's accuracy and the probability that each document is good. These posterior labels train a linear scorer
on hashed words and word shapes, which can also score documents on which all labelling functions abstain.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from coppice.llm.corpus import text_or_empty
from coppice.llm.hashing import map_texts, slice_batches
from coppice.llm.label_model import LabelModel, fit_label_model
from coppice.llm.linear import LinearModel, fit_logistic, sample_examples, sigmoid
from coppice.llm.word_profiles import WordProfiles
from coppice.support.bounded import collect_bounded

MAX_TRAINING_ROWS = 5_000
GOOD, BAD = 1, -1

# Regular expressions matched against word shapes.
PLAIN_WORD_PATTERN = r"^\pP?(a|Aa?)(\pP(a|Aa))*\pP?$"
SYMBOL_PATTERN = r"[#*$%&|<>]"
ALL_CAPS_PATTERN = r"^\PL*A\PL*$"
SENTENCE_END_PATTERN = r"a[.!?]$"

# Maps a batch of word profiles to one vote per text; 0 means abstain.
LabellingFunction = Callable[[WordProfiles], np.ndarray]

LABELLING_FUNCTIONS: Mapping[str, LabellingFunction] = {
    "many_symbols": lambda p: BAD * (p.share_shaped(SYMBOL_PATTERN) > 0.1),
    "few_plain_words": lambda p: BAD * (p.share_shaped(PLAIN_WORD_PATTERN) < 0.7),
    "shouting": lambda p: BAD * (p.share_shaped(ALL_CAPS_PATTERN) > 0.4),
    "echoes": lambda p: BAD * (p.share_echoed > 0.3),
    "small_vocabulary": lambda p: BAD
    * (p.share_distinct * np.sqrt(p.n_words) < np.minimum(p.n_words / 10, 2.5)),
    "sentences": lambda p: GOOD
    * (p.share_shaped(SENTENCE_END_PATTERN) > 0.02)
    * _is_plain(p)
    * (p.share_echoed < 0.2),
    "varied_words": lambda p: GOOD
    * (p.share_distinct * np.sqrt(p.n_words) > 4)
    * _is_plain(p),
    "no_noise": lambda p: GOOD
    * (p.share_shaped(f"{SYMBOL_PATTERN}|{ALL_CAPS_PATTERN}") + p.share_echoed < 0.05)
    * (p.n_words > 0),
}


@dataclass(frozen=True)
class QualityClassifier:
    labellers: Mapping[str, LabellingFunction]
    label_model: LabelModel
    scorer: LinearModel

    @property
    def accuracies(self) -> dict[str, float]:
        """Estimated accuracy of each labelling function."""
        return dict(zip(self.labellers, self.label_model.accuracies.tolist()))

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the label model's ``weak_label``, the scorer's ``score``, and ``kept`` (``score >= threshold``).

        ``weak_label`` and ``score`` are both probabilities that the document is good. Existing columns with these
        three names are replaced and all others are preserved. Texts are never truncated. A text that is null or has
        no words scores 0. Each row is scored on its text alone, so ids, ties and duplicate rows have no effect. Empty
        input gives an empty result.
        """
        prediction = map_texts(
            self._judge, text_or_empty(), "weak_label double, score double"
        )
        scored = docs.withColumns(
            {"weak_label": prediction["weak_label"], "score": prediction["score"]}
        )
        return scored.withColumn("kept", col("score") >= threshold)

    def _judge(self, texts: pa.Array) -> list[pa.Array]:
        profiles = WordProfiles(texts)
        weak_labels = self.label_model.posterior(
            _compute_votes(profiles, self.labellers)
        )
        scores = sigmoid(self.scorer.margins(profiles.features())[:, 0]) * (
            profiles.n_words > 0
        )
        return [pa.array(weak_labels), pa.array(scores)]


def train_quality_classifier(
    docs: DataFrame,
    labellers: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityClassifier:
    """Estimate the labelling functions' accuracies from their votes on all documents, then fit the scorer.

    Votes are collected to the driver only as document counts per vote pattern. The scorer is trained on at most
    ``max_training_rows`` distinct texts, sampled by hash. If trained on empty input, it predicts 0.5 for every text.
    """

    def count_vote_patterns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            patterns, counts = np.unique(
                _compute_votes(WordProfiles(batch["text"]), labellers),
                axis=0,
                return_counts=True,
            )
            yield pa.record_batch({"votes": patterns.tolist(), "n": counts})

    def build_examples(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        profiles = WordProfiles(batch["text"])
        return profiles.features(), label_model.posterior(
            _compute_votes(profiles, labellers)
        )

    texts = docs.select(text_or_empty().alias("text"))
    pattern_counts = (
        texts.mapInArrow(count_vote_patterns, "votes array<bigint>, n bigint")
        .groupBy("votes")
        .sum("n")
    )
    patterns = sorted(collect_bounded(pattern_counts, "patterns of votes"))
    counts = np.array([n for _, n in patterns])
    label_model = fit_label_model(
        np.reshape([votes for votes, _ in patterns], (-1, len(labellers))), counts
    )
    sample_fraction = lit(max_training_rows / max(int(counts.sum()), 1))
    features, posteriors = sample_examples(
        texts, sample_fraction, max_training_rows, build_examples
    )
    return QualityClassifier(
        labellers, label_model, fit_logistic(features, posteriors[:, np.newaxis])
    )


def _is_plain(profiles: WordProfiles) -> np.ndarray:
    return profiles.share_shaped(PLAIN_WORD_PATTERN) > 0.85


def _compute_votes(
    profiles: WordProfiles, labellers: Mapping[str, LabellingFunction]
) -> np.ndarray:
    return np.column_stack(
        [labeller(profiles) for labeller in labellers.values()]
    ).astype(np.int64)
