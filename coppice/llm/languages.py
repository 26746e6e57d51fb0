"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a binary codeword, and each bit is predicted by a classifier over hashed UTF-8 byte n-grams. A text
is assigned the language whose codeword is nearest to the classifier outputs, which tolerates some bit errors. Distance
is the logistic loss, with each bit weighted by its accuracy on that language (Escalera, Pujol and Radeva, 2010).
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, map_from_arrays, try_element_at

from coppice.llm.corpus import text_or_empty
from coppice.llm.hashing import as_bytes, map_texts
from coppice.llm.linear import (
    N_FEATURES,
    LinearModel,
    fit_logistic,
    sqrt_frequencies,
    sample_examples,
)
from coppice.support.bounded import collect_bounded

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_TRAINING_ROWS = 5_000
MAX_LANGUAGES = 1_000
MAX_BITS, N_CODE_DRAWS = 63, 20
EXCERPT_WORDS = 6
PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``codewords`` and ``bit_weights`` have one row per language and one column per bit."""

    languages: list[str]
    codewords: np.ndarray
    bit_weights: np.ndarray
    bits: LinearModel

    def identify(self, docs: DataFrame, min_score_gap: float = 0.5) -> DataFrame:
        """Add the predicted language ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

        A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Existing columns with
        these names are overwritten and all others are preserved. Predictions depend only on the full text, so ids and
        duplicate rows have no effect. Ties are broken alphabetically. Texts that are null or contain no letters get
        ``und`` with score 0, as do all texts if the model has no languages. Empty input returns an empty result.
        """
        prediction = map_texts(
            lambda texts: self._judge(texts, min_score_gap),
            text_or_empty(),
            PREDICTION_SCHEMA,
        )
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert classifier margins to a confidence score per text and language. Each row sums to 1."""
        losses = sum(
            np.einsum(
                "nb,lb->nl",
                np.logaddexp(0, -bit * margins),
                self.bit_weights * (self.codewords == bit),
            )
            for bit in (1, -1)
        )
        # Two codewords differ in about half their bits, so twice the gap in mean loss is the margin per differing bit.
        scores = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return scores / scores.sum(axis=1, keepdims=True)

    def _judge(self, texts: pa.Array, min_score_gap: float) -> list[pa.Array]:
        is_scorable = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        # Column 0 represents UNDETERMINED. It also provides the second-best score for a single-language model.
        confidence = np.zeros((len(texts), 1 + max(len(self.languages), 1)))
        if is_scorable.any():
            features = ngram_features(
                as_bytes(pc.utf8_lower(texts.filter(is_scorable)))
            )
            confidence[is_scorable, 1:] = self.decode(self.bits.margins(features))
        second_best, best = np.sort(confidence)[:, -2:].T
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            confidence.argmax(axis=1)
        )
        return [labels, pa.array(best), pa.array(best - second_best < min_score_gap)]


def train_language_model(
    docs: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows where either is null or the text contains no letters.

    The classifiers are fitted on at most ``max_training_rows`` examples, balanced across languages. Each sampled
    text yields two examples, the full text and a short excerpt, so that the model also handles short texts.
    """
    labeled = docs.select("text", "lang").where(
        isnotnull("lang") & col("text").rlike(LETTER_PATTERN)
    )
    counts = dict(
        sorted(
            collect_bounded(labeled.groupBy("lang").count(), "languages", MAX_LANGUAGES)
        )
    )
    languages = list(counts)

    def extract_examples(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        texts = as_bytes(pc.utf8_lower(batch["text"]))
        label_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        return ngram_features([*texts, *map(_excerpt, texts)]), np.tile(label_ids, 2)

    fractions = lit(
        [max_training_rows / (2 * len(counts) * n) for n in counts.values()]
    ).cast("array<double>")
    fraction = try_element_at(
        map_from_arrays(lit(languages).cast("array<string>"), fractions), "lang"
    )
    features, label_ids = sample_examples(
        labeled, fraction, max_training_rows, extract_examples
    )
    codewords, label_ids = make_codewords(len(languages)), label_ids.astype(int)
    bit_classifiers = fit_logistic(features, codewords[label_ids] > 0)

    n_correct = np.ones(codewords.shape)
    np.add.at(
        n_correct,
        label_ids,
        bit_classifiers.margins(features) * codewords[label_ids] > 0,
    )
    return LanguageModel(
        languages,
        codewords,
        n_correct / n_correct.sum(axis=1, keepdims=True),
        bit_classifiers,
    )


def make_codewords(n_languages: int) -> np.ndarray:
    """Build a code matrix of 1 and -1, with one row per language and one column per binary split of the languages.

    If there are more than ``MAX_BITS`` splits, sample candidate matrices of ``MAX_BITS`` balanced splits and return
    the one with the largest minimum Hamming distance between codewords.
    """
    n_splits = 2 ** max(n_languages - 1, 1) - 1
    if n_splits <= MAX_BITS:
        return (
            np.arange(1, n_splits + 1) >> np.arange(n_languages)[:, np.newaxis] & 1
        ) * 2 - 1
    candidates = (
        np.random.default_rng(0)
        .random((N_CODE_DRAWS, n_languages, MAX_BITS))
        .argsort(axis=1)
        % 2
        * 2
        - 1
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def ngram_features(texts: Iterable[bytes]) -> np.ndarray:
    """Return hashed byte n-gram features (n = 2, 3, 4) for each text."""
    return sqrt_frequencies(np.array([_count_ngrams(text) for text in texts]))


def _count_ngrams(text: bytes) -> np.ndarray:
    byte_values = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
    ngrams = [byte_values]
    for offset in range(1, 4):
        ngrams.append(ngrams[-1][:-1] << 8 | byte_values[offset:])
    hashes = np.concatenate(ngrams[1:]) * np.uint32(0x9E3779B1)
    return np.bincount(hashes // np.uint32(2**32 // N_FEATURES), minlength=N_FEATURES)


def _excerpt(text: bytes) -> bytes:
    words = text.split()
    return b" ".join(words[len(words) // 2 :][: 1 + len(words) % EXCERPT_WORDS])
