"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017), and is
trained by stochastic gradient descent. A fifth of the sample is held out for calibration. A text
is rejected if its prediction is more likely wrong than right, or if an unusually small fraction
of its subwords was seen in training, as with a script that the model has never seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fundlake.llm.arrays import RaggedArray, sizes_to_offsets, to_struct_array
from fundlake.llm.batches import temp_column_name, make_text_udf, with_struct_fields
from fundlake.llm.fitting import fit_inverse_temperature, softmax
from fundlake.llm.sampling import sample_texts
from fundlake.llm.words import extract_words, hash_subwords

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.5

_SUBWORD_LENGTHS = (2, 3, 4)
_EXCERPT_WORDS = (2, 120)
_HOLDOUT_EVERY = 5

# The embedding gradient is split across hundreds of subwords, so it needs a far higher learning rate.
_EMBEDDING_RATE, _SOFTMAX_RATE = 10.0, 0.01


@dataclass(frozen=True)
class LanguageModel:
    """``embeddings`` has a column for each hashed subword, and ``output`` one per language."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    min_familiarity: float = 0.0

    def logits(
        self, word_ids: RaggedArray, subwords: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits and coverage, the fraction of its subwords seen in training."""
        counts = np.maximum(word_ids.lookup(subwords.sizes).reduce(), 1)

        def mean_pool(table: np.ndarray) -> np.ndarray:
            return (
                word_ids.lookup(
                    subwords.lookup(table).reduce().astype(np.float64)
                ).reduce()
                / counts
            )

        logits = sum(map(np.outer, map(mean_pool, self.embeddings), self.output))
        return logits, mean_pool((self.embeddings[0] != 0).astype(np.float32))

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language, with its probability and an out-of-distribution flag."""
        words = extract_words(texts, digits=False)
        bits = self.embeddings.shape[1].bit_length() - 1
        logits, coverage = self.logits(
            words.codes, hash_subwords(words.vocabulary, _SUBWORD_LENGTHS, bits)
        )
        probs = softmax(logits)
        is_classifiable = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        is_classifiable = is_classifiable.to_numpy(zero_copy_only=False) & bool(
            self.languages
        )
        names = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            language=names.take(
                np.where(is_classifiable, probs.argmax(axis=1), len(self.languages))
            ),
            confidence=np.where(is_classifiable, probs.max(axis=1), 0.0),
            unfamiliar=~is_classifiable | (coverage < self.min_familiarity),
        )


def _sample_excerpts(
    word_ids: RaggedArray, texts: np.ndarray, count: int, rng: np.random.Generator
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield random word spans from the given texts, with log-uniformly distributed lengths."""
    lengths = np.exp(rng.uniform(*np.log(_EXCERPT_WORDS), count)).astype(int)
    for text_idx, length, relative_start in zip(
        rng.choice(texts, count), lengths, rng.random(count)
    ):
        words = word_ids[text_idx]
        start = int(relative_start * max(len(words) - length + 1, 1))
        yield text_idx, words[start : start + length]


def fit_language_model(
    texts: pa.Array,
    labels: pa.Array,
    *,
    bits: int = 19,
    embedding_dim: int = 16,
    steps: int = 15_000,
) -> LanguageModel:
    """Fit ``2 ** bits`` embeddings of size ``embedding_dim``, using one excerpt per step.

    If no labelled text contains a letter, return a model with no languages.
    """
    has_letters = pc.match_substring_regex(texts, r"\pL")
    texts = texts.filter(has_letters)
    labels = labels.filter(has_letters)
    if not len(texts):
        return LanguageModel((), np.zeros((1, 2), np.float32), np.zeros((1, 1)))
    languages, label_ids = np.unique(
        labels.to_numpy(zero_copy_only=False), return_inverse=True
    )
    words = extract_words(texts, digits=False)
    subwords = hash_subwords(words.vocabulary, _SUBWORD_LENGTHS, bits)
    is_holdout = np.zeros(len(texts), bool)
    for language in range(len(languages)):
        language_rows = np.flatnonzero(label_ids == language)
        is_holdout[language_rows[_HOLDOUT_EVERY - 1 :: _HOLDOUT_EVERY]] = True

    rng = np.random.default_rng(0)
    train_rows = np.flatnonzero(~is_holdout)
    # Subwords unseen in training stay at exactly zero, so they do not favour any language.
    seen_subwords = np.unique(
        subwords.take(np.unique(words.codes.take(train_rows).values)).values
    )
    embeddings = np.zeros((1 << bits, embedding_dim), np.float32)
    embeddings[seen_subwords] = rng.normal(0, 1e-3, (len(seen_subwords), embedding_dim))
    output = rng.normal(0, embedding_dim**-0.5, (embedding_dim, len(languages)))
    for step, (text_idx, excerpt) in enumerate(
        _sample_excerpts(words.codes, train_rows, steps, rng)
    ):
        rows, counts = np.unique(subwords.take(excerpt).values, return_counts=True)
        frequencies = counts / counts.sum()
        hidden = frequencies @ embeddings[rows]
        error = softmax(hidden @ output)
        error[label_ids[text_idx]] -= 1
        error *= 1 - step / steps
        embeddings[rows] -= np.outer(_EMBEDDING_RATE * frequencies, output @ error)
        output -= np.outer(_SOFTMAX_RATE * hidden, error)

    # Project out the directions that the softmax ignores, so inference need not average them.
    basis, output = np.linalg.qr(output)
    model = LanguageModel(
        tuple(languages), basis.T.astype(np.float32) @ embeddings.T, output
    )
    calibration_rows = np.flatnonzero(is_holdout) if is_holdout.any() else train_rows
    return _calibrate_model(
        model,
        words.codes.take(calibration_rows),
        subwords,
        label_ids[calibration_rows],
        rng,
    )


def _calibrate_model(
    model: LanguageModel,
    word_ids: RaggedArray,
    subwords: RaggedArray,
    label_ids: np.ndarray,
    rng: np.random.Generator,
) -> LanguageModel:
    """Fit the temperature and minimum subword coverage on held-out texts and their excerpts."""
    source_rows, spans = zip(
        *_sample_excerpts(word_ids, np.arange(len(word_ids)), 4 * len(word_ids), rng)
    )
    excerpts = RaggedArray(
        np.concatenate(spans), sizes_to_offsets([len(span) for span in spans])
    )
    logits, coverage = model.logits(RaggedArray.stacked([word_ids, excerpts]), subwords)
    inv_temperature = fit_inverse_temperature(
        logits, np.concatenate([label_ids, label_ids[list(source_rows)]])
    )
    coverage_p5 = float(np.quantile(coverage, 0.05))
    return replace(
        model, output=model.output * inv_temperature, min_familiarity=coverage_p5 / 2
    )


def train_language_model(
    documents: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    sample_bytes: int = 4 << 20,
    **fit_kwargs,
) -> LanguageModel:
    """Train on at most ``sample_bytes`` of labelled texts, split equally among languages.

    Rows with a null text or label are ignored, and duplicates count once. ``fit_kwargs`` are passed
    to :func:`fit_language_model`; for dozens of languages, increase ``steps`` with the sample size.
    """
    sample = sample_texts(documents, col(text_column), col(label_column), sample_bytes)
    return fit_language_model(sample["text"], sample["label"], **fit_kwargs)


def _predict_language(
    documents: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    schema = "language string, confidence double, unfamiliar boolean"
    return make_text_udf(documents.sparkSession, model.identify, schema)(text_column)


def _is_rejected(predictions: Column | DataFrame, min_confidence: float) -> Column:
    return predictions["unfamiliar"] | (predictions["confidence"] < min_confidence)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add ``language``, its calibrated ``confidence``, ``unfamiliar`` and ``rejected``.

    Texts are never truncated, and ties are broken by language name. Null texts and texts without
    letters are labelled ``und`` with confidence 0 and rejected, as is every text if the model has
    no languages. Other rejected texts keep their most likely language.
    """
    predictions = with_struct_fields(
        documents, _predict_language(documents, model, text_column)
    )
    return predictions.withColumn("rejected", _is_rejected(predictions, min_confidence))


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Drop rows whose language prediction is rejected, leaving the columns unchanged."""
    prediction_column = temp_column_name()
    predictions = documents.withColumn(
        prediction_column, _predict_language(documents, model, text_column)
    )
    return predictions.where(
        ~_is_rejected(col(prediction_column), min_confidence)
    ).drop(prediction_column)
