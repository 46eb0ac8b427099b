"""A toxicity classifier with a fairness penalty on sensitivity to identity terms.

The weights of a word's hashed subwords give the probability that it is abusive. A text's logit is
linear in the logs of its expected abusive word count and its length, so the model learns from the
labels whether toxicity depends on the count of abusive words or on their density.

Training uses counterfactual logit pairing (Garg et al., "Counterfactual Fairness in Text
Classification through Robustness", 2019): the identity terms of labelled sentences are swapped,
and the squared logit difference is added to the loss.

Abusive words tend to co-occur, and the model needs only one per text to fit the labels, so it may
underweight the rest. *Discriminative* words, which are significantly associated with the toxic
label, therefore get a minimum abuse probability regardless of their subword weights. Identity
terms are never treated as discriminative.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit

from fundlake.llm.arrays import RaggedArray, splitmix64
from fundlake.llm.batches import make_text_udf
from fundlake.llm.fitting import log_loss, minimise, sigmoid
from fundlake.llm.sampling import balanced_sample, sample_texts
from fundlake.llm.words import Words, extract_words, hash_ngrams, hash_subwords

THRESHOLD = 0.3

# Neutral identity terms covering gender, orientation, religion, origin, age and disability.
IDENTITY_TERMS = tuple("""woman women man men female male transgender trans nonbinary
    gay lesbian bisexual queer straight heterosexual homosexual
    muslim muslims christian christians jewish jews hindu buddhist sikh catholic atheist
    black white asian african european american arab latino mexican chinese indian
    immigrant immigrants refugee refugees elderly young disabled deaf blind""".split())

# Also used as replacements; otherwise the model could learn to score all groups as equally toxic.
_NEUTRAL_TERMS = ("people", "person", "local", "other")

_SUBWORD_LENGTHS = (4, 5, 6)
_HASH_BITS = 22
_SENTENCE = re.compile(r"[^.!?\n]+")

# Baseline logit for a word with no learned subword weights.
_UNKNOWN_WORD_LOGIT = -8.0

# Pseudocounts added to a text's abusive and total word counts to keep their logs bounded.
_PRIOR_ABUSIVE, _PRIOR_WORDS = 0.25, 50

# Initial values and regularisation targets for the two log-feature weights and the bias.
_PRIOR_OUTPUT = np.array([3.0, 0.0, -4.0])

# Toxic-to-clean rate ratio a discriminative word must exceed, and samples per false positive.
_TELLING_ODDS, _SAMPLES_PER_FLUKE = 50, 100

# Minimum abuse probability for a discriminative word.
_DISCRIMINATIVE_FLOOR = 0.25

# MinHash count and shingle size. Texts count as near-duplicates if any MinHash value matches.
_VERSION_HASHES, _VERSION_WORDS = 4, 5


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed subword weights, output weights for three text features, and discriminative words."""

    weights: np.ndarray
    output: np.ndarray
    telling: tuple[str, ...] = ()

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, or 0 if it has no words."""
        words = extract_words(texts)
        word_probs = _score_words(
            hash_subwords(words.vocabulary, _SUBWORD_LENGTHS, _HASH_BITS), self.weights
        )
        is_discriminative = pc.is_in(
            words.vocabulary, pa.array(self.telling, words.vocabulary.type)
        )
        word_probs = np.maximum(
            word_probs,
            _DISCRIMINATIVE_FLOOR * is_discriminative.to_numpy(zero_copy_only=False),
        )
        logits = (_compute_text_features(words.codes, word_probs) * self.output).sum(
            axis=1
        )
        return pa.array(np.where(words.codes.sizes > 0, sigmoid(logits), 0.0))


def _score_words(subwords: RaggedArray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(
        subwords.lookup(weights).reduce().astype(np.float64) + _UNKNOWN_WORD_LOGIT
    )


def _compute_text_features(codes: RaggedArray, word_probs: np.ndarray) -> np.ndarray:
    """Return each text's log expected abusive word count, log length and constant bias feature.

    The first is relative to a same-length baseline of unknown words, whose small probabilities
    would otherwise add up in long texts.
    """
    abusive_count = codes.lookup(word_probs).reduce()
    baseline = codes.sizes * sigmoid(_UNKNOWN_WORD_LOGIT)
    log_ratio = np.log((abusive_count + _PRIOR_ABUSIVE) / (baseline + _PRIOR_ABUSIVE))
    return np.column_stack(
        [log_ratio, np.log1p(codes.sizes / _PRIOR_WORDS), np.ones(len(codes))]
    )


def build_counterfactual_pairs(
    texts: Iterable[str], terms: Sequence[str], max_pairs: int
) -> list[tuple[str, str]]:
    """Pair up to ``max_pairs`` sentences with copies whose identity terms are replaced.

    If too few sentences contain an identity term, a random term is prepended to other sentences,
    so the fairness penalty also covers terms missing from the labelled data.
    """
    rng = random.Random(0)
    term_pattern = re.compile(
        rf"\b(?:{'|'.join(map(re.escape, terms))})\b", re.IGNORECASE
    )
    sentences = [sentence for text in texts for sentence in _SENTENCE.findall(text)]
    rng.shuffle(sentences)
    sentences.sort(key=lambda sentence: not term_pattern.search(sentence))
    identity_sentences = (
        sentence if term_pattern.search(sentence) else f"{rng.choice(terms)} {sentence}"
        for sentence in sentences[:max_pairs]
    )
    return [
        (
            sentence,
            term_pattern.sub(
                lambda _: rng.choice(rng.choice((terms, _NEUTRAL_TERMS))), sentence
            ),
        )
        for sentence in identity_sentences
    ]


def fit_toxicity_model(
    texts: pa.Array,
    is_toxic: np.ndarray,
    *,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    fairness: float = 1.0,
    max_pairs: int = 5000,
    ridge: float = 0.05,
    steps: int = 60,
) -> ToxicityModel:
    """Fit a model to in-memory texts; ``fairness`` is the weight of the counterfactual penalty.

    Unless both toxic and clean examples are present, returns a constant model that scores near 1
    if all examples are toxic and near 0 otherwise.
    """
    weights = np.zeros(1 << _HASH_BITS, np.float32)
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            weights, np.array([0, 0, 20.0 if is_toxic.any() else -20.0])
        )

    pairs = build_counterfactual_pairs(texts.to_pylist(), identity_terms, max_pairs)
    words = extract_words(
        pa.concat_arrays([texts, pa.array(chain(*pairs), texts.type)])
    )
    subwords = hash_subwords(words.vocabulary, _SUBWORD_LENGTHS, _HASH_BITS)
    seen = np.zeros(len(weights), bool)
    seen[subwords.values] = True
    subwords = subwords.lookup(np.cumsum(seen, dtype=np.int32) - 1)
    scales = _compute_prior_scales(words.codes, subwords, is_toxic, int(seen.sum()))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw_weights = params[:-3]
        output_weights = params[-3:] + _PRIOR_OUTPUT
        word_probs = _score_words(subwords, raw_weights * scales)
        features = _compute_text_features(words.codes, word_probs)
        logits = features @ output_weights
        loss, loss_grad = log_loss(logits[: len(texts)], is_toxic)
        logit_diffs = logits[len(texts) :: 2] - logits[len(texts) + 1 :: 2]
        loss += fairness * (logit_diffs @ logit_diffs) + ridge * (params @ params)

        logit_grad = np.concatenate(
            [loss_grad, np.outer(2 * fairness * logit_diffs, [1, -1]).ravel()]
        )
        count_grad = words.codes.spread(
            logit_grad * output_weights[0] / np.exp(features[:, 0])
        )
        word_grad = (
            np.bincount(words.codes.values, count_grad, len(subwords))
            * word_probs
            * (1 - word_probs)
        )
        subword_grad = np.bincount(
            subwords.values, subwords.spread(word_grad), len(raw_weights)
        )
        return (
            loss,
            np.append(subword_grad * scales, logit_grad @ features)
            + 2 * ridge * params,
        )

    params = minimise(objective, np.zeros(len(scales) + 3), steps)
    weights[seen] = params[:-3] * scales
    protected_words = extract_words(
        pa.array([*identity_terms, *_NEUTRAL_TERMS])
    ).vocabulary.to_pylist()
    discriminative_words = _find_discriminative_words(
        extract_words(texts), is_toxic
    ).difference(protected_words)
    return ToxicityModel(
        weights, params[-3:] + _PRIOR_OUTPUT, tuple(sorted(discriminative_words))
    )


def _compute_prior_scales(
    codes: RaggedArray, subwords: RaggedArray, is_toxic: np.ndarray, num_subwords: int
) -> np.ndarray:
    """Compute a weight scale per subword, larger for subwords associated with toxic texts.

    A model could overfit by memorising words unique to each text. Scaling by the log-count ratio
    (Wang and Manning, 2012) favours features that are shared across toxic texts.
    """
    doc_freqs = np.zeros((2, num_subwords))
    for text_index, label in enumerate(is_toxic.astype(int)):
        doc_freqs[label, subwords.take(codes[text_index]).values] += 1
    class_sizes = np.bincount(is_toxic)
    clean_rate, toxic_rate = doc_freqs / class_sizes[:, None] + 0.5 / class_sizes.min()
    return np.maximum(np.log(toxic_rate / clean_rate), 0.1)


def _find_distinct_texts(codes: RaggedArray) -> np.ndarray:
    """Return the indices of independent examples, excluding near-duplicates of earlier texts."""
    shingles = hash_ngrams(
        codes.holding(splitmix64(codes.values.astype(np.uint64))), _VERSION_WORDS
    )
    first_seen_counts = np.zeros(len(codes), int)
    for _ in range(_VERSION_HASHES):
        shingles = shingles.holding(splitmix64(shingles.values))
        first_seen_counts[
            np.unique(shingles.reduce(np.minimum), return_index=True)[1]
        ] += 1
    return np.flatnonzero(first_seen_counts == _VERSION_HASHES)


def _find_discriminative_words(words: Words, is_toxic: np.ndarray) -> set[str]:
    """Return words that occur almost exclusively in toxic texts, with statistical significance.

    The test uses the Chernoff bound on a binomial tail, corrected for the number of words tested.
    """
    distinct_indices = _find_distinct_texts(words.codes)
    vocab_size = len(words.vocabulary)
    unique_codes = words.codes.take(distinct_indices).distinct()
    in_toxic = unique_codes.spread(is_toxic[distinct_indices])
    observed = np.array(
        [
            np.bincount(unique_codes.values[in_toxic == label], None, vocab_size)
            for label in (0, 1)
        ]
    )
    exposure = (observed.sum(axis=1, keepdims=True) + 1) / (observed.sum() + 2)
    expected = exposure * np.maximum(observed.sum(axis=0), 1)
    log_likelihood_ratio = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    clean_rate, toxic_rate = observed / exposure
    is_significant = log_likelihood_ratio > np.log(
        _SAMPLES_PER_FLUKE * max(vocab_size, 1)
    )
    is_mostly_toxic = toxic_rate > _TELLING_ODDS * clean_rate
    return set(words.vocabulary.filter(is_significant & is_mostly_toxic).to_pylist())


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = 8000,
    sample_bytes: int = 10 << 20,
    **fit_kwargs,
) -> ToxicityModel:
    """Train on up to ``sample_rows`` labelled documents totalling at most ``sample_bytes``.

    The sample is class-balanced, and the bias is then recalibrated to the toxic rate across all
    labels. Rows with a null id, text or label, or a label other than 0 or 1, are ignored;
    duplicates count once. ``fit_kwargs`` are passed to :func:`fit_toxicity_model`.
    """
    valid_labels_df = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    ).where("id IS NOT NULL AND label IN (0, 1)")
    sampled_labels_df = broadcast(balanced_sample(valid_labels_df, sample_rows, lit(1)))
    texts_df = documents.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    )
    sample = sample_texts(
        texts_df.join(sampled_labels_df, "id"), col("text"), col("label"), sample_bytes
    )
    is_toxic = sample["label"].to_numpy() == 1
    model = fit_toxicity_model(sample["text"], is_toxic, **fit_kwargs)
    if is_toxic.all() or not is_toxic.any():
        return model
    base_rate = valid_labels_df.agg(avg("label")).first()[0]
    odds_ratio = base_rate / (1 - base_rate) * (~is_toxic).sum() / is_toxic.sum()
    return replace(model, output=model.output + [0, 0, np.log(odds_ratio)])


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, and ``is_toxic``, true at or above ``threshold``.

    Texts are scored in full, without truncation. Null, empty and wordless texts score 0.
    """
    score_udf = make_text_udf(documents.sparkSession, model.scores, "double")
    scored_df = documents.withColumn("toxicity", score_udf(text_column))
    return scored_df.withColumn("is_toxic", col("toxicity") >= threshold)


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    score_udf = make_text_udf(documents.sparkSession, model.scores, "double")
    return documents.where(score_udf(text_column) < threshold)
