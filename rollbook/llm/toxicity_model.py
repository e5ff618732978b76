"""A support vector machine (SVM) that scores sentences for toxicity, trained on a bounded sample.

The kernel between two sentences is the sum of the subsequence kernel over all their word pairs. Landmarks are single
words, so a sentence's margin is a sum over its words and each distinct word only needs to be scored once.

Labels are per text. Every sentence in a clean text is clean. A sentence in a toxic text is toxic if it contains a
**cue** (a word indicative of toxic texts) or is the only sentence, so sentence-level labels can be used directly.
"""

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa

from rollbook.llm import arrays
from rollbook.llm.sentences import Sentences, split_sentences
from rollbook.llm.string_kernel import LandmarkKernel
from rollbook.llm.words import Words

_COST = 50.0
# Margins are clipped to this value so that a misspelt insult counts almost as much as a correctly spelt one.
_CONFIDENT_MARGIN = 1.5
_CUE_RATIO = 8
_MAX_CUE_CANDIDATES = 10_000
_SIMILARITY_THRESHOLD = 0.08
_SENTENCES_PER_ROUND = 4000
_MISSPELLINGS_PER_CUE = 16
_WORD_CACHE_SIZE = 400_000


@dataclass
class ToxicityModel:
    """An SVM's landmark ``weights`` and ``bias``, with logistic ``calibration`` weights for text-level features."""

    kernel: LandmarkKernel
    weights: np.ndarray
    bias: float
    calibration: np.ndarray = field(
        default_factory=lambda: np.array([2.0, 0.0, 0.0, 0.0])
    )
    _word_margins: dict[str, float] = field(default_factory=dict, repr=False)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, or 0 for a text with no letters."""
        features, text_ids = self.evidence(split_sentences(texts))
        scores = np.zeros(len(texts))
        scores[text_ids] = _logistic(features @ self.calibration)
        return pa.array(scores)

    def margins(self, sentences: Words) -> np.ndarray:
        """Return the SVM decision value for each sentence."""
        if len(self._word_margins) > _WORD_CACHE_SIZE:
            self._word_margins.clear()
        cache = self._word_margins
        vocabulary = sentences.vocabulary.to_pylist()
        misses = [word for word in vocabulary if word not in cache]
        cache.update(
            zip(
                misses,
                self.kernel.weighted_sums(
                    pa.array(misses, pa.large_string()), self.weights
                ).tolist(),
            )
        )
        word_margins = np.array([cache[word] for word in vocabulary])
        return self.bias + np.bincount(
            sentences.owners, word_margins[sentences.ids], len(sentences.sizes)
        )

    def evidence(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the calibration features and indices of texts with at least one sentence.

        The features are the maximum margin, log1p of the summed positive margins, log sentence count and an intercept.
        """
        margins = np.minimum(self.margins(sentences.words), _CONFIDENT_MARGIN)
        starts = np.flatnonzero(arrays.run_start_mask(sentences.text))
        max_margin = np.maximum.reduceat(margins, starts)
        positive_sum = np.add.reduceat(np.maximum(margins, 0), starts)
        counts = np.diff(starts, append=len(margins))
        return (
            np.column_stack(
                (
                    max_margin,
                    np.log1p(positive_sum),
                    np.log(counts),
                    np.ones(len(starts)),
                )
            ),
            sentences.text[starts],
        )


def train(
    texts: pa.Array, is_toxic: np.ndarray, num_landmarks: int, seed: int
) -> ToxicityModel:
    """Fit the SVM with two rounds of hard negative mining, then calibrate it on the text labels."""
    sentences = split_sentences(texts)
    rng = np.random.default_rng(seed)
    words = sentences.words
    in_toxic_text = is_toxic[sentences.text]
    cues = _select_cue_words(sentences, is_toxic, num_landmarks // 2)
    has_cue = np.bincount(words.owners, np.isin(words.ids, cues), len(words.sizes)) > 0
    is_only_sentence = np.bincount(sentences.text)[sentences.text] == 1
    toxic = rng.permutation(
        np.flatnonzero(in_toxic_text & (has_cue | is_only_sentence))
    )[:_SENTENCES_PER_ROUND]
    clean = np.flatnonzero(~in_toxic_text)

    # Use the clean words most similar to the cues as the remaining landmarks, so the SVM can tell them apart.
    similarity = LandmarkKernel(words.vocabulary.take(cues)).weighted_sums(
        words.vocabulary, np.ones(len(cues))
    )
    clean_words = np.setdiff1d(words.ids[~in_toxic_text[words.owners]], cues)
    similar_words = clean_words[
        _top_k_indices(similarity[clean_words], num_landmarks - len(cues))
    ]
    kernel = LandmarkKernel(
        words.vocabulary.take(np.concatenate((cues, similar_words)))
    )

    # Augment the toxic class by adding misspelt cues to clean sentences. On their own, the cues would teach the
    # model that short sentences are toxic.
    negatives = rng.permutation(clean)[:_SENTENCES_PER_ROUND]
    augmented_rows = kernel.rows(
        _generate_misspellings(words.vocabulary.take(cues), rng)
    )
    if len(negatives):
        augmented_rows += _compute_kernel_rows(
            kernel, words, rng.choice(negatives, len(augmented_rows))
        )
    toxic_rows = np.vstack((_compute_kernel_rows(kernel, words, toxic), augmented_rows))

    margins = np.bincount(words.owners, similarity[words.ids], len(words.sizes))
    for _ in range(2):
        negatives = np.union1d(
            negatives, clean[_top_k_indices(margins[clean], _SENTENCES_PER_ROUND)]
        )
        rows = np.vstack((toxic_rows, _compute_kernel_rows(kernel, words, negatives)))
        model = ToxicityModel(
            kernel, *kernel.fit_svm(rows, np.arange(len(rows)) < len(toxic_rows), _COST)
        )
        margins = model.margins(words)

    features, text_ids = model.evidence(sentences)
    return ToxicityModel(
        kernel,
        model.weights,
        model.bias,
        _calibrate(features, is_toxic[text_ids], model.calibration),
    )


def _select_cue_words(
    sentences: Sentences, is_toxic: np.ndarray, max_cues: int
) -> np.ndarray:
    """Return the IDs of words indicative of toxic texts, strongest first.

    Few words resemble a high-confidence cue, so those that do are accepted at a lower threshold.

    Duplicates are down-weighted to count once in total; otherwise every rare word in a heavily duplicated toxic passage
    would qualify. If that leaves most toxic texts without a cue, the sample is tiny or its insults are all worded
    alike, so fall back to unweighted counts.
    """
    vocabulary = sentences.words.vocabulary
    words = sentences.words.ids
    texts = sentences.text[sentences.words.owners]
    first_idx = np.unique(words << 32 | texts, return_index=True)[1]
    words = words[first_idx]
    texts = texts[first_idx]
    weights = 1 / _count_duplicates(sentences)[sentences.words.owners[first_idx]]

    def select_cues(scores: np.ndarray, threshold: float) -> np.ndarray:
        candidates = _top_k_indices(
            scores, min(np.count_nonzero(scores > 0.4 * threshold), _MAX_CUE_CANDIDATES)
        )
        kernel = LandmarkKernel(
            vocabulary.take(candidates[scores[candidates] > threshold][:max_cues])
        )
        return candidates[
            kernel.rows(vocabulary.take(candidates)).max(axis=1, initial=0)
            > _SIMILARITY_THRESHOLD
        ][:max_cues]

    # Among n words, chance alone gives a log-likelihood ratio of about log n.
    chance_threshold = np.log(2 + np.count_nonzero(np.bincount(words) > 1))
    cues = select_cues(
        _log_likelihood_ratios(words, weights, is_toxic[texts], is_toxic),
        chance_threshold,
    )
    if 2 * is_toxic[np.unique(texts[np.isin(words, cues)])].sum() >= is_toxic.sum():
        return cues
    unweighted_scores = _log_likelihood_ratios(
        words, np.ones(len(words)), is_toxic[texts], is_toxic
    )
    return select_cues(
        unweighted_scores, min(chance_threshold, 0.6 * unweighted_scores.max(initial=0))
    )


def _count_duplicates(sentences: Sentences) -> np.ndarray:
    """Return each sentence's occurrence count in the sample, or the median count for its text if that is higher."""
    hashes = np.add.reduceat(
        pd.util.hash_array(sentences.words.ids + 1), sentences.words.offsets[:-1]
    )
    codes = pd.factorize(hashes)[0]
    counts = pd.Series(np.bincount(codes)[codes])
    return np.maximum(
        counts, counts.groupby(sentences.text).transform("median")
    ).to_numpy()


def _log_likelihood_ratios(
    words: np.ndarray,
    weights: np.ndarray,
    in_toxic_text: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return each word's log-likelihood ratio against label independence, or 0 unless it skews strongly toxic."""
    toxic_rate = (labels.sum() + 1) / (len(labels) + 2)
    toxic = np.bincount(words, weights * in_toxic_text)
    clean = np.bincount(words, weights * ~in_toxic_text)
    candidates = np.flatnonzero(
        toxic / toxic_rate > _CUE_RATIO * clean / (1 - toxic_rate)
    )
    ratios = np.zeros(len(toxic))
    total = (toxic + clean)[candidates]
    for observed, expected in (
        (toxic[candidates], total * toxic_rate),
        (clean[candidates], total * (1 - toxic_rate)),
    ):
        ratios[candidates] += observed * np.log(
            np.where(observed > 0, observed / expected, 1)
        )
    return ratios


def _generate_misspellings(cues: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Generate variants of every cue, each with one random letter inserted at a different position."""
    letters = sorted(set("".join(cues.to_pylist())))
    variants = []
    for cue in cues.to_pylist():
        for position in rng.permutation(np.arange(1, len(cue)))[:_MISSPELLINGS_PER_CUE]:
            variants.append(cue[:position] + rng.choice(letters) + cue[position:])
    return pa.array(variants, cues.type)


def _compute_kernel_rows(
    kernel: LandmarkKernel, sentences: Words, indices: np.ndarray
) -> np.ndarray:
    sizes = sentences.sizes[indices]
    rows = np.zeros((len(indices), len(kernel.landmarks)), np.float32)
    for chunk in arrays.bounded_slices(arrays.sizes_to_offsets(sizes), 4096):
        words = sentences.vocabulary.take(
            sentences.ids[
                arrays.concat_ranges(sentences.offsets[indices[chunk]], sizes[chunk])
            ]
        )
        rows[chunk] = np.add.reduceat(
            kernel.rows(words), arrays.sizes_to_offsets(sizes[chunk])[:-1]
        )
    return rows


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with L2 regularisation towards ``prior``."""
    # The logistic loss has curvature at most 1/4, so a step of this size is guaranteed to improve the fit.
    step = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior)))
    weights = prior
    for _ in range(2000):
        weights = weights + step @ (
            features.T @ (is_toxic - _logistic(features @ weights)) - (weights - prior)
        )
    return weights


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(-values, kind="stable")[:k]
