"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. For each bit, a binary classifier over hashed
character n-grams separates the languages with a 1 from those with a 0. Codewords
differ in about half their bits, so decoding tolerates a few classifier errors.

Decoding is loss-weighted: a codeword's distance is the loss of each classifier's
margin against its bit, weighted by that classifier's accuracy on that
language. See Escalera, Pujol and Radeva, "On the Decoding Process in Ternary
Error-Correcting Output Codes" (2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.arrays import RaggedArray, gather_spans
from weirhouse.llm.letters import hash_ngrams, extract_letters
from weirhouse.llm.rows import in_portions, map_texts
from weirhouse.llm.sampling import SampleLimits, draw_sample, text_metadata_columns

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_MAX_EXHAUSTIVE_CODE_CLASSES = 6
# Maximum training passage length in letters. Short texts are the hardest to classify.
_PASSAGE_LETTERS = 64
_PASSAGES_PER_STEP = 256
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    ``codewords`` (-1 or 1) and ``trust`` (normalized classifier accuracy) have one row per
    language. ``weights`` has one row per n-gram bucket. All three have one column per bit.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's language probabilities: a softmax over negated codeword distances."""
        distances = sum(
            np.logaddexp(0, -bit * margins) @ (self.trust * (self.codewords == bit)).T
            for bit in (-1, 1)
        )
        # Codewords differ in half their bits, so double the distance to match the margin scale.
        odds = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return odds / odds.sum(axis=1, keepdims=True)


def codewords(num_languages: int) -> np.ndarray:
    """Build a -1/1 code matrix in which any two rows differ in at least half of the columns.

    Uses an exhaustive code for a small number of languages and a Hadamard code otherwise.
    """
    rows = np.arange(num_languages)[:, None]
    if num_languages <= _MAX_EXHAUSTIVE_CODE_CLASSES:
        bits = np.arange(1, 2 ** (num_languages - 1)) >> rows
    else:
        bits = np.bitwise_count(
            np.arange(1, 2 ** (num_languages - 1).bit_length()) & rows
        )
    return np.where(bits % 2, 1, -1)


def fit_languages(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(text_bytes=8_000_000),
    text_column: str = "text",
    language_column: str = "lang",
    seed: int = 0,
) -> LanguageModel | None:
    """Fit a language classifier on whole texts sampled from ``docs``, up to ``limits``.

    Rows with a null language or no letters are ignored. Returns ``None`` if no
    usable rows remain.
    """
    label = F.col(language_column).cast("string").alias("label")
    sample = draw_sample(
        docs.select(label, *text_metadata_columns(text_column)),
        docs,
        text_column,
        limits,
    )
    has_letter = _has_letter(sample.texts)
    if not has_letter.any():
        return None
    return train(sample.texts.filter(has_letter), sample.labels[has_letter], seed)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> LanguageModel:
    """Fit one logistic regression per bit with AdaGrad, on passages sampled from ``texts``."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    letters = RaggedArray.stack(
        [extract_letters(*chunk) for chunk in in_portions(texts)]
    )
    parts = [
        letters.take(np.flatnonzero(labels == language)).values
        for language in languages
    ]
    corpus = RaggedArray.with_lengths(np.concatenate(parts), [*map(len, parts)])

    codebook = codewords(len(languages))
    weights = np.zeros((2**_BUCKET_BITS, codebook.shape[1]), np.float32)
    grad_sq_sum = np.ones_like(weights)
    for _ in range(_TRAINING_STEPS * max(len(languages) // 8, 1)):
        lang_ids = rng.integers(len(languages), size=_PASSAGES_PER_STEP)
        _adagrad_step(
            weights,
            grad_sq_sum,
            _sample_passages(corpus, lang_ids, rng),
            codebook[lang_ids],
        )

    # Estimate each classifier's per-language accuracy on newly sampled passages.
    accuracy = np.full(codebook.shape, 1e-6)
    for lang_id, codeword in enumerate(codebook):
        passages = _sample_passages(
            corpus, np.full(4 * _PASSAGES_PER_STEP, lang_id), rng
        )
        accuracy[lang_id] += (_compute_margins(weights, passages) * codeword > 0).mean(
            axis=0
        )
    return LanguageModel(
        tuple(languages), codebook, weights, accuracy / accuracy.sum(1, keepdims=True)
    )


def predict_language(
    model: LanguageModel | None, text: Column | str, least_lead: float = 0.1
) -> Column:
    """Classify a whole text, returning a struct of ``language``, ``score`` (0-1) and ``ambiguous``.

    A text is ambiguous if its top score exceeds the second best by less than
    ``least_lead``. Ties go to the first language by name. If the text is null or has
    no letters, or ``model`` is ``None``, the result is ``und``, score 0 and ambiguous.
    """
    if model is None:
        defaults = {"language": UNDETERMINED, "score": 0.0, "ambiguous": True}
        return F.struct(*(F.lit(value).alias(name) for name, value in defaults.items()))

    def predict_batch(texts: pa.Array) -> pa.Array:
        has_letter = _has_letter(texts)
        probs = (
            model.decode(_compute_margins(model.weights, extract_letters(texts)))
            * has_letter[:, None]
        )
        second_score, top_score = np.sort(np.pad(probs, [(0, 0), (1, 0)]))[:, -2:].T
        labels = pa.array([*model.languages, UNDETERMINED], pa.string())
        language = labels.take(
            np.where(has_letter, probs.argmax(axis=1), len(model.languages))
        )
        return pa.StructArray.from_arrays(
            [
                language,
                top_score,
                ~has_letter | (top_score - second_score < least_lead),
            ],
            ["language", "score", "ambiguous"],
        )

    return map_texts(
        predict_batch, "struct<language string, score double, ambiguous boolean>", text
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel | None, text_column: str = "text"
) -> DataFrame:
    """Filter out rows that :func:`predict_language` marks as ambiguous.

    Other rows are returned unchanged, including duplicates. If ``model`` is ``None``,
    all rows are kept. Columns may have any names, and empty input returns no rows.
    """
    if model is None:
        return docs
    return docs.filter(~predict_language(model, text_column)["ambiguous"])


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _compute_margins(weights: np.ndarray, letters: RaggedArray) -> np.ndarray:
    """Compute each classifier's margin for each text.

    Margins of long texts are scaled to that of an average passage, so an even mix
    of two languages is classified as ambiguous.
    """
    buckets = hash_ngrams(letters, _MAX_NGRAM_LENGTH, _BUCKET_BITS)
    sums = np.zeros((len(letters), weights.shape[1]))
    chunk_size = 2**18 // max(weights.shape[1], 1)
    for start in range(0, len(letters.values), chunk_size):
        scores = sum(
            weights.take(ngrams[start : start + chunk_size], axis=0)
            for ngrams in buckets
        )
        first_row = np.searchsorted(letters.offsets, start, "right") - 1
        stop_row = np.searchsorted(letters.offsets, start + len(scores))
        starts = np.maximum(letters.offsets[first_row:stop_row] - start, 0)
        sums[first_row:stop_row] += np.add.reduceat(scores, starts)
    return sums * np.minimum(1, _PASSAGE_LETTERS / letters.lengths)[:, None]


def _sample_passages(
    corpus: RaggedArray, lang_ids: np.ndarray, rng: np.random.Generator
) -> RaggedArray:
    """Sample one passage per entry of ``lang_ids``, biased towards short lengths."""
    corpus_sizes = corpus.lengths[lang_ids]
    target_lengths = 2 ** rng.uniform(2, np.log2(_PASSAGE_LETTERS), len(lang_ids))
    lengths = np.minimum(target_lengths.astype(np.int64), corpus_sizes)
    starts = corpus.offsets[lang_ids] + rng.integers(corpus_sizes - lengths + 1)
    return gather_spans(corpus.values, starts, lengths)


def _adagrad_step(
    weights: np.ndarray,
    grad_sq_sum: np.ndarray,
    passages: RaggedArray,
    targets: np.ndarray,
) -> None:
    """Apply one in-place AdaGrad update on the log loss of all classifiers."""
    errors = -targets * np.exp(
        -np.logaddexp(0, targets * _compute_margins(weights, passages))
    )
    buckets = np.concatenate(hash_ngrams(passages, _MAX_NGRAM_LENGTH, _BUCKET_BITS))
    active_buckets, inverse_idx = np.unique(buckets, return_inverse=True)
    passage_idx = np.tile(passages.owners, _MAX_NGRAM_LENGTH)
    gradient = np.zeros((len(active_buckets), targets.shape[1]), np.float32)
    for bit, error in enumerate(errors.T):
        gradient[:, bit] = np.bincount(inverse_idx, error[passage_idx])
    grad_sq_sum[active_buckets] += gradient**2
    weights[active_buckets] -= (
        _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[active_buckets])
    )
