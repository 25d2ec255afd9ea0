"""Language identification with a linear softmax classifier over averaged hashed subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016. It is
trained by stochastic gradient descent on a bounded sample. Held-out passages are then used to
calibrate its probabilities and set the confidence threshold. The model's size is fixed by its
hyperparameters, so it is broadcast, and labelling a corpus takes a single scan with no shuffle.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import cycle, product

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, pmod, when

from tourledger.llm.corpus import (
    checkpoint,
    code_points,
    rowwise_arrow_udf,
    limit_by_hash,
    deterministic_uniform,
    sanitize_text,
)
from tourledger.operators.lookups import lookup_join

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_BOUNDARY = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SUBWORD_BATCH_SIZE = 1 << 12
# Training passages cycle through these lengths, since short texts are the hardest to classify.
_PASSAGE_CHARACTERS = (320, 20, 160, 40, 640, 80)
_EPOCHS = 4
_LEARNING_RATE = 0.3
# One in this many documents is held out from training for calibration.
_CALIBRATION_FOLDS = 8
_MIN_CALIBRATION_EXAMPLES = 50

# A text's features (subword hash buckets) and label (language index).
Example = tuple[np.ndarray, int]


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with length-dependent calibration.

    Logits are scaled by ``sharpness * num_subwords ** growth``, as longer texts give more evidence.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    threshold: float = 0.0

    def logits(self, buckets: np.ndarray) -> np.ndarray:
        """Compute uncalibrated logits from the mean embedding of a text's subwords."""
        embedding_sum = np.zeros(self.embeddings.shape[1])
        for start in range(0, len(buckets), _SUBWORD_BATCH_SIZE):
            vectors = self.embeddings.take(
                buckets[start : start + _SUBWORD_BATCH_SIZE], axis=0
            )
            embedding_sum += np.ones(len(vectors), np.float32) @ vectors
        return embedding_sum / len(buckets) @ self.output

    def calibrated(
        self, logits: np.ndarray, num_subwords: np.ndarray | int
    ) -> np.ndarray:
        """Return calibrated language probabilities for one text, or a batch with a row per text."""
        capped_length = np.minimum(
            num_subwords, _MAX_SUBWORD_LENGTH * max(_PASSAGE_CHARACTERS)
        )
        return _softmax(logits * self.sharpness * capped_length**self.growth)

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language of a text and its probability."""
        buckets = subword_buckets(text, len(self.embeddings))
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0
        probabilities = self.calibrated(self.logits(buckets), len(buckets))
        return self.languages[probabilities.argmax()], float(probabilities.max())


def subword_buckets(text: str, buckets: int) -> np.ndarray:
    """Hash each word's character n-grams (n = 1 to 4, including word boundaries) into buckets."""
    codes = code_points(f" {text.lower()} ")
    counts = np.bincount(codes)
    categories = {
        code: unicodedata.category(chr(code))[0]
        for code in counts.nonzero()[0].tolist()
    }
    if "L" not in categories.values():
        return np.empty(0, np.uint32)
    word_codes = [code for code, category in categories.items() if category in "LM"]
    translation_table = np.full(len(counts), _BOUNDARY, np.uint32)
    translation_table[word_codes] = word_codes
    codes = translation_table.take(codes)
    is_word_char = codes != _BOUNDARY

    hashes = codes * _HASH_MULTIPLIER
    ngram_hashes = [hashes[is_word_char]]
    for size in range(2, _MAX_SUBWORD_LENGTH + 1):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + codes[size - 1 :]
        ) * _HASH_MULTIPLIER
        if size == 2:
            valid = is_word_char[:-1] | is_word_char[1:]
        else:
            valid = valid[:-1] & is_word_char[size - 2 : -1]
        ngram_hashes.append(hashes[valid])
    return (np.concatenate(ngram_hashes) >> 8) % np.uint32(buckets)


def fit_language_model(
    docs_df: DataFrame,
    max_passages: int = 24_000,
    buckets: int = 1 << 17,
    embedding_dim: int = 16,
    target_precision: float = 0.99,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Uses at most ``max_passages`` passages of up to 640 characters, drawn from throughout a document
    sample that is roughly balanced by language. The rejection threshold is the lowest at which the
    accepted calibration passages reach ``target_precision``; with too few calibration passages,
    nothing is rejected. Rows with a null language or no letters are ignored, and a model trained on
    no languages labels every text as undetermined.
    """
    sample = _sample_training_passages(docs_df, max_passages).collect()
    featurized = [
        (row, features)
        for row in sample
        if len(features := subword_buckets(row.passage, buckets))
    ]
    languages = tuple(sorted({row.lang for row, _ in featurized}))
    training_languages = {row.lang for row, _ in featurized if not row.kept_back}
    training, calibration = [], []
    for row, features in featurized:
        split = (
            calibration
            if row.kept_back and row.lang in training_languages
            else training
        )
        split.append((features, languages.index(row.lang)))
    if len(calibration) < _MIN_CALIBRATION_EXAMPLES:
        return _train_sgd(training + calibration, languages, buckets, embedding_dim)
    return _calibrate(
        _train_sgd(training, languages, buckets, embedding_dim),
        calibration,
        target_precision,
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every row, including duplicates, with the language of its full text.

    ``lang_pred`` is the most likely language (ties are broken alphabetically) and ``score`` is its
    probability. Rows below the model's threshold are flagged as ``rejected`` and their ``language``
    is ``und``; otherwise it equals ``lang_pred``. Null texts and texts without letters are rejected
    with ``und`` and a score of 0.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(vars(model))
    predict_udf = rowwise_arrow_udf(
        partial(_predict, broadcast_model), "struct<lang: string, score: double>"
    )
    prediction = col("language")
    is_rejected = (prediction["score"] < model.threshold) | (
        prediction["lang"] == UNDETERMINED
    )
    return docs_df.withColumn("language", predict_udf(sanitize_text())).withColumns(
        {
            "lang_pred": prediction["lang"],
            "score": prediction["score"],
            "rejected": is_rejected,
            "language": when(is_rejected, UNDETERMINED).otherwise(prediction["lang"]),
        }
    )


def _predict(model: Broadcast, text: str) -> tuple[str, float]:
    return LanguageModel(**model.value).predict(text)


def _split_passages(text: str) -> list[str]:
    passages, start = [], 0
    for size in cycle(_PASSAGE_CHARACTERS):
        if start >= len(text):
            break
        passages.append(text[start : start + size])
        start += size
    return passages


def _sample_training_passages(docs_df: DataFrame, max_passages: int) -> DataFrame:
    labelled_df = docs_df.filter(col("lang") != UNDETERMINED).select(
        "lang", sanitize_text().alias("text")
    )
    lang_counts_df = checkpoint(
        labelled_df.groupBy("lang").agg(count("*").alias("documents"))
    )
    docs_per_lang = max_passages / max(lang_counts_df.count(), 1)
    sampled_df = lookup_join(labelled_df, lang_counts_df, ["lang"]).filter(
        deterministic_uniform("text") * col("documents") < docs_per_lang
    )
    passages_df = sampled_df.select(
        "lang",
        (pmod(F.hash("text"), _CALIBRATION_FOLDS) == 0).alias("kept_back"),
        rowwise_arrow_udf(_split_passages, "array<string>")("text").alias("passages"),
    ).select("lang", "kept_back", explode("passages").alias("passage"))
    return limit_by_hash(passages_df.distinct(), max_passages)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_sgd(
    examples: Sequence[Example],
    languages: tuple[str, ...],
    buckets: int,
    embedding_dim: int,
) -> LanguageModel:
    """Train with per-example SGD and a learning rate that decays linearly to zero.

    Embeddings are zero-initialized, so unseen subwords push predictions towards uniform.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((buckets, embedding_dim), np.float32)
    output_weights = rng.normal(size=(embedding_dim, len(languages))).astype(np.float32)
    sparse_examples = []
    for features, label in examples:
        bucket_ids, counts = np.unique(features, return_counts=True)
        sparse_examples.append(
            (bucket_ids, (counts / len(features)).astype(np.float32), label)
        )
    order = np.concatenate(
        [rng.permutation(len(sparse_examples)) for _ in range(_EPOCHS)]
    )
    for step, index in enumerate(order.tolist()):
        bucket_ids, frequencies, label = sparse_examples[index]
        vectors = embeddings.take(bucket_ids, axis=0)
        mean_embedding = frequencies @ vectors
        gradient = _softmax(mean_embedding @ output_weights)
        gradient[label] -= 1
        gradient *= _LEARNING_RATE * (1 - step / len(order))
        embeddings[bucket_ids] = vectors - frequencies[:, None] * (
            output_weights @ gradient
        )
        output_weights -= mean_embedding[:, None] * gradient
    return LanguageModel(languages, embeddings, output_weights)


def _calibrate(
    model: LanguageModel, examples: Sequence[Example], target_precision: float
) -> LanguageModel:
    """Fit logit scaling by maximum likelihood, then choose a threshold for ``target_precision``."""
    logits = np.array([model.logits(features) for features, _ in examples])
    num_subwords = np.array([[len(features)] for features, _ in examples])
    labels = np.array([label for _, label in examples])
    # Label smoothing prevents overconfidence when the sample has no misclassifications.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )

    def log_likelihood(candidate: LanguageModel) -> float:
        return (
            targets * np.log(candidate.calibrated(logits, num_subwords) + 1e-300)
        ).sum()

    grid = product(np.geomspace(0.01, 4, 36).tolist(), np.linspace(0, 0.75, 7).tolist())
    model = max(
        (replace(model, sharpness=s, growth=g) for s, g in grid), key=log_likelihood
    )

    probabilities = model.calibrated(logits, num_subwords)
    scores = probabilities.max(axis=1)
    order = np.argsort(-scores, kind="stable")
    cumulative_correct = np.cumsum((probabilities.argmax(axis=1) == labels)[order])
    valid_cutoffs = np.flatnonzero(
        cumulative_correct >= target_precision * np.arange(1, len(order) + 1)
    )
    min_score = (
        scores[order[valid_cutoffs[-1]]] if len(valid_cutoffs) else target_precision
    )
    return replace(model, threshold=float(min(min_score, target_precision)))
