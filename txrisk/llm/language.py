"""Language identification with a linear softmax classifier on averaged hashed-subword embeddings (Joulin et al., 2017).

The model is trained with stochastic gradient descent on a bounded sample, then broadcast and applied to full texts.
Its size is determined by ``BUCKET_BITS`` and the embedding dimension, regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, octet_length, struct, xxhash64

from txrisk.llm.tasks import sanitize_text, text_udf, with_struct_fields
from txrisk.storage.scratch import staged

UNDETERMINED = "und"
BUCKET_BITS = 18
MAX_SUBWORD_BYTES = 4

_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_SUBWORD_BATCH_SIZE = 4096
_PASSAGE_BYTES = 8192
_WORD_BYTES = 32
_CALIBRATION_STRIDE = 5
_LABEL_NOISE = (0.001, 0.01, 0.03, 0.1, 0.3)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, training and calibration settings.

    The sample contains full texts, roughly balanced across languages and capped at ``sample_rows`` rows and
    ``sample_bytes`` total bytes. The rejection threshold targets ``precision`` on accepted documents, subject to
    accepting at least a ``recall`` fraction of the correctly classified ones.
    """

    sample_rows: int = 4000
    sample_bytes: int = 32 * 2**20
    dimensions: int = 8
    steps_per_language: int = 4000
    learning_rate: float = 0.5
    precision: float = 0.99
    recall: float = 0.995
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Trained classifier that rejects texts with a score below ``min_score`` or subword coverage below ``min_seen``."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_score: float = 0.5
    min_seen: float = 0.0

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return the predicted language of ``text``, its calibrated probability and a rejection flag."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        buckets = hash_subwords(normalize_text(text))
        probs = _softmax(
            self.logits(buckets) * self.sharpness * len(buckets) ** self.length_power
        )
        score = float(probs.max())
        has_min_coverage = np.count_nonzero(
            self.seen.take(buckets)
        ) >= self.min_seen * len(buckets)
        return (
            self.languages[probs.argmax()],
            score,
            not (score >= self.min_score and has_min_coverage),
        )

    def logits(self, buckets: np.ndarray) -> np.ndarray:
        """Apply the linear layer to the mean embedding of ``buckets``."""
        batches = (
            buckets[start : start + _SUBWORD_BATCH_SIZE]
            for start in range(0, len(buckets), _SUBWORD_BATCH_SIZE)
        )
        embedding_sum = sum(
            (np.ones(len(batch), np.float32) @ self.embeddings.take(batch, 0)).astype(
                float
            )
            for batch in batches
        )
        return embedding_sum / len(buckets) @ self.weights


def fit(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, skipping duplicates and rows with no label or no letters.

    20% of the sample is held out to calibrate scores and rejection thresholds. With no usable rows, the model has no
    languages and rejects every text. Training is deterministic and independent of input partitioning.
    """
    texts = _sample_training_texts(documents, config)
    rng = np.random.default_rng(config.seed)
    held_out = {
        language: lang_texts[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
        for language, lang_texts in texts.items()
    }
    for lang_texts in texts.values():
        del lang_texts[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
    model = _train_sgd(texts, config, rng)
    return (
        _calibrate_model(model, held_out, config, rng)
        if any(held_out.values())
        else model
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite ``lang_pred``, ``score`` and ``rejected``, using the full ``text`` as the only input.

    Texts that are null or have no letters are labeled ``und``, scored 0 and rejected. All others get their most likely
    language, even if rejected. Duplicate rows get identical results.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    predict_udf = text_udf(
        partial(_predict_batch, broadcast_model),
        "lang_pred string, score double, rejected boolean",
    )
    return with_struct_fields(documents, predict_udf(sanitize_text()))


def filter_known_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows rejected by :func:`identify_languages` and return the rest unchanged."""
    nested_df = documents.select(struct("*").alias("document"), "text")
    return (
        identify_languages(nested_df, model)
        .filter(~col("rejected"))
        .select("document.*")
    )


def normalize_text(text: str) -> bytes:
    """Lowercase and encode ``text``, replace ASCII non-letters with spaces and collapse whitespace."""
    return b" ".join(text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split())


def hash_subwords(words: bytes) -> np.ndarray:
    """Return the hash buckets of all 2- to 4-byte n-grams in each space-padded word."""
    data = np.frombuffer(b" %b " % words, np.uint8)
    codes = data.astype(np.uint32)
    is_within_word = np.ones(len(data) - 1, bool)
    subword_codes = []
    for size in range(2, MAX_SUBWORD_BYTES + 1):
        codes = codes[:-1] << 8 | data[size - 1 :]
        subword_codes.append(codes[is_within_word])
        is_within_word = is_within_word[:-1] & (data[size - 1 : -1] != ord(" "))
    return (
        np.concatenate(subword_codes) * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS
    ).astype(np.intp)


def _predict_batch(model: Broadcast, texts: pa.Array) -> pa.StructArray:
    columns = zip(*map(model.value.predict, texts.to_pylist()), strict=True)
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in columns], ["lang_pred", "score", "rejected"]
    )


def _sample_training_texts(
    documents: DataFrame, config: TrainingConfig
) -> dict[str, list[bytes]]:
    """Return a hash-based stratified sample of normalized texts, grouped by language."""
    labeled_df = documents.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).filter(col("lang").isNotNull())
    lang_counts = labeled_df.groupBy("lang").count().take(config.sample_rows + 1)
    if len(lang_counts) > config.sample_rows:
        raise ValueError("There are more languages than rows in the sample.")
    if not lang_counts:
        return {}
    lang_row_count = create_map(*(lit(value) for row in lang_counts for value in row))[
        col("lang")
    ]
    sample_rank = lang_row_count * (xxhash64("lang", "text") / 2.0**64 + 0.5)
    sampled_df = labeled_df.withColumns(
        {"place": sample_rank, "size": octet_length("text")}
    ).filter(
        (col("place") <= config.sample_rows / len(lang_counts))
        & (col("size") <= config.sample_bytes / len(lang_counts))
        & col("text").rlike(r"\p{L}")
    )
    with staged(sampled_df.distinct()) as sampled_df:
        ranked_sizes = np.array(
            sampled_df.select("place", "size").orderBy("place").take(config.sample_rows)
        ).reshape(-1, 2)
        max_rank = ranked_sizes[
            ranked_sizes[:, 1].cumsum() <= config.sample_bytes, 0
        ].max(initial=-1.0)
        rows = (
            sampled_df.filter(col("place") <= float(max_rank))
            .select("lang", "place", "text")
            .collect()
        )
    texts = {}
    for language, _, text in sorted(rows):
        texts.setdefault(language, []).append(normalize_text(text))
    return texts


def _sample_passages(
    texts: dict[str, list[bytes]], n_rounds: int, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield labels and subword buckets of random passages, from single words to full texts, to train on all lengths."""
    for _, (label, lang_texts) in product(range(n_rounds), enumerate(texts.values())):
        if lang_texts:
            text_draw, offset_draw, length_draw = rng.random(3)
            text = lang_texts[int(text_draw * len(lang_texts))]
            size = int(4 * (_PASSAGE_BYTES / 4) ** length_draw)
            offset = int(offset_draw * max(len(text) - size, 0))
            start = max(text.rfind(b" ", 0, offset) + 1, offset - _WORD_BYTES)
            word_suffix = text[offset + size : offset + size + _WORD_BYTES].partition(
                b" "
            )[0]
            yield label, hash_subwords(
                (text[start : offset + size] + word_suffix).strip()
            )


def _train_sgd(
    texts: dict[str, list[bytes]], config: TrainingConfig, rng: np.random.Generator
) -> LanguageModel:
    embeddings = np.zeros((2**BUCKET_BITS, config.dimensions), np.float32)
    weights = rng.normal(size=(config.dimensions, len(texts))).astype(np.float32)
    seen = np.zeros(len(embeddings), bool)
    for step, (label, buckets) in enumerate(
        _sample_passages(texts, config.steps_per_language, rng)
    ):
        learning_rate = config.learning_rate * (
            1 - step / (config.steps_per_language * len(texts))
        )
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        frequencies = (counts / len(buckets)).astype(np.float32)
        hidden = frequencies @ embeddings[unique_buckets]
        error = _softmax(hidden @ weights)
        error[label] -= 1
        embeddings[unique_buckets] -= (
            learning_rate * frequencies[:, None] * (weights @ error)
        )
        weights -= learning_rate * hidden[:, None] * error
        seen[unique_buckets] = True
    return LanguageModel(tuple(texts), embeddings, weights, seen)


def _calibrate_model(
    model: LanguageModel,
    texts: dict[str, list[bytes]],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> LanguageModel:
    """Fit a softmax temperature that decreases with text length, then the score and coverage rejection thresholds.

    Mean pooling discards text length, so a single temperature would not suit both short and long texts. Sampled
    passages provide the short examples. Some quote a language other than their document's label, so the likelihood
    accounts for label noise and the score threshold is tuned on full documents only.
    """
    examples = chain(
        (
            (label, hash_subwords(text))
            for label, lang_texts in enumerate(texts.values())
            for text in lang_texts
        ),
        _sample_passages(texts, max(config.steps_per_language // 8, 1), rng),
    )
    example_stats = (
        (label, model.logits(buckets), len(buckets), model.seen[buckets].mean())
        for label, buckets in examples
    )
    labels, logits, lengths, coverage = map(np.array, zip(*example_stats, strict=True))

    def compute_probs(sharpness: float, length_power: float) -> np.ndarray:
        return _softmax(logits * sharpness * lengths[:, None] ** length_power)

    def log_likelihood(params: tuple[float, float]) -> float:
        label_probs = compute_probs(*params)[np.arange(len(labels)), labels]
        return max(
            np.log((1 - noise) * label_probs + noise / len(texts)).sum()
            for noise in _LABEL_NOISE
        )

    sharpness, power = max(
        product(np.geomspace(0.01, 10, 25), np.linspace(0, 1, 6)), key=log_likelihood
    )
    full_docs = slice(sum(map(len, texts.values())))
    scores = compute_probs(sharpness, power).max(axis=1)[full_docs]
    is_correct = (logits.argmax(axis=1) == labels)[full_docs]
    order = np.argsort(-scores, kind="stable")
    true_positives = is_correct[order].cumsum()
    precision_cutoff = np.flatnonzero(
        true_positives >= config.precision * np.arange(1, len(order) + 1)
    ).max(initial=0)
    last_accepted = max(
        precision_cutoff,
        np.searchsorted(true_positives, config.recall * true_positives[-1]),
    )
    # Cap the threshold at the target precision so that scores at or above it pass regardless of the labels.
    min_score = min(
        scores[order][last_accepted + 1 :].max(initial=model.min_score),
        config.precision,
    )
    min_coverage = 0.75 * np.quantile(coverage, 0.05)
    return replace(
        model,
        sharpness=sharpness,
        length_power=power,
        min_score=min_score,
        min_seen=min_coverage,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
