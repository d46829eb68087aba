"""Toxicity scoring with a factorization machine over hashed terms (Rendle, "Factorization machines", 2010).

Each term has a weight and a short vector of latent factors. A text's log-odds are the sum of its term weights plus
the inner products of the factors of every pair of terms. The model can therefore learn that an insult combined
with a mention of a group is toxic even if neither is toxic alone, which a linear model cannot express.

Terms are lowercased words plus their four- and six-character prefixes, which act as stems for inflected forms.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.arrays import segment_ids, concat_ranges, splitmix64
from matchmart.llm.tables import sanitize_text
from matchmart.llm.words import (
    WHITE_SPACE,
    Words,
    hash_values,
    slice_batches,
    slice_texts,
)
from matchmart.storage.scratch import discard, materialize

SEPARATORS = WHITE_SPACE + string.punctuation.encode()
STEM_LENGTHS = (4, 6)

# A term gets a dedicated feature column if its G statistic against the label reaches this threshold (p < 0.005), or
# if it is among the most frequent terms.
SIGNIFICANCE_THRESHOLD = 8.0
COMMON_TERMS = 256
# Number of hash buckets for all other terms: a term with no signal on its own can still contribute to interactions.
HASHED_FEATURES = 4096
# Minimum feature scale. A term that separates the classes on its own has a scale of about 1.
MIN_SCALE = 0.1

# Term counts are normalized to rates per RATE_WORDS words. The padding keeps one word from dominating a short text.
RATE_WORDS, PADDING_WORDS = 300, 100

BATCH_ROWS = 256
# Number of partitions for the sample's features, which are collected to the driver one partition at a time.
PORTIONS = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. `max_documents`, `max_bytes` and `max_terms` bound all data collected to the driver."""

    max_documents: int = 30_000
    max_bytes: int = 64 << 20
    max_terms: int = 8192
    factors: int = 8
    steps: int = 600
    learning_rate: float = 0.2
    weight_penalty: float = 0.1
    factor_penalty: float = 0.2
    # Class weight of toxic examples relative to clean ones.
    toxic_weight: float = 3.0
    seed: int = 0


@dataclass(frozen=True)
class SparseTermMatrix:
    """A document-term matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def dense(self, row_indices: np.ndarray) -> np.ndarray:
        row_sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], row_sizes)
        matrix = np.zeros((len(row_indices), self.width))
        matrix[segment_ids(row_sizes), self.columns[entry_indices]] = self.values[
            entry_indices
        ]
        return matrix


@dataclass(frozen=True)
class TermVocabulary:
    """Terms with a dedicated feature column: their hashes in ascending order and their feature scales."""

    hashes: np.ndarray
    scales: np.ndarray

    @property
    def width(self) -> int:
        return len(self.hashes) + HASHED_FEATURES

    def rows(self, texts: pa.Array) -> SparseTermMatrix:
        words = Words.of(texts, SEPARATORS)
        vocab_hashes = pa.array(self.hashes)
        num_features = self.width
        word_rows = segment_ids(words.counts)
        flat_indices = []
        for hashes, dictionary_indices in _term_hashes(words):
            terms = hashes.fill_null(-1).to_numpy()
            vocab_indices = pc.index_in(hashes, vocab_hashes).fill_null(-1).to_numpy()
            columns = np.where(
                (vocab_indices < 0) & (terms >= 0),
                len(vocab_hashes) + terms % HASHED_FEATURES,
                vocab_indices,
            )[dictionary_indices]
            flat_indices.append((word_rows * num_features + columns)[columns >= 0])
        nonzero_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, columns = np.divmod(nonzero_indices, num_features)
        rates = counts * RATE_WORDS / (words.counts[rows] + PADDING_WORDS)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        scales = np.append(self.scales, np.full(HASHED_FEATURES, MIN_SCALE))
        return SparseTermMatrix(
            offsets, columns, np.sqrt(rates) * scales[columns], num_features
        )


@dataclass(frozen=True)
class ToxicityModel:
    terms: TermVocabulary
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null and empty texts are scored by the bias alone."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = [
                batch_scores
                for text_slice in slice_texts(texts)
                for batch_scores in self._score_texts(texts[text_slice])
            ]
            return pa.array(np.concatenate([[], *scores]))

        return toxicity(sanitize_text(text))

    def _score_texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        features = self.terms.rows(texts)
        for start in range(0, len(texts), BATCH_ROWS):
            yield self.chances(
                features.dense(np.arange(start, min(start + BATCH_ROWS, len(texts))))
            )

    def chances(self, x: np.ndarray) -> np.ndarray:
        # Sum all pairwise interactions in time linear in the number of terms.
        interactions = (
            ((x @ self.factors) ** 2).sum(axis=1) - x**2 @ (self.factors**2).sum(axis=1)
        ) / 2
        return (1 + np.tanh((self.bias + x @ self.weights + interactions) / 2)) / 2


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to a bounded sample of the `documents` (doc_id, text) that have `labels` (doc_id, toxic 0 or 1).

    Text is the model's only input. Rows with a null ID or label are dropped, and null text is treated as empty.
    Texts are deduplicated and count as toxic if any of their labels is toxic. With no training examples, every text
    scores 0.5.
    """
    sample = _sample_training_data(documents, labels, config)
    vocabulary = _select_terms(sample, config.max_terms)
    features, row_order, targets = _build_term_matrix(sample, vocabulary)
    discard(sample)
    return _fit_with_adam(vocabulary, features, row_order, targets, config)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` column to `documents`, overwriting any existing column of that name."""
    return documents.withColumn("score", model.score("text"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows whose text scores below `threshold`, unchanged and including duplicates."""
    return documents.filter(model.score("text") < threshold)


def _term_hashes(words: Words) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield a 32-bit hash per distinct word and the dictionary indices, for whole words and for each stem length.

    The hash is null for words shorter than the stem length.
    """
    distinct_words, dictionary_indices = words.dictionary()
    normalized = pc.utf8_lower(
        pc.utf8_trim(distinct_words.cast(pa.large_string()), "«»“”„‘’¡¿…–—")
    )
    yield pa.array((hash_values(normalized) >> 32).astype(np.int64)), dictionary_indices
    word_lengths = pc.utf8_length(normalized).to_numpy()
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalized, 0, stem_length).dictionary_encode()
        hashes = (splitmix64(hash_values(stems.dictionary)) >> 32).astype(np.int64)
        yield pa.array(
            hashes[stems.indices.to_numpy()], mask=word_lengths < stem_length
        ), dictionary_indices


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample distinct labeled texts in hash order, without truncation, up to the document or byte limit."""
    text = sanitize_text()
    texts = documents.select(
        "doc_id", text.alias("text"), F.xxhash64(text, F.lit(config.seed)).alias("lot")
    )
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    labeled = texts.select("doc_id", "lot", F.octet_length("text").alias("size")).join(
        valid_labels, "doc_id"
    )
    deduplicated = labeled.groupBy("lot", "size").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    candidates = (
        deduplicated.filter(F.col("size") <= config.max_bytes)
        .orderBy("lot")
        .limit(config.max_documents)
        .toArrow()
    )
    sample_size = int(
        (
            np.cumsum(candidates["size"].to_numpy(), dtype=np.int64) <= config.max_bytes
        ).sum()
    )
    selected = documents.sparkSession.createDataFrame(
        candidates[:sample_size], deduplicated.schema
    )
    return materialize(
        texts.join(F.broadcast(selected), ["doc_id", "lot"])
        .select("lot", "text", "toxic")
        .distinct()
    )


def _select_terms(sample: DataFrame, max_terms: int) -> TermVocabulary:
    """Select the most significant and most frequent terms, scaled by log-count ratio (Wang and Manning, 2012)."""
    partial_counts = sample.mapInArrow(
        _count_terms, "term long, toxic long, clean long"
    )
    counts = materialize(
        partial_counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    total_toxic, total_clean = (
        (total or 0) + 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic_fraction = total_toxic / (total_toxic + total_clean)
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood_ratio(observed: Column, expected_fraction: float) -> Column:
        return F.when(
            observed > 0,
            observed * F.log(observed / ((toxic + clean) * expected_fraction)),
        ).otherwise(0.0)

    g_statistic = 2 * (
        log_likelihood_ratio(toxic, toxic_fraction)
        + log_likelihood_ratio(clean, 1 - toxic_fraction)
    )
    log_ratio = F.log(toxic / toxic_fraction + 2) - F.log(
        clean / (1 - toxic_fraction) + 2
    )
    scale = F.greatest(
        F.when(g_statistic >= SIGNIFICANCE_THRESHOLD, (log_ratio / 3) ** 2),
        F.lit(MIN_SCALE),
    )
    common_count = min(COMMON_TERMS, max_terms // 2)
    common_terms = counts.orderBy((toxic + clean).desc(), "term").limit(common_count)
    significant_terms = (
        counts.filter(g_statistic >= SIGNIFICANCE_THRESHOLD)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms - common_count)
    )
    selected = (
        significant_terms.union(common_terms)
        .select("term", scale.alias("scale"))
        .toArrow()
    )
    discard(counts)
    hashes, first_indices = np.unique(selected["term"].to_numpy(), return_index=True)
    return TermVocabulary(hashes, selected["scale"].to_numpy()[first_indices])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in toxic and clean texts, per batch slice."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"], SEPARATORS)
        is_toxic = batch["toxic"].to_numpy()
        for hashes, dictionary_indices in _term_hashes(words):
            terms = hashes.fill_null(-1).to_numpy()[dictionary_indices]
            doc_term_pairs = pc.unique(
                (segment_ids(words.counts) << 32 | terms)[terms >= 0]
            ).to_numpy()
            distinct_terms, term_indices, doc_counts = np.unique(
                doc_term_pairs & 0xFFFFFFFF, return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                term_indices, is_toxic[doc_term_pairs >> 32], len(distinct_terms)
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "term": distinct_terms,
                    "toxic": toxic_counts,
                    "clean": doc_counts - toxic_counts,
                }
            )


def _build_term_matrix(
    sample: DataFrame, vocabulary: TermVocabulary
) -> tuple[SparseTermMatrix, np.ndarray, np.ndarray]:
    """Return the sample's feature matrix, a row order independent of partitioning, and the labels in that order.

    Matrix rows stay in arrival order to avoid holding a second copy in memory.
    """
    index_dtype = np.min_scalar_type(vocabulary.width)

    def serialize_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features = vocabulary.rows(batch["text"])
            columns, values = (
                pa.array(
                    [
                        row.tobytes()
                        for row in np.split(entries, features.offsets[1:-1])
                    ],
                    pa.binary(),
                )
                for entries in (
                    features.columns.astype(index_dtype),
                    features.values.astype(np.float32),
                )
            )
            yield pa.record_batch(
                {
                    "lot": batch["lot"],
                    "toxic": batch["toxic"],
                    "columns": columns,
                    "values": values,
                }
            )

    serialized = sample.mapInArrow(
        serialize_features, "lot long, toxic int, columns binary, values binary"
    ).repartition(PORTIONS)
    text_hashes, targets, offsets, columns, values = (
        [],
        [],
        [0],
        bytearray(),
        bytearray(),
    )
    for row in serialized.toLocalIterator():
        text_hashes.append(row["lot"])
        targets.append(row["toxic"])
        columns += row["columns"]
        values += row["values"]
        offsets.append(len(columns) // index_dtype.itemsize)
    entries = np.frombuffer(columns, index_dtype), np.frombuffer(values, np.float32)
    row_order = np.argsort(np.array(text_hashes, np.int64), kind="stable")
    return (
        SparseTermMatrix(np.array(offsets), *entries, vocabulary.width),
        row_order,
        np.array(targets, np.int32)[row_order],
    )


def _fit_with_adam(
    vocabulary: TermVocabulary,
    features: SparseTermMatrix,
    row_order: np.ndarray,
    targets: np.ndarray,
    config: TrainingConfig,
) -> ToxicityModel:
    """Minimize the L2-regularized logistic loss with Adam, sampling mini-batches by class weight."""
    is_active = np.zeros(features.width, bool)
    is_active[features.columns] = True
    active_columns = np.flatnonzero(is_active)
    column_map = np.zeros(features.width, features.columns.dtype)
    column_map[active_columns] = np.arange(len(active_columns))
    features = SparseTermMatrix(
        features.offsets,
        column_map[features.columns],
        features.values,
        len(active_columns),
    )
    rng = np.random.default_rng(config.seed)
    num_features = features.width
    parameters = np.concatenate(
        [np.zeros(1 + num_features), rng.normal(0, 0.05, num_features * config.factors)]
    )
    parameter_counts = [1 + num_features, num_features * config.factors]
    penalties = np.repeat(
        [config.weight_penalty, config.factor_penalty], parameter_counts
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    sample_weights = np.where(targets == 1, config.toxic_weight, 1.0)

    def build_model() -> ToxicityModel:
        factors = parameters[1 + num_features :].reshape(num_features, config.factors)
        return ToxicityModel(
            vocabulary, parameters[0], parameters[1 : 1 + num_features], factors
        )

    for step in range(config.steps if len(targets) else 0):
        batch_indices = rng.choice(
            len(targets), BATCH_ROWS, p=sample_weights / sample_weights.sum()
        )
        x = features.dense(row_order[batch_indices])
        model = build_model()
        errors = (
            (model.chances(x) - targets[batch_indices])
            * sample_weights.sum()
            / BATCH_ROWS
        )
        factor_gradient = (
            x.T @ (errors[:, None] * (x @ model.factors))
            - (errors @ x**2)[:, None] * model.factors
        )
        gradient = (
            np.concatenate([[errors.sum()], errors @ x, factor_gradient.ravel()])
            + penalties * parameters
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9 ** (step + 1))
            / (np.sqrt(second_moment / (1 - 0.99 ** (step + 1))) + 1e-9)
        )
        parameters -= config.learning_rate * (1 - step / config.steps) * direction
    # Features absent from the training sample were not fitted and contribute nothing to the score.
    fitted = build_model()
    weights = np.zeros(vocabulary.width)
    factors = np.zeros((vocabulary.width, config.factors))
    weights[active_columns], factors[active_columns] = fitted.weights, fitted.factors
    return ToxicityModel(vocabulary, fitted.bias, weights, factors)
