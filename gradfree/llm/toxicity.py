"""A toxicity classifier regularised against identity-term bias.

Frequently targeted groups are often mentioned in toxic text, so a naive classifier learns to flag
the identity terms themselves. To counter this, training sentences that mention a group are paired
with copies that mention another, and the loss penalises any difference between their logits
(counterfactual logit pairing, Garg et al., AIES 2019).

Each text is split into overlapping word windows. A window's logit is linear in the log counts of
its unigrams, word prefixes and bigrams. A text's logit is the maximum over its windows, in both
training and scoring, so benign text of any length neither dilutes abuse nor inflates the score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    log,
    try_divide,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from gradfree.functions.batches import Batches, map_batches
from gradfree.llm.arrays import (
    lengths_to_offsets,
    odd_constants,
    run_bounds,
    run_start_mask,
    mix64,
    sorted_distinct,
)
from gradfree.llm.chunks import map_chunks, utf8_texts
from gradfree.llm.words import WITHOUT_PUNCTUATION, HashIndex, Words
from gradfree.llm.workspace import workspace
from gradfree.session import check_broadcast_size

# Terms on the same line are interchangeable when generating counterfactual sentences.
IDENTITY_TERMS = (
    "christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "gay lesbian bisexual transgender queer homosexual heterosexual straight",
    "black white asian african european american arab hispanic latino mexican chinese indian",
    "asians africans europeans americans arabs latinos mexicans immigrants refugees",
    "man woman boy girl",
    "men women boys girls",
    "male female nonbinary",
    "deaf blind disabled autistic elderly young",
)

_PREFIX_LENGTHS = range(4, 9)
_SENTENCE = re.compile(rb"[^.!?\n]+")
_TEXT_BITS = 16
_STRIDES_PER_WINDOW = 4
_VERSIONS = ("whole", "named", "swapped")
_ENTRY = ("window", "feature", "count")
_SALTS = odd_constants(9, seed=5)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the classifier.

    Training samples at most ``max_rows`` labelled documents, up to half from each class, and
    reweights them to represent the full dataset. A feature is selected if its log-likelihood ratio
    for toxicity is at least ``min_evidence`` and at least its own L1 penalty. That penalty is
    ``sparsity`` for the strongest feature and higher for the rest. ``pairing`` is the weight of the
    counterfactual penalty. Windows are ``window_words`` long, with a stride of a quarter window.

    Training runs for ``passes`` passes. Each adds every text's highest-scoring window under the
    previous pass's weights, so the driver holds only a few windows per text regardless of length.
    """

    max_rows: int = 20_000
    min_evidence: float = 4.0
    window_words: int = 64
    sparsity: float = 0.003
    pairing: float = 1.0
    identity_terms: Sequence[str] = IDENTITY_TERMS
    passes: int = 3
    steps: int = 600

    def __post_init__(self):
        if not 2 <= self.max_rows <= 10**6:
            raise ValueError("expected 2 to 1,000,000 rows")
        if min(self.min_evidence, self.sparsity, self.passes) <= 0:
            raise ValueError(
                "the evidence, the L1 penalty and the passes must be above 0"
            )
        if self.window_words < 1 or self.window_words % _STRIDES_PER_WINDOW:
            raise ValueError(
                f"a window has a positive multiple of {_STRIDES_PER_WINDOW} words"
            )

    @cached_property
    def _stand_ins(self) -> dict[bytes, list[bytes]]:
        groups = [line.encode().lower().split() for line in self.identity_terms]
        return {
            term: [t for t in group if t != term] or [term]
            for group in groups
            for term in group
        }

    def counterfactual(self, text: bytes) -> tuple[bytes, bytes]:
        """Return the sentences containing identity terms, and a copy with those terms swapped."""
        sentences = (
            s.translate(WITHOUT_PUNCTUATION).split() for s in _SENTENCE.findall(text)
        )
        terms = self._stand_ins.keys()
        words = [
            word for words in sentences if not terms.isdisjoint(words) for word in words
        ]
        text_hash = zlib.crc32(text)
        substitutes = (self._stand_ins.get(word, [word]) for word in words)
        return b" ".join(words), b" ".join(
            options[text_hash % len(options)] for options in substitutes
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the selected feature hashes, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    window_words: int

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.features)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        windows = _WindowMatrix.of(texts, self._index, self.window_words)
        return _sigmoid(self.bias + windows.worst(self.weights)[0])

    def transform(
        self, docs: DataFrame, score_col: str = "score", keep_text: bool = True
    ) -> DataFrame:
        """Score each row's full ``text`` into ``score_col``, replacing that column if it exists.

        Null and empty texts score the same as text with no toxic features, and long texts take
        their maximum window score. Identical texts get identical scores, and an empty input
        produces an empty output.
        """
        passthrough_schema = docs.drop(
            score_col, *([] if keep_text else ["text"])
        ).schema

        def add_score(chunk: pa.RecordBatch) -> pa.RecordBatch:
            scores = self.scores(utf8_texts(chunk["text"]))
            return chunk.select(passthrough_schema.names).append_column(
                score_col, pa.array(scores)
            )

        schema = StructType([*passthrough_schema, StructField(score_col, DoubleType())])
        return map_chunks(docs, "text", add_score, schema)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on documents (``doc_id``, ``text``) and labels (``doc_id``, ``toxic``).

    Labels other than 0 and 1, and labels with no matching document, are ignored. A document with
    both labels is treated as toxic, and rows are deduplicated by id. If either input is empty, all
    texts score 0.5. Sampling, feature screening and the window search run on the executors. The
    driver fits the weights on the highest-scoring windows.
    """
    sampled_labels, class_weights = _sample_labels(docs, labels, config.max_rows)
    with workspace(docs.sparkSession, "toxicity") as ws:
        labelled = docs.selectExpr("bigint(doc_id)", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        sample = ws.store(
            labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
        features, l1_penalties = _select_features(
            ws.store(_screen_features(sample, config.min_evidence)), config
        )
        encoded = ws.store(_encode_windows(sample, features, config))
        weight_history = [1 / l1_penalties]
        for _ in range(config.passes):
            top_windows = (
                _select_most_toxic_windows(encoded, weight_history)
                .toArrow()
                .sort_by("doc_id")
            )
            objective = _Objective(
                top_windows, class_weights, l1_penalties, config.pairing
            )
            weights, bias = _fit_adam(objective, config.steps)
            weight_history.append(weights)
    return ToxicityModel(
        features[weights > 0], weights[weights > 0], bias, config.window_words
    )


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and feature hashes for unigrams, bigrams and each prefix length."""

    def hash_features(values: np.ndarray, kind: int) -> np.ndarray:
        return mix64(values + _SALTS[kind]) >> _TEXT_BITS << _TEXT_BITS

    yield np.arange(len(words.hashes)), hash_features(words.hashes, 0)
    bigram_idx = np.flatnonzero(words.owners[:-1] == words.owners[1:])
    yield bigram_idx, hash_features(
        words.hashes[bigram_idx] * _SALTS[2] + words.hashes[bigram_idx + 1], 1
    )
    prefixes = words.prefixes(max(_PREFIX_LENGTHS))
    for n_bytes in _PREFIX_LENGTHS:
        word_idx = np.flatnonzero(words.lengths >= n_bytes)
        yield word_idx, hash_features(prefixes[word_idx] & (256**n_bytes - 1), n_bytes)


class _WindowMatrix:
    """A sparse window-by-feature matrix for a batch of texts, omitting featureless windows."""

    def __init__(self, entry_lists: pa.ListArray):
        """Build the matrix from each text's sorted (``window``, ``feature``, ``count``) entries."""
        self.lists = entry_lists
        windows, features, counts = (
            field.to_numpy() for field in entry_lists.flatten().flatten()
        )
        text_idx = entry_lists.value_parent_indices().to_numpy()
        is_row_start = run_start_mask(text_idx) | run_start_mask(windows)
        self._texts = text_idx[is_row_start]
        self._rows = np.cumsum(is_row_start) - 1
        self._columns = features.astype(np.int64)
        self._values = np.log2(1 + counts)

    @classmethod
    def of(
        cls, texts: Sequence[bytes], index: HashIndex, window_words: int
    ) -> _WindowMatrix:
        """Count the indexed features per window. Bigrams are assigned by their first word."""
        words = Words.of(texts, WITHOUT_PUNCTUATION)
        cell_keys = []
        stride = window_words // _STRIDES_PER_WINDOW
        n_windows = np.maximum(
            (np.diff(words.bounds) - window_words - 1) // stride + 2, 1
        )
        window_offsets = lengths_to_offsets(n_windows)
        for word_idx, hashes in _extract_features(words):
            positions, features = index.find(hashes)
            text_idx = words.owners[word_idx[positions]]
            for lag in range(_STRIDES_PER_WINDOW):
                windows = (word_idx[positions] - words.bounds[text_idx]) // stride - lag
                in_range = (windows >= 0) & (windows < n_windows[text_idx])
                cell_keys.append(
                    (window_offsets[text_idx] + windows << 32 | features)[in_range]
                )
        cells, counts = np.unique(np.concatenate(cell_keys), return_counts=True)
        bounds = np.searchsorted(cells >> 32, window_offsets)
        fields = (
            (cells >> 32) - window_offsets[:-1].repeat(np.diff(bounds)),
            cells,
            counts,
        )
        entries = pa.StructArray.from_arrays(
            [f.astype(np.int32) for f in fields], _ENTRY
        )
        return cls(pa.ListArray.from_arrays(bounds.astype(np.int32), entries))

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum window score and the first row that attains it."""
        scores = np.bincount(self._rows, weights.take(self._columns) * self._values)
        max_scores = np.zeros(len(self.lists))
        np.maximum.at(max_scores, self._texts, scores)
        rows = np.flatnonzero(scores == max_scores[self._texts])
        return max_scores, rows[run_start_mask(self._texts[rows])]

    def slope(
        self, rows: np.ndarray, text_grads: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Return the weight gradient: the sum of ``rows``, each scaled by its text's gradient."""
        row_grads = np.bincount(rows, text_grads[self._texts[rows]], len(self._texts))
        return np.bincount(
            self._columns, row_grads.take(self._rows) * self._values, n_features
        )

    def only(self, rows: np.ndarray) -> pa.ListArray:
        """Return the per-text entry lists, filtered to the given rows."""
        mask = np.isin(self._rows, rows)
        offsets = lengths_to_offsets(mask)[
            lengths_to_offsets(self.lists.value_lengths().to_numpy())
        ]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), self.lists.flatten().filter(mask)
        )


def _sample_labels(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified sample of at most ``max_rows`` labels and each class's sampling weight."""
    valid = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    valid = valid.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    valid = valid.join(docs.select("doc_id"), "doc_id", "semi")
    counts = dict(valid.groupBy("toxic").count().collect())
    max_per_class = max_rows // 2
    clean, toxic = (
        valid.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    return clean.union(toxic), np.array(
        [max(counts.get(label, 0) / max_per_class, 1) for label in (0, 1)]
    )


def _screen_features(sample: DataFrame, min_evidence: float) -> DataFrame:
    """Find features that are more than twice as frequent in toxic documents as in clean ones.

    Returns each ``feature`` whose ``evidence`` (log-likelihood ratio) is at least ``min_evidence``.
    """

    def count_features(chunk: pa.RecordBatch) -> pa.RecordBatch:
        # Pack the text's index within the chunk into the unused low bits of the feature hash.
        words = Words.of(utf8_texts(chunk["text"]), WITHOUT_PUNCTUATION)
        packed = [
            hashes.view(np.int64) + words.owners[idx]
            for idx, hashes in _extract_features(words)
        ]
        pairs = sorted_distinct(np.concatenate(packed))
        text_idx = pairs & (2**_TEXT_BITS - 1)
        bounds = run_bounds(features := pairs - text_idx)
        toxic = np.add.reduceat(
            chunk["toxic"].to_numpy()[text_idx], bounds[:-1], dtype=np.int64
        )
        columns = {
            "feature": features[bounds[:-1]],
            "n": np.diff(bounds),
            "toxic": toxic,
        }
        return pa.record_batch(columns)

    def log_likelihood(n: Column, toxic: Column) -> Column:
        return sum(zeroifnull(k * log(try_divide(k, n))) for k in (toxic, n - toxic))

    n_docs, n_toxic = map(
        lit, sample.agg(count("*"), zeroifnull(F.sum("toxic"))).first()
    )
    counts = map_chunks(
        sample, "text", count_features, "feature bigint, n bigint, toxic bigint"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    n, toxic = col("n"), col("toxic")
    split_log_likelihood = log_likelihood(n, toxic) + log_likelihood(
        n_docs - n, n_toxic - toxic
    )
    evidence = (split_log_likelihood - log_likelihood(n_docs, n_toxic)).alias(
        "evidence"
    )
    candidates = counts.filter(
        (toxic > 1) & (toxic * (n_docs - n_toxic) > 2 * (n - toxic) * n_toxic)
    )
    return candidates.select("feature", evidence).filter(
        col("evidence") >= min_evidence
    )


def _select_features(
    candidates: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features whose evidence is at least their L1 penalty, and those penalties."""
    # With many features, some pass screening by chance, so weaker evidence gets a larger penalty.
    max_evidence = candidates.agg(F.max("evidence")).first()[0] or 0.0
    l1_penalty = config.sparsity * (max_evidence / col("evidence")) ** 2
    selected = candidates.filter(l1_penalty <= col("evidence")).select(
        "feature", l1_penalty.alias("price")
    )
    check_broadcast_size(16 * selected.count())
    features, l1_penalties = (
        column.to_numpy() for column in selected.toArrow().sort_by("feature").columns
    )
    return features.view(np.uint64), l1_penalties


def _encode_windows(
    sample: DataFrame, features: np.ndarray, config: TrainingConfig
) -> DataFrame:
    """Encode the windows of each text, its identity-term sentences and their counterfactuals."""

    def encode_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        texts = utf8_texts(chunk["text"])
        encoded = chunk.select(["doc_id", "toxic"])
        versions = [texts, *zip(*map(config.counterfactual, texts), strict=True)]
        for name, version in zip(_VERSIONS, versions, strict=True):
            windows = _WindowMatrix.of(version, index, config.window_words)
            encoded = encoded.append_column(name, windows.lists)
        return encoded

    index = HashIndex(features)
    entry_ddl = ", ".join(f"{name}: int" for name in _ENTRY)
    versions_ddl = ", ".join(f"{name} array<struct<{entry_ddl}>>" for name in _VERSIONS)
    return map_chunks(
        sample, "text", encode_chunk, f"doc_id bigint, toxic int, {versions_ddl}"
    )


def _select_most_toxic_windows(
    encoded: DataFrame, weight_history: Sequence[np.ndarray]
) -> DataFrame:
    """For each version of each text, keep the highest-scoring window under each weight vector."""

    def select_windows(batches: Batches) -> Batches:
        for batch in batches:
            selected = batch.select(["doc_id", "toxic"])
            for name in _VERSIONS:
                windows = _WindowMatrix(batch[name])
                rows = np.concatenate(
                    [windows.worst(weights)[1] for weights in weight_history]
                )
                selected = selected.append_column(name, windows.only(rows))
            yield selected

    return map_batches(encoded, select_windows, encoded.schema)


class _Objective:
    """Weighted log loss plus the L1 and counterfactual penalties, over ``[*weights, bias]``."""

    def __init__(
        self,
        encoded: pa.Table,
        class_weights: np.ndarray,
        l1_penalties: np.ndarray,
        pairing: float,
    ):
        self._labels = labels = encoded["toxic"].to_numpy()
        self._importance = sample_weights = class_weights[labels] / class_weights.min()
        self._versions = [
            _WindowMatrix(encoded[name].combine_chunks()) for name in _VERSIONS
        ]
        self._pairing = pairing * sample_weights
        self._prices = l1_penalties
        prior_odds = (sample_weights @ labels + 1) / (sample_weights @ (1 - labels) + 1)
        self.start = np.append(np.zeros(len(l1_penalties)), np.log(prior_odds))

    def at(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the objective value and its gradient at ``params``."""
        weights, bias = params[:-1], params[-1]
        (whole, named, swapped), rows = zip(
            *(matrix.worst(weights) for matrix in self._versions)
        )
        logits = whole + bias
        logit_diffs = named - swapped
        loss = self._importance @ (np.logaddexp(0, logits) - self._labels * logits)
        errors = self._importance * (_sigmoid(logits) - self._labels)
        text_grads = (
            errors,
            2 * self._pairing * logit_diffs,
            -2 * self._pairing * logit_diffs,
        )
        grad = sum(
            v.slope(r, g, len(weights))
            for v, r, g in zip(self._versions, rows, text_grads)
        )
        penalties = self._prices @ weights + self._pairing @ logit_diffs**2
        return loss + penalties, np.append(grad + self._prices, errors.sum())


def _fit_adam(objective: _Objective, n_steps: int) -> tuple[np.ndarray, float]:
    """Run Adam with non-negative weights and return the lowest-loss weights and bias seen."""
    best_params = params = objective.start
    best_loss, (moment1, moment2) = np.inf, np.zeros((2, len(params)))
    for step in range(1, n_steps + 1):
        loss, grad = objective.at(params)
        if loss < best_loss:
            best_loss, best_params = loss, params
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params = params - 0.3 * (1 - step / n_steps) * direction
        np.maximum(params[:-1], 0, out=params[:-1])
    return best_params[:-1], float(best_params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
