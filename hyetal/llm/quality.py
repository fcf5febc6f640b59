"""A weakly supervised document quality classifier that needs no manual labels.

1. Heuristic labellers vote on every document, and Spark counts each vote pattern.
2. Expectation-maximisation on those counts estimates each labeller's accuracy.
3. The posteriors serve as soft labels for a bounded sample, used to fit a logistic regression over
   hashed features. This model can also score texts on which the labellers abstain.
4. The model scores every document without a shuffle.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from hyetal.llm.batches import apply_batched, concat_ranges
from hyetal.llm.label_model import LabelModel, sigmoid
from hyetal.llm.labellers import LABELLERS, Labeller, TextProfile
from hyetal.llm.tables import sanitize_text

# Maximum training sample size for the scorer. The label model always uses the full corpus.
SAMPLE_SIZE = 20_000
DIMENSIONS = 1 << 14
THRESHOLD = 0.5
# With three possible votes per labeller, this caps the vote patterns at about half a million.
MAX_LABELLERS = 12

_LONG_RUN = re.compile(r"(.)\1{3,}")
# Added to the word count when computing frequencies, so a few unusual words cannot dominate a score.
_SMOOTHING_WORDS = 10
_EPOCHS = 5
_MIN_STEPS = 2000
_BATCH = 64
_LEARNING_RATE = 20.0
_PENALTY = 1e-5


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted label model and the logistic regression trained on its soft labels."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. Null or blank text scores 0."""
        weights, bias = self.weights, self.bias

        def compute_logit(text: str) -> float:
            indices, values = extract_features(TextProfile(text))
            return bias + weights[indices] @ values if len(indices) else -np.inf

        def kernel(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(np.array([compute_logit(text) for text in texts.to_pylist()]))
            )

        return apply_batched(lambda: kernel, "DOUBLE", sanitize_text(text))


def fit_classifier(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_size: int = SAMPLE_SIZE,
) -> QualityClassifier:
    """Fit a classifier on unlabelled ``docs``. Vote counts include duplicate rows.

    Sampling uses a hash of id and text, so the result does not depend on partitioning.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"Give between 1 and {MAX_LABELLERS} labellers.")
    votes_df = docs.select(_votes_column(labellers).alias("votes"))
    patterns = votes_df.groupBy("votes").count().toArrow().sort_by("votes")
    counts = patterns["count"].to_numpy()
    label_model = LabelModel.fit(_vote_matrix(patterns, labellers), counts)

    sample_key = xxhash64("doc_id", "text") / 2.0**64 + 0.5
    sampled_df = docs.select(sample_key.alias("lot"), "text")
    sampled_df = sampled_df.filter(
        col("lot") <= sample_size / max(1, int(counts.sum()))
    )
    examples_df = sampled_df.select(
        "lot", _training_example_column(labellers).alias("example")
    ).select("lot", "example.*")
    sample = (
        examples_df.dropDuplicates(["lot"])
        .toArrow()
        .sort_by("lot")
        .slice(0, sample_size)
    )
    targets = label_model.posterior(_vote_matrix(sample, labellers))
    return QualityClassifier(
        label_model, *_fit_scorer(sample, targets, label_model.good_share)
    )


def classify(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each row's ``doc_id``, a ``quality`` score from 0 to 1 and a ``keep`` flag.

    ``keep`` is true when ``quality >= threshold``. Duplicate rows and null ids are preserved.
    """
    scored_df = docs.select("doc_id", fit_classifier(docs).score().alias("quality"))
    return scored_df.withColumn("keep", col("quality") >= threshold)


def drop_low_quality(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Filter to the rows that ``classify`` flags as ``keep``, preserving all columns."""
    return docs.filter(fit_classifier(docs).score() >= threshold)


def extract_features(profile: TextProfile) -> tuple[np.ndarray, np.ndarray]:
    """Build a hashed sparse vector of word shape, short word and consecutive repeat frequencies."""
    feature_counts = Counter(word for word in profile.words if len(word) <= 3)
    for shape, count in profile.shapes.items():
        feature_counts["shape " + _LONG_RUN.sub(r"\1\1\1", shape)] += count
        feature_counts["ending " + shape[-2:]] += count
    if profile.stutters:
        feature_counts["same as the word before"] = profile.stutters
    hashes = np.array(
        [crc32(name.encode()) % DIMENSIONS for name in feature_counts], np.int16
    )
    indices, inverse = np.unique(hashes, return_inverse=True)
    counts = np.bincount(inverse, list(feature_counts.values()), len(indices))
    return indices, (counts / (len(profile.words) + _SMOOTHING_WORDS)).astype(
        np.float32
    )


def _encode_votes(profile: TextProfile, labellers: Sequence[Labeller]) -> bytes:
    return np.int8([labeller.vote(profile) for labeller in labellers]).tobytes()


def _vote_matrix(table: pa.Table, labellers: Sequence[Labeller]) -> np.ndarray:
    return np.frombuffer(b"".join(table["votes"].to_pylist()), np.int8).reshape(
        -1, len(labellers)
    )


def _votes_column(labellers: Sequence[Labeller]) -> Column:
    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_encode_votes(TextProfile(text), labellers) for text in texts.to_pylist()]
        )

    return apply_batched(lambda: kernel, "BINARY", sanitize_text())


def _training_example_column(labellers: Sequence[Labeller]) -> Column:
    def kernel(texts: pa.Array) -> pa.Array:
        profiles = map(TextProfile, texts.to_pylist())
        columns = zip(
            *[(_encode_votes(p, labellers), *extract_features(p)) for p in profiles],
            strict=True,
        )
        return pa.StructArray.from_arrays(
            map(pa.array, columns), ["votes", "slots", "shares"]
        )

    schema = "votes BINARY, slots ARRAY<SMALLINT>, shares ARRAY<FLOAT>"
    return apply_batched(lambda: kernel, schema, sanitize_text())


def _fit_scorer(
    sample: pa.Table, targets: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels with SGD, initialising the bias from the prior."""
    weights = np.zeros(DIMENSIONS)
    bias = float(np.log(prior / (1 - prior)))
    if not len(targets):
        return weights, bias
    index_lists = sample["slots"].combine_chunks()
    indices = index_lists.flatten().to_numpy()
    values = sample["shares"].combine_chunks().flatten()
    values = values.to_numpy()
    offsets = index_lists.offsets.to_numpy()

    steps = max(_MIN_STEPS, _EPOCHS * len(targets) // _BATCH)
    batches = np.random.default_rng(0).integers(len(targets), size=(steps, _BATCH))
    for lr_scale, rows in zip(np.linspace(1, 0, steps), batches, strict=True):
        lengths = offsets[rows + 1] - offsets[rows]
        entries = concat_ranges(offsets[rows], lengths)
        entry_rows = np.repeat(np.arange(_BATCH), lengths)
        logits = bias + np.bincount(
            entry_rows, weights[indices[entries]] * values[entries], _BATCH
        )
        errors = (sigmoid(logits) - targets[rows]) / _BATCH
        gradient = np.bincount(
            indices[entries], errors[entry_rows] * values[entries], DIMENSIONS
        )
        weights -= lr_scale * _LEARNING_RATE * (gradient + _PENALTY * weights)
        bias -= lr_scale * errors.sum()
    return weights, bias
