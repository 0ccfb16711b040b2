"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Only toxic examples need a label. The unlabelled texts hold an unknown mix, so
treating them as clean would teach the model to miss what they share with the
toxic ones. The non-negative positive-unlabelled estimator corrects for that
with the share of toxic texts (the class prior): the clean part of the risk is
the risk over unlabelled text minus the prior's part of it, and is kept from
falling below zero.

The model is linear over hashed words and word beginnings. It is trained in
NumPy on a bounded sample; scoring covers every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoflow.llm.texts import TextBlock, letters, lower_latin, span_hashes, with_columns_from_text

FEATURE_BITS = 20
#: Bytes of a word's beginning that make a feature of their own, so inflected forms count together.
STEM_BYTES = 6
#: Most toxic and most unlabelled texts that a model is trained on.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 4_000, 12_000
#: Most features with a weight: those that tell toxic texts most clearly and often.
FEATURES = 4_096
#: A feature needs this share of the toxic sample, and this estimated share of toxic texts among those that have it.
MIN_SUPPORT, MIN_TOXIC_SHARE = 0.015, 0.5
THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, as parallel arrays of row and feature."""
    data = lower_latin(block.data)
    starts, ends = block.runs(letters(data))
    rows = block.owner(starts).astype(np.uint64) << np.uint64(FEATURE_BITS)
    words, stems = (span_hashes(data, starts, e) >> np.uint64(64 - FEATURE_BITS)
                    for e in (ends, np.minimum(ends, starts + STEM_BYTES)))
    found = np.unique(np.concatenate([rows | words, rows | stems]))
    return (found >> np.uint64(FEATURE_BITS)).astype(np.int64), (found & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


def _sampled(df: DataFrame, key: str, most: int, rows: int) -> DataFrame:
    """A fixed pseudo-random choice of about ``most`` of ``rows`` rows."""
    return df if rows <= most else df.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) < int(most / rows * (1 << 30)))


def fit_toxicity(texts: DataFrame, toxic: DataFrame, prior: float, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Train on ``texts``, of which the rows named in ``toxic`` are confirmed toxic and the rest are unlabelled.

    ``prior`` is the share of toxic texts among all. At most ``TOXIC_SAMPLE``
    toxic and about ``UNLABELLED_SAMPLE`` unlabelled texts are used, chosen by a
    hash of the key. Without toxic texts every score is the prior.
    """
    toxic = toxic.select(key).where(F.col(key).isNotNull()).distinct()
    toxic = _sampled(toxic, key, TOXIC_SAMPLE, toxic.count()).withColumn("_toxic", F.lit(True))
    pool = _sampled(texts, key, UNLABELLED_SAMPLE, texts.count()).select(key).withColumn("_pool", F.lit(True))
    # Both samples are bounded, so they can be broadcast.
    chosen = F.broadcast(toxic.join(pool.distinct(), key, "full"))
    rows = texts.select(key, text).join(chosen, key)

    def make():
        def compute(block: TextBlock) -> list:
            row, feature = text_features(block)
            return [np.split(feature, np.searchsorted(row, np.arange(1, len(block.rows))))]

        return compute

    sample = with_columns_from_text(rows, text, "features array<int>", make, keep_text=False).select(
        "_toxic", "_pool", "features").toArrow()
    lists = [np.asarray(x, np.int64) for x in sample["features"].to_numpy()]
    is_toxic, in_pool = (np.array(sample[c].fill_null(False).to_pylist(), bool) for c in ("_toxic", "_pool"))
    prior = float(np.clip(prior, 1e-4, 1 - 1e-4))
    if not is_toxic.any() or not in_pool.any():
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    return fit_non_negative_pu(lists, is_toxic, in_pool, prior)


def fit_non_negative_pu(lists: list[np.ndarray], positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                        steps: int = 800, rate: float = 0.05, decay: float = 2e-5) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled logistic risk by Adam.

    A text may be both: a confirmed example that also belongs to the unlabelled sample.
    """
    row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    column = np.concatenate(lists)
    n_pos, n_all = positive.sum(), unlabelled.sum()
    size = 1 << FEATURE_BITS
    in_pos = np.bincount(column[positive[row]], minlength=size)
    in_all = np.bincount(column[unlabelled[row]], minlength=size)
    # The share of a feature's texts that are toxic, as the two samples and the prior put it.
    toxic_share = prior * in_pos / n_pos / ((in_all + 1) / n_all)
    lift = np.where((in_pos >= max(2, MIN_SUPPORT * n_pos)) & (toxic_share >= MIN_TOXIC_SHARE), in_pos * toxic_share, 0)
    features = np.sort(np.argsort(-lift, kind="stable")[:min(FEATURES, int((lift > 0).sum()))])
    place = np.full(size, -1)
    place[features] = np.arange(len(features))
    used = place[column] >= 0
    row, column = row[used], place[column[used]]
    # Each text's part in the mean over the toxic and over the unlabelled sample.
    share_pos, share_all = positive / n_pos, unlabelled / n_all
    w = np.zeros(len(features) + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        score = np.bincount(row, w[column], len(lists)) + w[-1]
        p = 1 / (1 + np.exp(-score))
        as_clean = np.logaddexp(0, score)
        clean_part = (share_all - prior * share_pos) @ as_clean
        slope = (share_all - prior * share_pos) * p
        # Below zero the estimate is overfitted: step back along it instead.
        slope = -slope if clean_part < 0 else slope - prior * share_pos * (1 - p)
        grad = np.append(np.bincount(column, slope[row], len(features)), slope.sum())
        grad[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    # The correction leaves the scores' level loose; set it so that the unlabelled texts average the prior.
    raw, low, high = np.bincount(row, w[column], len(lists))[unlabelled], -50.0, 50.0
    for _ in range(60):
        bias = (low + high) / 2
        low, high = (low, bias) if np.mean(1 / (1 + np.exp(-raw - bias))) > prior else (bias, high)
    return ToxicityModel(features, w[:-1], bias)


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score",
                   keep_text: bool = True) -> DataFrame:
    """Add each text's probability of being toxic. Null and empty texts get that of a text without known words."""

    def make():
        table = np.zeros(1 << FEATURE_BITS)
        table[model.features] = model.weights

        def compute(block: TextBlock) -> list:
            row, feature = text_features(block)
            total = np.bincount(row, table[feature], len(block.rows)) + model.bias
            return [1 / (1 + np.exp(-total))]

        return compute

    return with_columns_from_text(df, text, f"{score} double", make, keep_text)


def is_held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of all rows, whose labels are kept for measuring a model."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def fit_from_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the documents and labels outside the held-out quarter; the labels also give the prior."""
    known = labels.where(~is_held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    return fit_toxicity(documents.where(~is_held_out()), known.where("toxic = 1"), share)
