"""A naive Bayes SVM (NBSVM) text quality classifier (Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Shapes capture all-caps
text, symbol sequences and repeated words in any language. Each binary feature is scaled by its
log-count ratio between the two classes, and the vector is L2-normalised. A linear model with hinge
loss is fitted by dual coordinate descent (Hsieh et al., 2008), and logistic calibration converts
margins to scores.

A score depends only on the text. A null or empty text has no n-grams, so its margin is the bias.
Every row is scored, regardless of its id. Without usable labels, all scores are 0.5.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, pmod, xxhash64

from ebbline.errors import ConvergenceError
from ebbline.llm.learning import (
    MAX_PASSES,
    clean_labels,
    fit_logistic,
    sample_labelled_docs,
)
from ebbline.llm.tables import select_id_and_text, store
from ebbline.llm.words import Words, combine_hashes, pieces, window_hashes
from ebbline.operators.skew import lookup

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_NGRAMS = 8_000_000

_FEATURE_BITS = 19
_FEATURES = 1 << _FEATURE_BITS
_WORD_NGRAMS, _SHAPE_NGRAMS = (1, 2), (1, 2, 4)

_CALIBRATION_FOLDS = 5
_SMOOTHING = 1.0
_TOLERANCE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Fixed-size log-count ``ratios`` and ``weights``, with the bias and calibration parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature index) pairs as two arrays, sorted by text index."""
    words = Words(texts)
    hashes = words.hashes()
    doc_indices = words.owners()
    remaining = words.remaining()
    byte_classes = _build_byte_classes()
    first, last = words.outer_bytes()
    is_repeat = np.zeros(len(hashes), np.uint64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (remaining[:-1] > 1)
    shapes = combine_hashes(byte_classes[first] << 8 | byte_classes[last], is_repeat)
    entry_arrays = []
    for symbols, lengths in ((hashes, _WORD_NGRAMS), (shapes, _SHAPE_NGRAMS)):
        for length in lengths:
            features = (window_hashes(symbols, length) >> 64 - _FEATURE_BITS).view(
                np.int64
            )
            entry_arrays.append(
                (doc_indices << _FEATURE_BITS | features)[remaining >= length]
            )
    entries = np.sort(np.concatenate(entry_arrays))
    entries = entries[np.diff(entries, prepend=-1) > 0]
    return entries >> _FEATURE_BITS, entries & _FEATURES - 1


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_rows: int = MAX_TRAINING_ROWS,
    max_ngrams: int = MAX_TRAINING_NGRAMS,
) -> QualityModel:
    """Fit a model to ``labels``, which has a ``doc_id`` and a ``label`` that is 1 for good texts.

    One fifth of the labels is held out for calibration. Log-count ratios use all remaining labels.
    The SVM, with hinge loss weighted by ``cost``, is trained on a sample of those texts, capped by
    ``max_rows`` and ``max_ngrams``. Texts are never truncated.
    """
    labels = store(clean_labels(labels), "labels")
    is_held_out = pmod(xxhash64("doc_id", lit("aside")), _CALIBRATION_FOLDS) == 0
    ratios = _log_count_ratios(docs, labels.filter(~is_held_out))
    rows, train_labels = _collect_features(
        sample_labelled_docs(docs, labels.filter(~is_held_out), max_rows), max_ngrams
    )
    model = QualityModel(
        ratios, *dual_coordinate_descent(rows, train_labels, ratios, cost)
    )
    held_out = _with_margins(
        sample_labelled_docs(docs, labels.filter(is_held_out), max_rows), model
    )
    scored = held_out.toArrow().sort_by(
        [("doc_id", "ascending"), ("margin", "ascending")]
    )
    margins = np.arange(len(scored)), scored["margin"].to_numpy()
    slopes, shift = fit_logistic(
        [margins], scored["label"].to_numpy(), [3.0], 0.0, penalty=0.1
    )
    return replace(model, slope=float(slopes[0]), shift=shift)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, quality ``score`` from 0 to 1, and signed ``margin``."""
    score = 1 / (1 + exp(-(model.slope * col("margin") + model.shift)))
    return _with_margins(select_id_and_text(docs), model).select(
        "doc_id", score.alias("score"), "margin"
    )


def dual_coordinate_descent(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    max_passes: int = MAX_PASSES,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM and return its weights and bias.

    Minimises half the squared norm of the weights and bias plus ``cost`` times the total hinge
    loss. Each row lists feature indices, whose values are their L2-normalised ratios. Raises
    ``ConvergenceError`` if the solver does not converge within ``max_passes``.
    """
    signs = np.where(labels > 0, 1.0, -1.0)
    norms = np.array([np.linalg.norm(ratios[row]) for row in rows])
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        violation = 0.0
        for i in rng.permutation(len(rows)):
            row, has_features = rows[i], norms[i] > 0
            values = ratios[row] / (norms[i] if has_features else 1)
            gradient = signs[i] * (weights[row] @ values + bias) - 1
            dual = min(max(duals[i] - gradient / (1 + has_features), 0), cost)
            if dual != duals[i]:
                violation = max(violation, abs(gradient))
                step, duals[i] = (dual - duals[i]) * signs[i], dual
                weights[row] += step * values
                bias += step
        if violation < _TOLERANCE:
            return weights, float(bias)
    raise ConvergenceError(
        f"the hinge loss is not at its minimum after {max_passes} passes"
    )


def _build_byte_classes() -> np.ndarray:
    """Build a lookup table that groups bytes into uppercase, lowercase and digit classes.

    Non-ASCII bytes count as lowercase. All other bytes map to themselves.
    """
    byte_classes = np.arange(256, dtype=np.uint64)
    for first, last in ((b"A", b"Z"), (b"a", b"z"), (b"0", b"9")):
        byte_classes[ord(first) : ord(last) + 1] = ord(first)
    byte_classes[0x80:] = ord("a")
    return byte_classes


def _log_count_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _FEATURES, np.int64)
        for chunk in pieces(batches):
            doc_indices, features = ngram_features(chunk["text"])
            np.add.at(counts, 2 * features + chunk["label"].to_numpy()[doc_indices], 1)
        bad, good = counts.reshape(-1, 2).T
        seen = np.flatnonzero(bad + good)
        yield pa.record_batch({"feature": seen, "bad": bad[seen], "good": good[seen]})

    totals = (
        lookup(
            select_id_and_text(docs), labels, ["doc_id"], "inner", spread_by="doc_id"
        )
        .mapInArrow(count_features, "feature bigint, bad bigint, good bigint")
        .groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    bad = totals["bad"].to_numpy()
    good = totals["good"].to_numpy()
    ratios = np.zeros(_FEATURES)
    if bad.any() and good.any():
        # Smooth in proportion to class size so rare n-grams do not favour the minority class.
        smoothing = _SMOOTHING / min(bad.sum(), good.sum())
        odds = (good / good.sum() + smoothing) / (bad / bad.sum() + smoothing)
        ratios[totals["feature"].to_numpy()] = np.log(odds)
    return ratios


def _collect_features(
    sample: DataFrame, max_ngrams: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect features and labels of sampled texts, up to a total of ``max_ngrams`` n-grams."""

    def featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            doc_indices, features = ngram_features(chunk["text"])
            offsets = np.searchsorted(doc_indices, np.arange(len(chunk) + 1)).astype(
                np.int32
            )
            feature_lists = pa.ListArray.from_arrays(offsets, features.astype(np.int32))
            columns = [chunk["lot"], chunk["label"], np.diff(offsets), feature_lists]
            yield pa.record_batch(columns, ["lot", "label", "size", "features"])

    hashed = sample.withColumn("lot", xxhash64("doc_id", "text"))
    schema = "lot bigint, label int, size int, features array<int>"
    featurised = store(hashed.mapInArrow(featurise, schema), "ngrams")
    sizes = (
        featurised.groupBy("lot")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by("lot")
    )
    cutoff = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), max_ngrams, side="right"
    )
    if cutoff < len(sizes):
        featurised = featurised.filter(col("lot") < sizes["lot"][cutoff].as_py())
    table = featurised.toArrow()
    order = np.argsort(table["lot"].to_numpy())
    return [table["features"][i].values.to_numpy() for i in order], table[
        "label"
    ].to_numpy()[order]


def _with_margins(df: DataFrame, model: QualityModel) -> DataFrame:
    """Replace the ``text`` column with the model's ``margin``."""
    vectors = df.sparkSession.sparkContext.broadcast(
        (model.ratios * model.weights, model.ratios**2)
    )
    bias = model.bias

    def compute_margins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            doc_indices, features = ngram_features(chunk["text"])
            sums, squares = (
                np.bincount(doc_indices, v[features], len(chunk)) for v in vectors.value
            )
            margins = bias + sums / np.sqrt(np.where(squares > 0, squares, 1))
            yield chunk.drop_columns("text").append_column("margin", pa.array(margins))

    return df.mapInArrow(
        compute_margins, df.drop("text").withColumn("margin", lit(0.0)).schema
    )
