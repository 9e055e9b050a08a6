"""Document quality classification with co-training (Blum and Mitchell, 1998).

One classifier uses content features and the other uses metadata features. In each round, both score all unlabelled
documents, and each one's most confident predictions become pseudo-labels for the other. Each view is calibrated on
out-of-fold predictions for labelled documents, and a final model combines the two calibrated views.

Texts are scanned once and staged as compact feature vectors. Only bounded samples of these are collected to the driver.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    MAX_BROADCAST_BYTES,
    deduplicate_by,
    exclude_documents,
)
from gatelag.llm.logistic import Logistic, sigmoid
from gatelag.llm.quality_views import VIEWS, view_to_matrix, extract_feature_views
from gatelag.operators.lookup import broadcast_if_small, null_safe_join
from gatelag.workspace import materialize_compacted, staged

_N_FOLDS = 3
_VIEW_PENALTY, _CALIBRATION_PENALTY = 0.01, 0.1


@dataclass(frozen=True)
class CoTrainingSettings:
    """Training limits and the minimum score for keeping a document.

    Training uses a hash-based sample of at most ``max_labelled`` labelled documents and runs for ``exchanges`` rounds.
    In round ``n``, each view pseudo-labels at most ``n * pseudo_labels`` documents per class for the other view, all
    with a confidence of at least ``min_confidence``.
    """

    max_labelled: int = 10_000
    exchanges: int = 3
    pseudo_labels: int = 500
    min_confidence: float = 0.9
    keep_from: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, the model combining them, and the pseudo-label count in each view's last fit."""

    views: Mapping[str, Logistic]
    combination: Logistic
    n_pseudo_labels: Mapping[str, int]


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Co-train on ``documents`` (with ``source``, ``lang``, ``n_chars``) and ``labels`` (``quality`` 0 or 1 by ID).

    Returns each row's ``doc_id``, ``text_hash``, probabilities of high quality (``content_score``, ``metadata_score``
    and the combined ``score``) and a ``kept`` flag. Labelled documents are scored too, and texts are never truncated.

    Texts that are null or have no words score 0 and are excluded from training. Null metadata is a separate category.
    Null labels are ignored; multiple labels for an ID are resolved by majority vote, and ties are left unlabelled.
    If there are no usable labels, every document with words scores 0.5. IDs may be null or duplicated, and empty
    input returns no rows.
    """
    with staged(extract_feature_views(documents), "page-views") as features:
        scores = materialize_compacted(
            apply_model(features, co_train(features, labels, settings))
        )
    return scores.withColumn("kept", F.col("score") >= settings.keep_from)


def remove_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all their columns."""
    return exclude_documents(
        documents, score_quality(documents, labels, settings).filter(~F.col("kept"))
    )


def co_train(
    features: DataFrame, labels: DataFrame, settings: CoTrainingSettings
) -> QualityModel | None:
    """Train on staged ``extract_feature_views`` output. Return ``None`` if no document with words has a label."""
    features = features.filter("has_words")
    votes = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.avg("quality").alias("vote")
    )
    majority_labels = votes.filter(F.col("vote") != 0.5).select(
        "doc_id", (F.col("vote") > 0.5).alias("label")
    )
    ground_truth = broadcast_if_small(majority_labels, MAX_BROADCAST_BYTES)
    shuffled_keys = (
        features.select(*DOC_KEY)
        .join(ground_truth, "doc_id")
        .distinct()
        .orderBy(F.xxhash64(*DOC_KEY), *DOC_KEY)
    )
    labelled = _collect_training_views(
        features,
        shuffled_keys.limit(settings.max_labelled).withColumn("teacher", F.lit("")),
    )
    if not labelled.num_rows:
        return None

    model = _fit_quality_model(labelled, labelled.slice(0, 0))
    for round_number in range(1, settings.exchanges + 1):
        unlabelled = materialize_compacted(
            apply_model(features, model).join(ground_truth, "doc_id", "left_anti")
        )
        pseudo_labels = [
            _select_most_confident(
                unlabelled,
                view,
                label,
                round_number * settings.pseudo_labels,
                settings.min_confidence,
            )
            for view in VIEWS
            for label in (False, True)
        ]
        model = _fit_quality_model(
            labelled,
            _collect_training_views(features, reduce(DataFrame.union, pseudo_labels)),
        )
    return model


def apply_model(features: DataFrame, model: QualityModel | None) -> DataFrame:
    """Return the key, per-view scores and combined ``score`` for each row from ``extract_feature_views``."""
    score_columns = [*(f"{view}_score" for view in VIEWS), "score"]

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            log_odds = np.zeros((len(score_columns), len(batch)))
            if model:
                log_odds[:-1] = [
                    model.views[view].log_odds(view_to_matrix(batch[view]))
                    for view in VIEWS
                ]
                log_odds[-1] = model.combination.log_odds(log_odds[:-1].T)
            probabilities = sigmoid(log_odds).round(12) * batch["has_words"].to_numpy(
                zero_copy_only=False
            )
            yield pa.record_batch(
                {name: batch[name] for name in DOC_KEY}
                | dict(zip(score_columns, probabilities))
            )

    return features.mapInArrow(
        score_batches,
        ", ".join([DOC_KEY_SCHEMA, *(f"{name} double" for name in score_columns)]),
    )


def _select_most_confident(
    scores: DataFrame, view: str, label: bool, max_rows: int, min_confidence: float
) -> DataFrame:
    """Select the documents, across the whole corpus, for which ``view`` predicts ``label`` most confidently."""
    confidence = F.col(f"{view}_score") if label else 1 - F.col(f"{view}_score")
    ranked = scores.filter(confidence >= min_confidence).orderBy(
        confidence.desc(), *DOC_KEY
    )
    return ranked.limit(max_rows).select(
        *DOC_KEY, F.lit(label).alias("label"), F.lit(view).alias("teacher")
    )


def _collect_training_views(features: DataFrame, labelled_keys: DataFrame) -> pa.Table:
    """Collect the features, ``label`` and ``teacher`` for a bounded set of keys, deduplicated and sorted."""
    examples = deduplicate_by(
        null_safe_join(features, F.broadcast(labelled_keys), DOC_KEY),
        *DOC_KEY,
        "teacher",
    ).toArrow()
    return examples.sort_by([(name, "ascending") for name in (*DOC_KEY, "teacher")])


def _fit_quality_model(labelled: pa.Table, pseudo_labelled: pa.Table) -> QualityModel:
    """Fit each view on the true labels and the other view's pseudo-labels, then calibrate and combine the views.

    Calibration and combination use out-of-fold predictions and true labels only. Folds are assigned by text hash so
    that duplicate texts cannot leak between training and validation folds.
    """
    true_labels = labelled["label"].to_numpy()
    view_models = {}
    calibrated_log_odds = []
    n_pseudo_labels = {}
    for view in VIEWS:
        examples = pa.concat_tables(
            [labelled, pseudo_labelled.filter(pc.field("teacher") != view)]
        )
        features, labels = view_to_matrix(examples[view]), examples["label"].to_numpy()
        folds = examples["text_hash"].to_numpy() % _N_FOLDS
        fold_models = [
            Logistic.fit(features[folds != fold], labels[folds != fold], _VIEW_PENALTY)
            for fold in range(_N_FOLDS)
        ]
        out_of_fold = np.choose(
            folds[: len(true_labels)],
            [model.log_odds(features[: len(true_labels)]) for model in fold_models],
        )
        calibration = Logistic.fit(
            out_of_fold[:, None], true_labels, _CALIBRATION_PENALTY
        )
        mean_model = Logistic(
            np.mean([m.weights for m in fold_models], axis=0),
            float(np.mean([m.bias for m in fold_models])),
        )
        view_models[view], n_pseudo_labels[view] = mean_model.followed_by(
            calibration
        ), len(labels) - len(true_labels)
        calibrated_log_odds.append(calibration.log_odds(out_of_fold[:, None]))
    return QualityModel(
        view_models,
        Logistic.fit(
            np.column_stack(calibrated_log_odds), true_labels, _CALIBRATION_PENALTY
        ),
        n_pseudo_labels,
    )
