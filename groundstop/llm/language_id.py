"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed byte n-grams. The SVM for
two similar languages is trained on only that pair, so it learns the features that distinguish them.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, create_map, lit, when

from groundstop.llm.arrays import Ragged, slice_by_size
from groundstop.llm.frames import map_batches, map_groups, row_hash, to_arrow_table
from groundstop.operators.tuning import broadcast_if_small

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# ISO 639-1 codes by language family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}

_FEATURE_BITS = 12
_FEATURES = 2**_FEATURE_BITS
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EPOCHS, _PENALTY = 12, 4.0

# Sigmoid slope. A text exactly on an SVM's margin gets a confidence of 0.98.
_SHARPNESS = 4.0

_EXAMPLES_SCHEMA = pa.schema(
    {"lang": pa.string(), "draw": pa.int64(), "features": pa.binary()}
)
_SVM_WEIGHTS_SCHEMA = pa.schema({"machine": pa.int64(), "weights": pa.binary()})


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A linear classifier over ``sides`` classes, with one row of ``weights`` per class pair."""

    sides: int
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its lowest pairwise confidence (the tiebreaker)."""
        margins = np.full((len(features), self.sides, self.sides), np.inf)
        i, j = np.triu_indices(self.sides, 1)
        margins[:, i, j] = features @ self.weights.T
        margins[:, j, i] = -margins[:, i, j]
        confidence = 0.5 + 0.5 * np.tanh(_SHARPNESS / 2 * margins.min(axis=2))
        predictions = ((margins > 0).sum(axis=2) + confidence).argmax(axis=1)
        return predictions, confidence[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages grouped by family, with between-family and within-family classifiers."""

    families: list[list[str]]
    between: OneVsOneClassifier
    within: list[OneVsOneClassifier]

    def predict(self, text: Column) -> Column:
        """Classify the full text and return a struct of ``lang`` and a ``score`` from 0 to 1.

        Returns ``und`` and 0 if the text is null or has no letters, or if the model is empty.
        Exact ties are broken alphabetically.
        """

        @arrow_udf("lang string, score double")
        def predicted(texts: pa.Array) -> pa.Array:
            langs = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            for rows, features in _extract_features(texts) if self.families else ():
                langs[rows], scores[rows] = self._classify(features)
            is_null = texts.is_null().to_numpy(zero_copy_only=False)
            langs[is_null], scores[is_null] = UNDETERMINED, 0
            columns = [pa.array(langs, pa.string()), scores]
            return pa.StructArray.from_arrays(columns, names=["lang", "score"])

        return predicted(when(_has_letter(text), text))

    def _classify(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        families, scores = self.between.decide(features)
        langs = np.empty(len(features), object)
        for family in np.unique(families):
            rows = np.flatnonzero(families == family)
            predictions, confidence = self.within[family].decide(features[rows])
            langs[rows] = np.array(self.families[family], object)[predictions]
            scores[rows] *= confidence
        return langs, scores


def train_language_model(
    docs: DataFrame,
    per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, sampling up to ``per_language`` rows per language.

    Rows are sampled by a hash of ``doc_id`` and text, so input order does not matter. Rows with a
    null ``lang`` or no letters are dropped, rows are not deduplicated, and other columns are
    ignored. Languages missing from ``families`` are grouped into one additional family.
    """
    labelled = docs.select(col("lang").cast("string"), "text", row_hash().alias("draw"))
    labelled = labelled.where(col("lang").isNotNull() & _has_letter(col("text")))
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    family_by_lang = {
        lang: family for family, langs in families.items() for lang in langs
    }
    langs_by_family: dict[str | None, list[str]] = {}
    for lang in sorted(counts):
        langs_by_family.setdefault(family_by_lang.get(lang), []).append(lang)
    class_sets = [
        list(langs_by_family.values()),
        *([[lang] for lang in langs] for langs in langs_by_family.values()),
    ]
    class_pairs = [list(combinations(classes, 2)) for classes in class_sets]
    weights = np.zeros((0, _FEATURES))
    if len(counts) > 1:
        weights = _fit_svms(
            _sample_examples(labelled, counts, per_language), sum(class_pairs, [])
        )
    classifier_weights = np.split(weights, np.cumsum([*map(len, class_pairs)])[:-1])
    family_classifier, *lang_classifiers = map(
        OneVsOneClassifier, map(len, class_sets), classifier_weights
    )
    return LanguageModel(class_sets[0], family_classifier, lang_classifiers)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with at least ``min_score``, preserving all columns.

    If the model is empty, only texts with no letters are dropped.
    """
    if not model.families:
        return docs.where(_has_letter(col("text")))
    prediction = model.predict(col("text"))
    return docs.where(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _extract_features(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield batches of L2-normalized square roots of hashed 2-, 3- and 4-gram counts."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for rows in slice_by_size(sizes + _FEATURES // 2, 2**19):
        padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts[rows]), "   ", "")
        padded = Ragged.of_bytes(padded)
        data = padded.values.tobytes().translate(_LETTERS) + b"   "
        fourgrams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
        fourgrams = Ragged(fourgrams, padded.bounds).where(
            fourgrams.astype(np.uint16) != 0x2020
        )
        row_offsets = fourgrams.owners << _FEATURE_BITS
        counts = np.zeros(len(fourgrams) * _FEATURES)
        for mask in (0xFFFF, 0xFFFFFF, 0xFFFFFFFF):
            buckets = (fourgrams.values & mask) * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS
            counts += np.bincount(row_offsets + buckets, minlength=len(counts))
        totals = np.maximum(3 * fourgrams.sizes, 1)[:, None]
        yield rows, np.sqrt(counts.reshape(-1, _FEATURES) / totals)


def _sample_examples(
    labelled: DataFrame, counts: dict[str, int], per_language: int
) -> DataFrame:
    """Featurize each language's lowest-hash rows. Most rows are filtered out before the shuffle."""

    def featurize(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for rows, features in _extract_features(batch["text"]):
            packed = [row.tobytes() for row in features.astype(np.float16)]
            yield to_arrow_table(
                _EXAMPLES_SCHEMA, batch["lang"][rows], batch["draw"][rows], packed
            )

    fractions = [
        (lang, (1.5 * per_language + 30) / count) for lang, count in counts.items()
    ]
    fraction = create_map(*(lit(value) for pair in fractions for value in pair))[
        col("lang")
    ]
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_df = labelled.where(col("draw") / 2.0**64 + 0.5 < fraction).withColumn(
        "place", row_number
    )
    return map_batches(
        sampled_df.where(col("place") <= per_language), featurize, _EXAMPLES_SCHEMA
    )


def _fit_svms(
    examples: DataFrame, class_pairs: list[tuple[list[str], list[str]]]
) -> np.ndarray:
    """Fit one SVM per pair of language sets, each within a single task, and return the weights."""
    labels = [
        {"machine": svm_id, "lang": lang, "side": label}
        for svm_id, class_pair in enumerate(class_pairs)
        for label, langs in zip((1, -1), class_pair, strict=True)
        for lang in langs
    ]
    labels = broadcast_if_small(
        examples.sparkSession.createDataFrame(pa.Table.from_pylist(labels))
    )
    weights_df = map_groups(
        examples.join(labels, "lang").groupBy("machine"), _fit_svm, _SVM_WEIGHTS_SCHEMA
    )
    weights = Ragged.of_bytes(
        weights_df.toArrow().sort_by("machine")["weights"], np.float64
    )
    return weights.values.reshape(len(class_pairs), _FEATURES)


def _fit_svm(machine: int, examples: pa.Table) -> pa.Table:
    """Fit a class-balanced hinge-loss SVM by dual coordinate descent (Hsieh et al., 2008)."""
    features = Ragged.of_bytes(examples["features"], np.float16).values.reshape(
        -1, _FEATURES
    )
    labels = examples["side"].to_numpy()
    sort_idx = np.argsort(examples["draw"].to_numpy())
    upper_bounds = _PENALTY * len(labels) / (len(labels) + labels * labels.sum())
    weights = np.zeros(_FEATURES)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(sort_idx):
            example = features[i].astype(np.float64)
            dual = min(
                max(duals[i] + 1 - labels[i] * (weights @ example), 0), upper_bounds[i]
            )
            if dual != duals[i]:
                weights += (dual - duals[i]) * labels[i] * example
                duals[i] = dual
    return to_arrow_table(_SVM_WEIGHTS_SCHEMA, [machine], [weights.tobytes()])
