"""Detect toxic passages as maximal scoring segments, and score documents by segment significance.

1. A token's score is its log-odds between toxic and clean documents, under a Dirichlet prior.
2. One linear scan finds every maximal segment of a text (Ruzzo and Tompa, 1999).
3. In a clean text of ``n`` words, about ``K n exp(-lambda S)`` segments reach the score ``S``, so the
   maximum follows an extreme-value distribution (Karlin and Altschul, 1990), giving each segment a p-value.
4. The evidence from all significant segments is summed and calibrated to a probability.

``K``, ``lambda`` and the calibration curve are fitted on out-of-fold scores.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    expm1,
    get,
    greatest,
    length,
    lit,
    log,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from spotgrid.llm.batches import make_text_udf
from spotgrid.llm.corpus import WORD_PATTERN, bind, sanitised_text
from spotgrid.llm.segments import SEGMENTS_SCHEMA, STEM_LENGTH, STEM_MARK, Lexicon
from spotgrid.plans.lookup import Lookup
from spotgrid.plans.work_tables import work_tables

TOXICITY_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 100_000
MAX_LEXICON_SIZE = 100_000
SIGNIFICANCE_LEVEL = 0.05

_N_FOLDS = 4
# Prior document pseudocount per term, split between the classes in proportion to their size.
_PRIOR_COUNT = 4.0
# Posterior standard deviations subtracted from a term's log-odds, and the minimum resulting score to keep it.
_DEVIATIONS, _MIN_SCORE = 1.5, 0.5
_EVIDENCE_STEP = 0.01
# Grid search values for the calibration curve.
_MIDPOINTS = np.arange(0.5, 5, 0.05)
_SLOPES = (1, 2, 3, 4, 6, 8)
_ERROR_RATES = (0.001, 0.003, 0.01, 0.03, 0.1)


class Calibration(NamedTuple):
    """Logistic curve from evidence to probability, bounded by ``low`` and ``high`` to allow for label noise."""

    midpoint: float = 0.0
    slope: float = 0.0
    low: float = 0.0
    high: float = 0.0


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    segments_per_word: float
    decay: float
    calibration: Calibration = Calibration()

    def score(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return ``doc_id``, ``score``, ``toxic`` and ``passages`` per row, including duplicates and null ids.

        ``score`` is the toxicity probability based only on the text, and ``toxic`` is true when it is at
        least ``threshold``. ``passages`` lists all significant segments with code point offsets and a
        ``p_value``. Null or empty texts have no passages and get the lowest score.
        """
        scans = docs.select("doc_id", _scan_segments(self.lexicon).alias("found"))
        passages = transform(
            F.filter(
                "found.segments",
                lambda segment: self._is_significant(col("found"), segment),
            ),
            lambda segment: segment.withField(
                "p_value", exp(-self._surprise(col("found"), segment))
            ),
        )
        score = self._probability(col("found"))
        return scans.withColumns(
            {"score": score, "toxic": score >= threshold, "passages": passages}
        ).drop("found")

    def remove_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        return docs.filter(
            bind(_scan_segments(self.lexicon), self._probability) < threshold
        )

    def evidence(self, scan: Column) -> Column:
        """Return log1p of the total surprisal of significant segments, or of the maximum if none is significant."""
        surprisals = transform(
            scan["segments"], lambda segment: self._surprise(scan, segment)
        )
        significant = F.filter(
            surprisals, lambda surprisal: surprisal >= -math.log(SIGNIFICANCE_LEVEL)
        )
        return log1p(
            greatest(
                array_max(surprisals),
                aggregate(significant, lit(0.0), lambda acc, x: acc + x),
            )
        )

    def _probability(self, scan: Column) -> Column:
        midpoint, slope, low, high = self.calibration
        return low + (high - low) / (1 + exp(slope * (midpoint - self.evidence(scan))))

    def _is_significant(self, scan: Column, segment: Column) -> Column:
        return self._surprise(scan, segment) >= -math.log(SIGNIFICANCE_LEVEL)

    def _surprise(self, scan: Column, segment: Column) -> Column:
        """Return the negative log probability that a clean text of this length reaches the segment's score."""
        normalised = self.decay * segment["score"] - log(
            self.segments_per_word * scan["n_words"]
        )
        return when(normalised > 30, normalised).otherwise(
            -log(-expm1(-exp(-normalised)))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_LEXICON_SIZE,
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Labels are sampled down to the ``max_rows`` with the smallest id hashes, and the model keeps its
    ``max_terms`` highest-scoring terms. Label rows containing nulls are dropped, and conflicting labels
    for an id resolve to toxic. Exact and near-duplicate texts count once. If either class has no
    examples, the lexicon is empty and all texts get a constant score: the toxic rate, or 0.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    with work_tables(sampled) as tables:
        examples = tables.store(_build_training_examples(docs, Lookup(tables.first)))
        counts = tables.store(_count_terms(examples))
        train_folds = [
            [fold for fold in range(_N_FOLDS) if fold != held_out]
            for held_out in range(_N_FOLDS)
        ]
        *fold_lexicons, lexicon = (
            _build_lexicon(counts, folds, max_terms)
            for folds in [*train_folds, list(range(_N_FOLDS))]
        )
        scans = [
            examples.filter(col("fold") == fold).select(
                "toxic", _scan_segments(fold_lexicon).alias("found")
            )
            for fold, fold_lexicon in enumerate(fold_lexicons)
        ]
        return _fit_calibrated_model(
            lexicon, tables.store(reduce(DataFrame.union, scans))
        )


def _scan_segments(lexicon: Lexicon) -> Column:
    return make_text_udf(lexicon.scan, SEGMENTS_SCHEMA)(sanitised_text())


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)


def _build_training_examples(docs: DataFrame, labels: Lookup) -> DataFrame:
    """Deduplicate labelled texts by word-trigram MinHash (``family``) and label, then assign folds."""
    texts = labels.join(docs.select("doc_id", "text"), ["doc_id"])

    def compute_minhash(words: Column) -> Column:
        hashes = transform(
            words, lambda word, i: xxhash64(word, get(words, i + 1), get(words, i + 2))
        )
        return array_min(F.slice(hashes, 1, greatest(size(words) - 2, lit(1))))

    clusters = texts.withColumn("text", sanitised_text()).groupBy(
        bind(_extract_words(), compute_minhash).alias("family"), "toxic"
    )
    return clusters.agg(F.min("text").alias("text")).withColumn(
        "fold", pmod(xxhash64("family"), lit(_N_FOLDS))
    )


def _count_terms(examples: DataFrame) -> DataFrame:
    """Compute each word's document frequency by class and fold. A stem's count is the sum over its words."""

    def append_stems(words: Column) -> Column:
        long_words = F.filter(words, lambda word: length(word) > STEM_LENGTH)
        stems = transform(
            long_words, lambda word: concat(word.substr(1, STEM_LENGTH), lit(STEM_MARK))
        )
        return concat(words, stems)

    def count_by_fold(in_class: Column) -> Column:
        return array(
            *(count_if(in_class & (col("fold") == fold)) for fold in range(_N_FOLDS))
        )

    terms = examples.select(
        "toxic",
        "fold",
        explode(bind(array_distinct(_extract_words()), append_stems)).alias("term"),
    )
    return terms.groupBy("term").agg(
        count_by_fold(col("toxic")).alias("toxic"),
        count_by_fold(~col("toxic")).alias("clean"),
    )


def _build_lexicon(counts: DataFrame, folds: list[int], max_terms: int) -> Lexicon:
    """Build a lexicon of terms with credibly positive log-odds in ``folds``; other terms share a pooled score."""
    counts = counts.withColumns(
        {name: sum(col(name)[fold] for fold in folds) for name in ("toxic", "clean")}
    )
    n_toxic, n_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (n_toxic and n_clean):
        return Lexicon(pa.array([], pa.string()), np.empty(0), -1.0)

    toxic = col("toxic") + _PRIOR_COUNT * n_toxic / (n_toxic + n_clean)
    clean = col("clean") + _PRIOR_COUNT * n_clean / (n_toxic + n_clean)
    score = (
        log(toxic / n_toxic)
        - log(clean / n_clean)
        - _DEVIATIONS * sqrt(1 / toxic + 1 / clean)
    )
    scored = counts.withColumn("score", score).filter(col("score") >= _MIN_SCORE)
    terms = scored.orderBy(desc("score"), "term").limit(max_terms).toArrow()
    other_toxic, other_clean = (
        1 - pc.sum(terms[name], min_count=0).as_py() / (total + 1)
        for name, total in [("toxic", n_toxic), ("clean", n_clean)]
    )
    return Lexicon(
        terms["term"].combine_chunks(),
        terms["score"].to_numpy(),
        math.log(other_toxic / other_clean),
    )


def _fit_calibrated_model(lexicon: Lexicon, scans: DataFrame) -> ToxicityModel:
    """Fit the extreme-value distribution on clean examples, then calibrate probabilities on all examples.

    The segment rate is smoothed with one extra segment per example, so a single weak term is never significant.
    """
    total_score = aggregate("found.segments.score", lit(0.0), lambda acc, x: acc + x)
    totals = (
        F.sum(value)
        for value in (lit(1), "found.n_words", size("found.segments"), total_score)
    )
    n_examples, n_words, n_segments, score_sum = (
        (n or 0) + 1 for n in scans.filter("NOT toxic").agg(*totals).first()
    )
    model = ToxicityModel(
        lexicon, (n_segments + n_examples) / n_words, n_segments / score_sum
    )

    evidence_bin = (
        F.round(model.evidence(col("found")) / _EVIDENCE_STEP) * _EVIDENCE_STEP
    )
    histogram = (
        scans.groupBy(evidence_bin.alias("level"))
        .agg(count_if("toxic"), count("*"))
        .collect()
    )
    return replace(
        model,
        calibration=_fit_calibration(np.array(sorted(histogram), float).reshape(-1, 3)),
    )


def _fit_calibration(histogram: np.ndarray) -> Calibration:
    """Grid-search the maximum-likelihood curve for (evidence, toxic count, total count) rows.

    The curve is constant if there are fewer than two evidence bins.
    """
    evidence, n_toxic, n_total = histogram.T
    if len(evidence) < 2:
        toxic_rate = float(n_toxic.sum() / max(n_total.sum(), 1))
        return Calibration(low=toxic_rate, high=toxic_rate)

    def fit_with_bounds(low: float, high: float) -> tuple[float, Calibration]:
        midpoints, slopes = np.array(list(product(_MIDPOINTS, _SLOPES))).T
        probabilities = low + (high - low) / (
            1 + np.exp(slopes * (midpoints - evidence[:, None]))
        )
        loglik = n_toxic @ np.log(probabilities) + (n_total - n_toxic) @ np.log1p(
            -probabilities
        )
        return loglik.max(), Calibration(
            float(midpoints[loglik.argmax()]), float(slopes[loglik.argmax()]), low, high
        )

    return max(
        fit_with_bounds(low, 1 - error_rate)
        for low, error_rate in product(_ERROR_RATES, repeat=2)
    )[1]
