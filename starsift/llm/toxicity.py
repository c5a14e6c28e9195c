"""Predict toxicity categories with a chain of linear classifiers (Read et al., 2011).

Each link is a lasso logistic regression. Its features are a text's terms (words and their
prefixes), its highest word evidence scores, and the probabilities of the preceding categories.
Training uses out-of-fold probabilities: the vocabulary, evidence scores and weights are all fitted
without the row's fold, and a text never contributes to its own evidence. This prevents target
leakage, so each link's weights generalise to new text. The fitted chain is a column expression.

Scores depend only on the text. Null and empty texts score as short texts with no indicative words.
"""

import zlib
from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_repeat,
    col,
    concat,
    count_if,
    crc32,
    expr,
    flatten,
    get,
    greatest,
    lit,
    log1p,
    pmod,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
    zip_with,
)

from starsift.functions.expressions import constant, in_list_sql, let
from starsift.llm.fitting import (
    Features,
    LinearModel,
    count_distinct_examples,
    fit_lasso,
    labelled_sample,
    probability,
)
from starsift.storage import scratch_table

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.5
DERIVED_CATEGORIES = 4
OVERALL_LABEL = "toxic"

_WORDS_SQL = (
    r"array_distinct(regexp_extract_all(lower(coalesce(text, '')), r'\p{L}+', 0))"
)
# A word and its five-, six- and seven-letter prefixes, which also match related word forms.
_TERMS_SQL = "array(word, left(word, 5), left(word, 6), left(word, 7))"
_PRIOR_CLEAN_TEXTS = 5
_TOP_K_WORDS = 5
_NUM_TEXT_FEATURES = _TOP_K_WORDS + 1
_SHORT_TEXT_WORDS = 100
_MIN_PER_FOLD = 2
_OWN_TERM_SHARE = 0.25
_TERMS_PER_BUCKET = 8


class Tally(NamedTuple):
    """Per-term counts of flagged (in any category) and clean (in no category) training texts."""

    flagged: np.ndarray | int
    clean: np.ndarray | int

    def without(self, is_flagged: np.ndarray | bool) -> "Tally":
        return Tally(
            self.flagged - is_flagged, np.maximum(self.clean - 1 + is_flagged, 0)
        )

    @property
    def evidence(self) -> np.ndarray | float:
        """The smoothed flagged rate, or 0 unless flagged texts are a majority and at least two."""
        is_indicative = self.flagged > np.maximum(self.clean, 1)
        return (
            is_indicative
            * self.flagged
            / (self.flagged + self.clean + _PRIOR_CLEAN_TEXTS)
        )


@dataclass(frozen=True)
class Link:
    """The binary classifier for one category in the chain.

    Its ``signals`` are dense features: the top five word evidence scores, the text length (long
    texts contain some indicative words by chance), and the preceding links' probabilities.
    """

    intercept: float
    term_weights: dict[str, float]
    signal_weights: list[float]

    @classmethod
    def of(cls, model: LinearModel, scales: Mapping[str, float]) -> "Link":
        term_weights = {
            term: w * scales[term] for term, w in zip(scales, model.weights) if w
        }
        return cls(model.intercept, term_weights, model.weights[len(scales) :])

    def extend(self, terms: Column, signals: Column) -> Column:
        """Append this link's probability to ``signals``, given the text's distinct ``terms``."""
        weights = constant(self.signal_weights, "array<double>")
        weighted_signals = zip_with(
            signals, weights, lambda signal, weight: signal * weight
        )
        addends = concat(_values(terms, self.term_weights), weighted_signals)
        return concat(signals, array(probability(self.intercept, addends)))


@dataclass(frozen=True)
class ClassifierChain:
    evidence: dict[str, float]
    links: dict[str, Link]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        categories: Sequence[str],
        max_rows: int = MAX_TRAINING_ROWS,
        max_derived: int = 0,
        folds: int = 5,
        penalty: float = 1e-4,
    ) -> "ClassifierChain":
        """Fit the 0/1 label columns ``categories``, in order, on a sample of ``max_rows`` texts.

        Up to ``max_derived`` extra categories are prepended. These are clusters of flagged texts
        with similar terms, each named ``like <term>``; clusters with too few texts are dropped.
        The vocabulary is every term that occurs mostly in flagged texts. Duplicate texts count
        once and always fall in the same fold. Null labels count as 0, and a supplied category that
        lacks positive or negative examples gets a constant probability.
        """
        labels = array(*[zeroifnull(col(name).cast("int")) for name in categories])
        distinct_df = examples.select("text", labels.alias("labels")).distinct()
        fold = pmod(xxhash64("text"), lit(folds)).alias("fold")
        words = expr(_WORDS_SQL).alias("words")
        texts = scratch_table(
            distinct_df.select(words, "labels", fold), "toxicity-examples"
        )
        sample = _TrainingSample(texts, len(categories), folds, max_rows)
        targets = sample.groups(max_derived, _MIN_PER_FOLD * folds)
        targets |= dict(zip(categories, sample.labels.T))

        evidence = dict(zip(sample.terms, sample.tally().evidence.tolist()))
        scales = {term: score**2 for term, score in evidence.items()}
        futures = {}
        features, *fold_features = map(sample.features, [None, *range(folds)])
        spark = examples.sparkSession
        counts = sample.counts
        with ThreadPoolExecutor(1) as pool:
            for category, target in targets.items():
                futures[category] = pool.submit(
                    fit_lasso, features, target, counts, penalty
                )
                if len(futures) < len(targets):
                    oof_probs = predict_out_of_fold(
                        spark, fold_features, target, counts, sample.folds, penalty
                    )
                    features, *fold_features = (
                        matrix.with_column(oof_probs)
                        for matrix in (features, *fold_features)
                    )
        links = {
            category: Link.of(future.result(), scales)
            for category, future in futures.items()
        }
        return cls({term: score for term, score in evidence.items() if score}, links)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``probabilities``, a struct with a field for each category."""

        def run_chain(parsed_text: Column) -> Column:
            terms = _distinct_terms(parsed_text)
            signals = _text_features(parsed_text, self.evidence)
            for link in self.links.values():
                signals = let(signals, lambda acc: link.extend(terms, acc))
            return signals

        def to_category_struct(signals: Column) -> Column:
            indexed_categories = enumerate(self.links, _NUM_TEXT_FEATURES)
            return struct(*[signals[i].alias(name) for i, name in indexed_categories])

        chain = let(_extract_terms(_WORDS_SQL, self.evidence), run_chain)
        return docs.withColumn("probabilities", let(chain, to_category_struct))


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = (),
    max_rows: int = MAX_TRAINING_ROWS,
    **fit_kwargs,
) -> ClassifierChain:
    """Fit a chain on at most ``max_rows`` documents. Its last link predicts the label ``toxic``.

    ``categories`` names additional columns of ``labels``. If empty, they are derived by clustering.
    """
    columns = [*categories, OVERALL_LABEL]
    max_derived = 0 if categories else DERIVED_CATEGORIES
    sample = labelled_sample(docs, labels, columns, max_rows)
    return ClassifierChain.fit(sample, columns, max_rows, max_derived, **fit_kwargs)


def predict_out_of_fold(
    spark: SparkSession,
    fold_features: Sequence[Features],
    labels: np.ndarray,
    counts: np.ndarray,
    fold_ids: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Predict each row with features and weights fitted on the other folds, one task per fold."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold in (
            fold_id for batch in batches for fold_id in batch["id"].to_pylist()
        ):
            model = fit_lasso(
                fold_features[fold], labels, counts * (fold_ids != fold), penalty
            )
            rows = np.flatnonzero(fold_ids == fold)
            yield pa.record_batch(
                {"row": rows, "p": fold_features[fold].probabilities(model)[rows]}
            )

    tasks = spark.range(len(fold_features), numPartitions=len(fold_features))
    return (
        tasks.mapInArrow(predict, "row long, p double")
        .toArrow()
        .sort_by("row")["p"]
        .to_numpy()
    )


class _TrainingSample:
    """A size-limited training sample, with each text reduced to its length and indicative words."""

    def __init__(
        self, texts: DataFrame, n_categories: int, n_folds: int, max_rows: int
    ):
        term_counts = _count_terms_by_fold(texts, n_folds)
        self.terms = term_counts["term"].to_pylist()
        self._tallies = [
            np.reshape(term_counts[name].to_pylist(), (-1, n_folds))
            for name in Tally._fields
        ]
        parsed_text = col("reading")
        reduced_df = texts.withColumn(
            "reading", _extract_terms("words", self.terms)
        ).select(
            sort_array(parsed_text["telling"]),
            _length_feature(parsed_text),
            "labels",
            "fold",
        )
        examples = count_distinct_examples(
            reduced_df.toDF("words", "length", "labels", "fold"), max_rows
        )
        self.labels = np.reshape(examples["labels"].to_pylist(), (-1, n_categories))
        self.counts = examples["count"].to_numpy()
        self.folds = examples["fold"].to_numpy()
        self._lengths, self._is_flagged = examples[
            "length"
        ].to_numpy(), self.labels.any(axis=1)

        # A mention is a single (row, word, term) occurrence.
        words = examples["words"].combine_chunks()
        self._word_rows = pc.list_parent_indices(words).to_numpy()
        self._mention_words = pc.list_parent_indices(words.flatten()).to_numpy()
        self._mention_rows = self._word_rows[self._mention_words]
        self._mention_terms = pc.index_in(
            words.flatten().flatten(), term_counts["term"]
        ).to_numpy()

    def tally(self, held_out_fold: int | None = None) -> Tally:
        train_mask = np.arange(self._tallies[0].shape[1]) != held_out_fold
        return Tally(
            *(fold_counts[:, train_mask].sum(axis=1) for fold_counts in self._tallies)
        )

    def features(self, held_out_fold: int | None = None) -> Features:
        """Build term and dense features for all rows, without using the held-out fold's labels."""
        term_counts = self.tally(held_out_fold)
        rows = self._mention_rows
        terms = self._mention_terms
        mention_counts = Tally(term_counts.flagged[terms], term_counts.clean[terms])
        leave_one_out = mention_counts.without(self._is_flagged[rows]).evidence * (
            mention_counts.evidence > 0
        )
        word_scores = np.zeros(len(self._word_rows))
        mention_scores = np.where(
            self.folds[rows] == held_out_fold, mention_counts.evidence, leave_one_out
        )
        np.maximum.at(word_scores, self._mention_words, mention_scores)
        word_scores = word_scores[np.lexsort((-word_scores, self._word_rows))]
        ranks = np.arange(len(word_scores)) - np.searchsorted(
            self._word_rows, self._word_rows
        )

        features = self._scaled_terms(term_counts)
        for rank in range(_TOP_K_WORDS):
            signal = np.bincount(
                self._word_rows, word_scores * (ranks == rank), features.height
            )
            features = features.with_column(signal)
        return features.with_column(self._lengths)

    def groups(self, count: int, min_texts: int) -> dict[str, np.ndarray]:
        """Return labels for up to ``count`` clusters of flagged texts, seeded by frequent terms.

        A cluster owns a term if it contains over ``_OWN_TERM_SHARE`` of the term's flagged texts.
        Texts that get most of their evidence from those terms are added until the cluster
        converges. The next cluster is seeded from the unassigned texts.
        """
        terms = self._scaled_terms(self.tally())
        unassigned = self._is_flagged.copy()
        clusters = {}
        term_totals = terms.column_sums(self.counts * unassigned)
        row_totals = terms.row_sums(np.ones(terms.width))
        while (
            len(clusters) < count
            and (remaining_totals := terms.column_sums(self.counts * unassigned)).any()
        ):
            seed, size = remaining_totals.argmax(), 0
            members = unassigned & (terms.row_sums(np.arange(terms.width) == seed) > 0)
            while size < (size := self.counts @ members):
                is_cluster_term = (
                    terms.column_sums(self.counts * members)
                    > _OWN_TERM_SHARE * term_totals
                )
                members |= unassigned & (
                    terms.row_sums(is_cluster_term) > row_totals / 2
                )
            if size < min_texts:
                break
            clusters[f"like {self.terms[seed]}"], unassigned = (
                members.astype(int),
                unassigned & ~members,
            )
        return clusters

    def _scaled_terms(self, term_counts: Tally) -> Features:
        """Scale terms by squared evidence so the lasso prefers well-supported ones (Zou, 2006)."""
        scales = term_counts.evidence**2
        width = len(self.terms)
        flat_indices = (self._mention_rows * width + self._mention_terms)[
            scales[self._mention_terms] > 0
        ]
        rows, columns = np.divmod(np.unique(flat_indices), max(width, 1))
        return Features(rows, columns, scales[columns], len(self.counts), width)


def _extract_terms(words_sql: str, vocabulary: Collection[str]) -> Column:
    """Build a struct of ``n_words`` and ``telling``, the vocabulary terms of each matching word."""
    vocab_terms_sql = f"filter({_TERMS_SQL}, term -> {in_list_sql('term', vocabulary)})"
    matches_sql = (
        f"filter(transform(found, word -> {vocab_terms_sql}), terms -> size(terms) > 0)"
    )
    struct_sql = f"struct(size(found) AS n_words, {matches_sql} AS telling)"
    return expr(f"transform(array({words_sql}), found -> {struct_sql})[0]")


def _distinct_terms(parsed_text: Column) -> Column:
    return array_distinct(flatten(parsed_text["telling"]))


def _text_features(parsed_text: Column, evidence: dict[str, float]) -> Column:
    word_scores = transform(
        parsed_text["telling"], lambda terms: array_max(_values(terms, evidence))
    )
    padded = concat(word_scores, array_repeat(lit(0.0), _TOP_K_WORDS))
    top_scores = F.slice(sort_array(padded, asc=False), 1, _TOP_K_WORDS)
    return array_append(top_scores, _length_feature(parsed_text))


def _length_feature(parsed_text: Column) -> Column:
    # Round so that the many texts with no indicative words deduplicate to a few training examples.
    return F.round(log1p(parsed_text["n_words"] / _SHORT_TEXT_WORDS), 1)


def _values(terms: Column, values_by_term: dict[str, float]) -> Column:
    """Look up term values (default 0) in hash buckets, since Spark map lookups are linear scans."""
    buckets = [{} for _ in range(len(values_by_term) // _TERMS_PER_BUCKET + 1)]
    for term, value in values_by_term.items():
        buckets[zlib.crc32(term.encode()) % len(buckets)][term] = value
    hash_table = constant(buckets, "array<map<string, double>>")

    def look_up(term: Column) -> Column:
        bucket = get(hash_table, (crc32(term) % len(buckets)).cast("int"))
        return zeroifnull(try_element_at(bucket, term))

    return transform(terms, look_up)


def _count_terms_by_fold(texts: DataFrame, n_folds: int) -> pa.Table:
    """Return per-fold counts of terms that are indicative overall or with some fold held out."""
    term = expr(
        f"explode(array_distinct(flatten(transform(words, word -> {_TERMS_SQL}))))"
    )
    is_flagged = col("is_flagged")
    fold = col("fold")
    flagged, clean = (
        [count_if(class_filter & (fold == fold_id)) for fold_id in range(n_folds)]
        for class_filter in (is_flagged, ~is_flagged)
    )
    is_indicative = [
        sum(flagged) - held_out_flagged > greatest(sum(clean) - held_out_clean, lit(1))
        for held_out_flagged, held_out_clean in zip([*flagged, 0], [*clean, 0])
    ]
    term_counts = (
        texts.select(
            term.alias("term"), fold, (array_max("labels") == 1).alias("is_flagged")
        )
        .groupBy("term")
        .agg(array(*flagged), array(*clean), greatest(*is_indicative))
        .toDF("term", *Tally._fields, "is_telling")
    )
    return term_counts.filter("is_telling").toArrow().sort_by("term")
