"""An interpretable, rule-based text quality classifier (RuleFit; Friedman and Popescu, 2008).

A random forest of shallow trees is trained on statistics of labelled texts. Every path from a root
is a candidate rule. Lasso logistic regression selects the useful rules, which are compiled into one
column expression. Scoring is therefore a plain projection, with no model object or Python UDF.

Scores depend only on the text. A null text is scored as an empty string, with all statistics zero.
"""

import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    collect_set,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.functions.expressions import let
from starsift.llm.documents import text_or_empty
from starsift.llm.fitting import (
    Features,
    count_distinct_examples,
    fit_lasso,
    labelled_sample,
    probability,
)
from starsift.storage import checkpoint

MAX_TRAINING_ROWS = 30_000
THRESHOLD = 0.5

_SAMPLE_PARTITIONS = 4
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    statistic: str
    comparison: str
    threshold: float

    def holds(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return (
            value > self.threshold
            if self.comparison == ">"
            else value <= self.threshold
        )


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of high quality are the intercept plus the matching rules' weights."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        n_trees: int = 24,
        depth: int = 4,
        penalty: float = 5e-4,
        seed: int = 0,
    ) -> "RuleEnsemble":
        """Fit the model to ``labels.quality`` using at most ``max_rows`` labelled documents.

        Duplicate texts count once. Unless both classes are present, no rules are learned and every
        text scores the smoothed positive rate, which is 0.5 if there are no labels.
        """
        sample = labelled_sample(docs, labels, ["quality"], max_rows).select(
            text_statistics(col("text")).alias("statistics"),
            col("quality").alias("label"),
        )
        # Fixed ordering and partitioning make the random forest reproducible across clusters.
        limited = (
            sample.distinct().orderBy(xxhash64("statistics"), "label").limit(max_rows)
        )
        examples = checkpoint(limited.repartition(_SAMPLE_PARTITIONS))

        rules = _fit_rules(examples, n_trees, depth, seed)
        rule_ids = [
            when(_matches_rule(rule, col("statistics")), i)
            for i, rule in enumerate(rules)
        ]
        fired = array_compact(array(*rule_ids).cast("array<int>")).alias("fired")
        counts = count_distinct_examples(examples.select(fired, "label"), max_rows)
        features = Features.indicators(counts["fired"], len(rules))
        lasso = fit_lasso(
            features, counts["label"].to_numpy(), counts["count"].to_numpy(), penalty
        )
        return cls(lasso.intercept, {r: w for r, w in zip(rules, lasso.weights) if w})

    def probability(self, text: Column) -> Column:
        """Compile the rules into a probability expression that computes text statistics once."""

        def apply_rules(statistics: Column) -> Column:
            terms = [
                when(_matches_rule(rule, statistics), weight).otherwise(0.0)
                for rule, weight in self.weights.items()
            ]
            return probability(self.intercept, array(*terms).cast("array<double>"))

        return let(text_statistics(text), apply_rules)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a document is high quality."""
        return docs.withColumn("score", self.probability(text_or_empty()))

    def keep(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the documents that score at least ``threshold``."""
        return docs.filter(self.probability(text_or_empty()) >= threshold)

    def __str__(self) -> str:
        lines = [f"{self.intercept:+.3f} always"]
        for rule, weight in sorted(
            self.weights.items(), key=lambda item: -abs(item[1])
        ):
            conditions = " and ".join(
                "{} {} {:.4g}".format(*condition) for condition in rule
            )
            lines.append(f"{weight:+.3f} if {conditions}")
        return "\n".join(lines)


def text_statistics(text: Column) -> Column:
    """Return a struct of language-independent statistics computed over the whole text."""

    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def duplicate_ratio(items: Column) -> Column:
        return ratio(size(items) - size(array_distinct(items)), size(items))

    def compute_statistics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        n_chars = parts["n_chars"]
        n_words = size(words)
        consecutive_duplicates = F.filter(
            words, lambda word, i: word == get(words, i - 1)
        )
        short_words = F.filter(words, lambda word: length(word).between(2, 3))
        bigrams = transform(words, lambda word, i: xxhash64(word, get(words, i + 1)))
        statistics = {
            "n_words": n_words,
            "chars_per_word": ratio(n_chars, n_words),
            "words_per_line": ratio(n_words, size(lines)),
            "capital_share": ratio(count_matches(r"\p{Lu}"), n_chars),
            "digit_share": ratio(count_matches(r"\d"), n_chars),
            "symbols_per_word": ratio(
                count_matches(r"""[^\p{L}\s.,\d'"()\p{M}-]"""), n_words
            ),
            "stops_per_word": ratio(count_matches("[.,]"), n_words),
            "short_word_share": ratio(size(short_words), n_words),
            "stutter_share": ratio(size(consecutive_duplicates), n_words),
            "repeated_word_share": duplicate_ratio(words),
            "repeated_pair_share": let(bigrams, duplicate_ratio),
            "repeated_line_share": duplicate_ratio(lines),
        }
        return struct(
            *[value.cast("double").alias(name) for name, value in statistics.items()]
        )

    words = regexp_extract_all(text, lit(r"\S+"), 0)
    lines = split(text, "\n")
    parts = struct(
        words.alias("words"),
        array_remove(lines, "").alias("lines"),
        length(text).alias("n_chars"),
    )
    return let(parts, compute_statistics)


def _fit_rules(examples: DataFrame, n_trees: int, depth: int, seed: int) -> list[Rule]:
    if examples.agg(size(collect_set("label"))).first()[0] < 2:
        return []
    feature_names = examples.select("statistics.*").columns
    features = array_to_vector(array("statistics.*")).alias("features")
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, maxBins=256, seed=seed
    )
    model = forest.fit(examples.select(features, "label"))
    paths = list(parse_tree_paths(model.toDebugString, feature_names))
    if len(paths) != model.totalNumNodes - n_trees:
        raise RuntimeError(
            "MLlib describes its trees in a form from which rules cannot be read"
        )
    return sorted(set(paths))


def parse_tree_paths(debug_string: str, feature_names: list[str]) -> Iterator[Rule]:
    """Parse MLlib's indented debug string, yielding the path conditions of each non-root node."""
    path: dict[int, Condition] = {}
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = Condition(
            feature_names[int(feature)], comparison, float(threshold)
        )
        yield tuple(sorted(path.values()))


def _matches_rule(rule: Rule, statistics: Column) -> Column:
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))
