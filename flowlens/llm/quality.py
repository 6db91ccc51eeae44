"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled texts, every path from a root becomes one
conjunctive rule, and a logistic regression with an absolute-value penalty
keeps the few rules that matter. The fitted rules are plain comparisons, so
scoring is one Spark expression over the statistics.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import stored
from flowlens.runtime import reuse

SPACE = "[\\x20\\x09-\\x0D]+"
#: Most labelled rows that a model is fitted on.
FIT_ROWS = 20_000
TREES = 24
DEPTH = 3
PENALTY = 0.002


@dataclass(frozen=True)
class Rule:
    """A weight for texts that meet every condition: ``(statistic, '<=' or '>', limit)``."""

    conditions: tuple[tuple[str, str, float], ...]
    weight: float


@dataclass(frozen=True)
class QualityModel:
    rules: tuple[Rule, ...]
    offset: float


def statistics(text: Column) -> Column:
    """A struct of the numbers that rules compare; all are 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.split(text, "\n")
    chars = F.greatest(F.length(text), F.lit(1)).cast("double")

    def of(words: Column) -> Column:
        count = F.greatest(F.size(words), F.lit(1)).cast("double")
        share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
        return F.struct(
            F.log1p(F.size(words).cast("double")).alias("log_words"),
            (F.length(text) / count).alias("chars_per_word"),
            (F.size(F.array_distinct(words)) / count).alias("distinct_words"),
            share("[#*$%&|<>{}\\[\\]=_~^\\\\]").alias("symbols"),
            share("[!?]").alias("exclamations"),
            share("\\p{Lu}").alias("capitals"),
            share("[0-9]").alias("digits"),
            (F.size(F.array_distinct(lines)) / F.size(lines)).alias("distinct_lines"),
            (F.size(words) / F.size(lines)).alias("words_per_line"),
        )

    return F.transform(F.array(words), of)[0]


STATISTICS = ["log_words", "chars_per_word", "distinct_words", "symbols", "exclamations", "capitals", "digits",
              "distinct_lines", "words_per_line"]


def _paths(tree: str) -> set[tuple]:
    """The conditions of every path in a printed tree, below its root, each limit at its tightest."""
    found, path = set(), []
    for line in tree.splitlines():
        if told := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            while path and path[-1][0] >= len(told[1]):
                path.pop()
            path.append((len(told[1]), STATISTICS[int(told[2])], told[3], float(told[4])))
            limits = {}
            for _, name, sign, limit in path:
                tightest = min if sign == "<=" else max
                limits[name, sign] = tightest(limit, limits.get((name, sign), limit))
            found.add(tuple(sorted((name, sign, limit) for (name, sign), limit in limits.items())))
    return found


def _holds(stats: Column, conditions: tuple) -> Column:
    tests = [stats[name] <= limit if sign == "<=" else stats[name] > limit for name, sign, limit in conditions]
    held = tests[0]
    for test in tests[1:]:
        held = held & test
    return held.cast("double")


def fit_quality(labelled: DataFrame, text: str = "text", quality: str = "quality", max_rows: int = FIT_ROWS) -> QualityModel:
    """Fit on rows labelled 0 or 1; beyond ``max_rows`` of them, on about that many chosen by the text's hash.

    With labels of one kind or none, no rule is kept and every text scores the
    share of good labels (one half without any).
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(quality).cast("double").alias("label")).where("label in (0, 1)")
    total = rows.count()
    if total > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * max_rows // total)
    # All tasks read and measure the texts; only the few numbers of the sample go on in four.
    rows = reuse(stored(rows.select("label", statistics(F.col("text")).alias("stats"))).coalesce(4))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        rows.unpersist()
        return QualityModel((), {0.0: -30.0, 1.0: 30.0}[next(iter(counts))] if counts else 0.0)
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows.select("label", "stats.*"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, seed=7).fit(vectors)
    conditions = sorted(set().union(*(_paths(t.toDebugString) for t in forest.trees)))
    if not conditions:
        rows.unpersist()
        return QualityModel((), 0.0)
    names = [f"rule_{k}" for k in range(len(conditions))]
    held = rows.select("label", *[_holds(F.col("stats"), c).alias(n) for c, n in zip(conditions, names)])
    held = reuse(VectorAssembler(inputCols=names, outputCol="features").transform(held).select("label", "features"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(held)
    held.unpersist()
    rows.unpersist()
    kept = [Rule(c, float(w)) for c, w in zip(conditions, fitted.coefficients) if w]
    return QualityModel(tuple(kept), float(fitted.intercept))


def quality(stats: Column, model: QualityModel) -> Column:
    """Probability that a text is good, from its ``statistics``."""
    total = F.lit(model.offset)
    for rule in model.rules:
        total = total + _holds(stats, rule.conditions) * rule.weight
    return 1 / (1 + F.exp(-total))


def drop_poor_texts(documents: DataFrame, model: QualityModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents whose quality is at least ``least``, with their columns unchanged."""
    scored = documents.select(F.struct("*").alias("document"), statistics(F.col(text)).alias("stats"))
    return scored.where(quality(F.col("stats"), model) >= least).select("document.*")
