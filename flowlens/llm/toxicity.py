"""Toxicity by two class-conditional Kneser-Ney models over words.

One model is counted on toxic texts and one on ordinary texts, by how many texts
hold a word, so that a word repeated in one text proves no more than once. Both
take something off small counts and give it to a distribution that they share,
counted on all labelled texts. A rare word that neither class has settled then
scores alike under both.

Insults are few words of a long text, so evidence is the log-likelihood ratio
per word of the most toxic passage. A logistic curve, fitted on labelled texts
by models that have not counted them, turns it into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import stored

#: Most labelled rows that a model is fitted on, which bounds the words that it holds.
FIT_ROWS = 200_000
#: Taken off a word's count for each of its first three texts.
DISCOUNT = 0.9
#: Words of a passage.
PASSAGE = 2
#: A word has a ratio of its own if this many toxic texts hold it; others share one.
MIN_TOXIC = 2
#: Parts of the labelled texts; each is scored by a model of the others to fit the curve.
PARTS = 4
#: Evidence is rounded to this step for the calibration histogram.
STEP = 0.02
#: Counted words that a task holds before it passes them on.
HELD_WORDS = 500_000

WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class WordRatios:
    """The log-probability of words if toxic, less that if not; ``other`` holds for all further words."""

    known: dict[str, float]
    other: float

    def evidence(self, text: str | None) -> float:
        ratios = [self.known.get(word, self.other) for word in WORD.findall((text or "").lower())]
        if len(ratios) <= PASSAGE:
            return sum(ratios) / PASSAGE
        sums = ratios
        for k in range(1, PASSAGE):
            sums = list(map(add, sums, ratios[k:]))
        return max(sums) / PASSAGE


@dataclass(frozen=True)
class ToxicityModel:
    ratios: WordRatios
    slope: float
    offset: float


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts hold each word, by label and part."""
    counts: Counter = Counter()

    def rows() -> pd.DataFrame:
        return pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["word", "cell", "n"])

    for batch in batches:
        for text, toxic, part in zip(batch["text"], batch["toxic"], batch["part"]):
            counts.update((word, int(toxic) * PARTS + int(part)) for word in set(WORD.findall((text or "").lower())))
            if len(counts) > HELD_WORDS:
                yield rows()
                counts.clear()
    if counts:
        yield rows()


def smooth(counts: np.ndarray, texts: np.ndarray, total: float, first_three: float, shared_total: float) -> np.ndarray:
    """Kneser-Ney probabilities of words in one class.

    ``counts`` are the class's and ``texts`` those of all labelled texts.
    ``total`` sums the class's counts, ``first_three`` the same with no word
    counted more than three times, and ``shared_total`` all of ``texts``.
    """
    freed = DISCOUNT * first_three / max(total, 1)
    return (counts - DISCOUNT * np.minimum(counts, 3)) / max(total, 1) + freed * (texts + 0.5) / shared_total


def _fit_ratios(words: DataFrame) -> list[WordRatios]:
    """The ratios by all labelled texts, then by those without each part.

    ``words`` hold the counts ``c0`` to ``c7``: ordinary texts of each part, then toxic ones.
    """
    def left(toxic: int, without: int) -> str:
        return "(" + " + ".join(f"c{toxic * PARTS + p}" for p in range(PARTS) if p != without) + ")"

    cuts = range(-1, PARTS)
    sums = words.selectExpr(*[f"double(coalesce(sum({e}), 0))" for cut in cuts for e in (
        left(0, cut), left(1, cut), f"least({left(0, cut)}, 3)", f"least({left(1, cut)}, 3)", f"double({left(0, cut)} + {left(1, cut)} > 0) / 2")]).first()
    # As many rows as words that several toxic texts share; the labelled texts bound them.
    kept = words.where(f"{left(1, -1)} >= {MIN_TOXIC}").toArrow().to_pandas()
    counts = kept[[f"c{i}" for i in range(2 * PARTS)]].to_numpy(np.float64).reshape(-1, 2, PARTS)
    found = []
    for i, cut in enumerate(cuts):
        own = counts.sum(axis=2) - (counts[:, :, cut] if cut >= 0 else 0)
        total, first_three, halves = sums[5 * i:5 * i + 2], sums[5 * i + 2:5 * i + 4], sums[5 * i + 4]
        shared = sum(total) + halves + 1
        ordinary, toxic = (smooth(own[:, k], own.sum(axis=1), total[k], first_three[k], shared) for k in (0, 1))
        settled = own[:, 1] >= MIN_TOXIC
        ratio = np.log(toxic[settled] / ordinary[settled]) if all(total) else np.zeros(settled.sum())
        other = float(np.log(first_three[1] / total[1] * total[0] / first_three[0])) if all(total) else 0.0
        found.append(WordRatios(dict(zip(kept["word"][settled].tolist(), ratio.tolist())), other))
    return found


def _curve(x: np.ndarray, ones: np.ndarray, rows: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through counted outcomes in ascending ``x``.

    The curve crosses one half where the fewest labels contradict it. A plain
    fit would let a few wrong labels among clear texts move that point far.
    """
    if not ones.sum():
        return 1.0, -2.0
    wrong = np.concatenate([[0], np.cumsum(ones)]) + np.concatenate([[0], np.cumsum((rows - ones)[::-1])])[::-1]
    best = np.flatnonzero(wrong == wrong.min())
    edges = np.concatenate([[x[0] - STEP], (x[1:] + x[:-1]) / 2, [x[-1] + STEP]])
    middle = float(edges[best[len(best) // 2]])
    slope = 1.0
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(slope * (x - middle), -30, 30)))
        gradient = float(((x - middle) * (ones - rows * chance)).sum())
        curvature = float(((x - middle) ** 2 * rows * chance * (1 - chance)).sum()) + 1e-9
        slope = float(np.clip(slope + gradient / curvature, slope / 3, slope * 3))
    return slope, -slope * middle


def fit_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic", max_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on rows whose label is 0 or 1; beyond ``max_rows`` of them, on about that many chosen by the text's hash.

    Only words that toxic texts share and a histogram of the evidence reach the
    driver. Without labelled rows every text scores the same.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)")
    total = rows.count()
    if total > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * max_rows // total)
    rows = rows.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "text"), F.lit(PARTS)).cast("int"))
    cells = [F.coalesce(F.sum(F.when(F.col("cell") == i, F.col("n"))), F.lit(0)).alias(f"c{i}") for i in range(2 * PARTS)]
    whole, *others = _fit_ratios(stored(rows.mapInPandas(_count, "word string, cell int, n long").groupBy("word").agg(*cells)))

    @F.pandas_udf("double")
    def unseen(texts: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([others[p].evidence(t) for t, p in zip(texts, parts)], dtype="float64")

    bins = (rows.groupBy(F.round(unseen("text", "part") / STEP).alias("bin"))
            .agg(F.sum("toxic").alias("ones"), F.count("*").alias("rows")).toPandas().astype("float64").sort_values("bin"))
    return ToxicityModel(whole, *_curve(bins["bin"].to_numpy() * STEP, bins["ones"].to_numpy(), bins["rows"].to_numpy()))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, from 0 to 1; null and empty texts get the curve's value at no evidence."""
    @F.pandas_udf("double")
    def evidence(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.ratios.evidence(t) for t in batch], dtype="float64")

    return 1 / (1 + F.exp(-(evidence(text) * model.slope + model.offset)))
