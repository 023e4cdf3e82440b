"""Score documents for toxicity by their toxic passages.

Words get log-odds of appearing in toxic rather than clean documents. A rare
word's counts are joined to a Dirichlet prior centred on the log-odds of its
first letters, theirs to one centred on zero, so inflected and compound forms
share what is known of their stem. A linear scan then finds every passage whose
summed log-odds cannot be raised by making it longer or shorter.

In clean text the best passage of n words scores above S with a probability of
about 1 - exp(-K n exp(-S)). K is fitted on clean documents; a passage counts
by how far its score lies beyond what that law expects of a clean text of the
same length. A logistic curve turns the sum over passages into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.llm.common import stored, texts

#: Labelled documents that the word scores are learned from, at most.
LEARNING_DOCUMENTS = 60_000
#: Letters of the stems that a word falls back to, longest first.
STEMS = (7, 5)
PRIOR = 2.0
#: A score is kept from this many toxic documents on, if it is high enough.
LEAST_TOXIC, LEAST_SCORE = 3, 1.0
EDGES = ".,;:!?\"'()[]{}*#$%&|<>=-_/\\`~"


class ToxicityModel(NamedTuple):
    """Word and stem scores, the score of all other words, and the calibration."""

    scores: dict[str, float]
    rest: float
    log_k: float = 0.0
    slope: float = 1.0
    offset: float = 0.0


class Passage(NamedTuple):
    """Words ``start`` to ``end`` of a text and their summed log-odds."""

    start: int
    end: int
    score: float


def features(word: str) -> list[str]:
    """A word without punctuation, then its stems; stems end in ``*``."""
    word = word.strip(EDGES)
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


def log_odds(toxic: float, clean: float, share: float, centre: float = 0.0) -> float:
    """Log-odds of a count pair against the toxic share of all words.

    ``PRIOR`` extra observations lie at ``centre``, the log-odds without data.
    """
    prior = share * math.exp(centre)
    prior /= prior + 1 - share
    return (math.log((toxic + PRIOR * prior) / (clean + PRIOR * (1 - prior)))
            - math.log(share / (1 - share)))


def passages(scores: list[tuple[int, float]], rest: float) -> list[Passage]:
    """All maximal passages, given the (place, score) of each scored word.

    Words between them score ``rest``, which is below zero. The passages are
    disjoint and in order.
    """
    # Start, end, sum before, sum at end, and the nearest earlier passage that starts lower.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in scores:
        total += rest * (place - last - 1)
        before, last = total, place
        total += score
        if score <= 0:
            continue
        start, low = place, before
        while True:
            # The nearest earlier passage that starts lower can only be joined if it ends lower.
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
        found.append((start, place + 1, low, total, j))
    return [Passage(a, b, high - low) for a, b, low, high, _ in found]


class Scorer:
    """Finds the toxic passages of texts; keeps the scores of words it has seen."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.seen: dict[str, float | None] = {}

    def _word(self, word: str) -> float | None:
        return next((self.model.scores[x] for x in features(word) if x in self.model.scores), None)

    def passages(self, text: str) -> tuple[int, list[Passage]]:
        """The number of words of a text and its maximal passages."""
        words = text.lower().split()
        seen = self.seen
        if len(seen) > 300_000:
            seen.clear()
        for word in set(words).difference(seen):
            seen[word] = self._word(word)
        scored = [(i, x) for i, x in enumerate(map(seen.__getitem__, words)) if x is not None]
        return len(words), passages(scored, self.model.rest)

    def evidence(self, text: str) -> float:
        """How far the passages lie beyond those of a clean text of this length."""
        n, found = self.passages(text)
        expected = self.model.log_k + math.log(n + 1)
        # Only the first is the best one; passages that tie with it count as further ones.
        best, *further = sorted((x.score for x in found), reverse=True) or [0.0]
        return max(best - expected, -20.0) + sum(max(0.0, x - expected) for x in further)

    def chance(self, text: str) -> float:
        """The calibrated probability that a text is toxic."""
        x = self.model.slope * self.evidence(text) + self.model.offset
        return 1 / (1 + math.exp(-min(max(x, -30.0), 30.0)))


def learn(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn a model from ``documents`` and ``labels`` (``doc_id``, ``toxic``).

    At most ``LEARNING_DOCUMENTS`` labelled documents are used, chosen by a hash
    of their id. Rows with a null id or label are left out. Without any toxic
    or any clean document the model finds nothing and scores every text near
    the toxic share.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARNING_DOCUMENTS))
    # Bounded by LEARNING_DOCUMENTS rows of two numbers.
    rows = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select("text", "toxic"), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, held = (Counter(), Counter()), (Counter(), Counter())
            for text, toxic in zip(texts(batch), batch.column("toxic").to_pylist()):
                own = Counter(text.lower().split())
                parts: Counter = Counter()
                for word, n in own.items():
                    for x in features(word):
                        parts[x] += n
                words[toxic > 0].update(parts)
                held[toxic > 0].update(parts.keys())
                words[toxic > 0][""] += sum(own.values()) - parts[""]
            names = list(words[0] | words[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), *(pa.array([c[x] for x in names], pa.int64())
                                    for c in (words[1], words[0], held[1]))],
                ["name", "toxic", "clean", "toxic_docs"])

    counted = stored(rows.mapInArrow(count, "name string, toxic bigint, clean bigint, toxic_docs bigint")
                     .groupBy("name").agg(*(F.sum(x).alias(x) for x in ("toxic", "clean", "toxic_docs"))),
                     "word-labels")
    total = counted.where("name = ''").first()
    if not total or not total.toxic or not total.clean:
        return ToxicityModel({}, -1.0, 0.0, 0.0, 10.0 if total and total.toxic else -10.0)
    share = total.toxic / (total.toxic + total.clean)
    often = (counted.where((F.col("toxic_docs") >= LEAST_TOXIC) & (F.col("name") != ""))
             .where(F.col("toxic") > share * (F.col("toxic") + F.col("clean")))
             .collect())  # no more words than the sample of LEARNING_DOCUMENTS texts can hold
    return calibrated(rows, _scores({x.name: (x.toxic, x.clean) for x in often},
                                    total.toxic, total.clean))


def _scores(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> ToxicityModel:
    share, scores = toxic / (toxic + clean), {}
    for name in sorted(counts, key=lambda x: (not x.endswith("*"), len(x), x)):
        stems = [x for x in features(name.rstrip("*")) if x != name and x in scores]
        scores[name] = log_odds(*counts[name], share, scores[stems[0]] if stems else 0.0)
    scores = {x: s for x, s in scores.items() if s >= LEAST_SCORE}
    listed = [sum(counts[x][k] for x in scores if not x.endswith("*")) for k in (0, 1)]
    rest = math.log((toxic - listed[0] + 1) / (toxic + 1)) - math.log(
        (clean - listed[1] + 1) / (clean + 1))
    return ToxicityModel(scores, min(rest, -0.01))


def calibrated(rows: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit K on the clean rows, then the logistic curve on all of them."""
    def measure(model: ToxicityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            found, kept = [], []
            for text in texts(batch):
                n, parts = scorer.passages(text)
                kept.append((n + 1) * math.exp(-max((x.score for x in parts), default=0.0)))
                found.append(round(4 * scorer.evidence(text)) / 4)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(kept), pa.array(found)],
                                             ["toxic", "reach", "evidence"])

    schema = "toxic int, reach double, evidence double"
    reach = (rows.mapInArrow(lambda x: measure(model, x), schema).where("toxic = 0")
             .agg(F.avg("reach").alias("reach")).first().reach)
    model = model._replace(log_k=-math.log(reach))
    # Evidence is rounded to quarters between -20 and a few hundred, so few rows come back.
    bins = (rows.mapInArrow(lambda x: measure(model, x), schema).groupBy("evidence")
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect())
    slope, offset = _logistic(np.array([(x.evidence, x.toxic, x.n) for x in bins], float))
    return model._replace(slope=slope, offset=offset)


def _logistic(bins: np.ndarray) -> tuple[float, float]:
    """Newton steps for a one-variable logistic curve over (x, positives, n)."""
    x, hits, n = bins.T
    design, w = np.column_stack([x, np.ones_like(x)]), np.array([0.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (hits - n * p) - 0.01 * w
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that the whole ``text`` is toxic.

    Returns ``doc_id`` and ``score`` for every row, repeated and null ids
    included. Null and empty texts get the score of a text without passages.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([scorer.chance(x) for x in texts(batch)], pa.float64())],
                ["doc_id", "score"])

    return (documents.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(score, "doc_id bigint, score double"))


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows whose text is toxic with a chance below ``threshold``, unchanged."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            yield batch.filter(pa.array([scorer.chance(x) < threshold for x in texts(batch)], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
