"""Document quality learned from preferences between pairs of documents.

A Bradley-Terry model gives every document a strength; the chance that one is
preferred to another is the logistic function of the difference in strength.
Strength is linear in text features, so learning it is a logistic loss on
feature differences of (good, bad) pairs.  Every labelled good document is
compared with every bad one.  This takes no list of pairs: what a document's
comparisons add depends only on its own strength and on how many documents of
the other kind have which strength.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.graph import saved, working_tables

#: The score at the threshold quantile.
CUT = 0.3
#: Distance of the points at which documents are counted by strength.
STEP = 0.001
#: Documents of either kind that a group holds on average, if there are as many.
GROUP = 500
#: Strengths are told apart to this many decimals where the threshold is sought.
DECIMALS = 3


def text_features(text: str | None) -> np.ndarray:
    """Shares of each ASCII character, repetition and length of one whole text."""
    raw = (text or "").encode()
    words, lines = raw.split(), raw.splitlines()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    ascii_share = np.sqrt(counts[:128] / max(len(raw), 1))
    n = max(len(words), 1)
    shape = [
        counts[65:91].sum() / max(len(raw), 1),
        counts[128:].sum() / max(len(raw), 1),
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(words)) / n,
        len(set(lines)) / max(len(lines), 1),
        np.log1p(len(words)) / 10,
        min(len(raw) / n, 50) / 10,
    ]
    return np.concatenate([ascii_share, shape])


@F.pandas_udf(T.BinaryType())
def features(text: pd.Series) -> pd.Series:
    """``text_features`` as the bytes of 32-bit floats."""
    return pd.Series([text_features(t).astype(np.float32).tobytes() for t in text], dtype=object)


def unpacked(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), SIZE).astype(float)


SIZE = len(text_features(""))


def dealt(rows: DataFrame, good: int, bad: int) -> DataFrame:
    """Groups of labelled ``rows`` (doc_id, quality, x) as lists ``good`` and ``bad`` of features.

    The rarer kind is dealt into groups of some ``GROUP`` documents.  Each of
    these is repeated until the other kind, too, fits in groups of that size,
    so every document meets documents of the other kind.
    """
    parts = max(min(good, bad) // GROUP, 1)
    times = max(max(good, bad) // (parts * GROUP), 1)
    rarer = F.col("quality") == int(good < bad)
    part, copy = F.pmod(F.xxhash64("doc_id"), F.lit(parts)), F.pmod(F.xxhash64("doc_id", F.lit("copy")), F.lit(times))
    copies = F.when(rarer, F.sequence(F.lit(0), F.lit(times - 1))).otherwise(F.array(copy.cast("int")))
    return (rows.select("quality", "x", part.alias("part"), F.explode(copies).alias("copy")).groupBy("part", "copy")
            .agg(*[F.collect_list(F.when(F.col("quality") == q, F.col("x"))).alias(name) for q, name in ((1, "good"), (0, "bad"))])
            .select("good", "bad"))


def strength(w: np.ndarray) -> Column:
    """Strength under weights ``w`` of a document with features ``x``."""
    @F.pandas_udf("double")
    def weighed(x: pd.Series) -> pd.Series:
        return pd.Series(unpacked(list(x)) @ w)

    return weighed(F.col("x"))


def upsets(rows: DataFrame, w: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Points of strength; the chance that a good document there loses to a bad one, and that a bad one there beats a good one.

    Both are means over all documents of the other kind in ``rows``
    (quality, x).  Each of these counts at the two points beside its strength,
    the more the nearer it is.
    """
    found = (rows.select("quality", (strength(w) / STEP).alias("place")).groupBy("quality", F.floor("place").alias("point"))
             .agg(F.count("*").alias("n"), F.sum("place").alias("places")).toPandas())
    first = found["point"].min()
    at, beyond = found["point"] - first, found["places"] - found["n"] * found["point"]
    share = np.zeros((2, at.max() + 2))
    np.add.at(share, (found["quality"], at), found["n"] - beyond)
    np.add.at(share, (found["quality"], at + 1), beyond)
    share /= share.sum(1, keepdims=True)
    size = share.shape[1]
    wins = 1 / (1 + np.exp(-np.clip(STEP * np.arange(1 - size, size), -30, 30)))
    return STEP * (first + np.arange(size)), np.convolve(share[0], wins[::-1], "valid"), np.convolve(share[1], wins, "valid")


def curvature(good: np.ndarray, bad: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Curvature, row by row, of the log-likelihood that each of ``good`` outranks each of ``bad``."""
    miss = 1 / (1 + np.exp(np.clip((good @ w)[:, None] - bad @ w, -30, 30)))
    sure = miss * (1 - miss)
    cross = good.T @ sure @ bad
    return ((good.T * sure.sum(1)) @ good + (bad.T * sure.sum(0)) @ bad - cross - cross.T).ravel()


def fit_preferences(rows: DataFrame, groups: DataFrame, weight: float, l2: float = 1.0) -> np.ndarray:
    """Weights under which the good documents of ``rows`` outrank the bad ones: Newton steps on the logistic loss of all pairs.

    All pairs together weigh ``weight``.  ``groups`` are the same documents,
    ``dealt``.  The curvature comes from the pairs inside groups; it sets how
    far a step goes, not where the steps end.  Tasks hand on nothing but sums.
    """
    w = np.zeros(SIZE)
    for _ in range(50):
        points, loses, beats = upsets(rows, w)

        def summed(batches: Iterator[pd.DataFrame], w: np.ndarray = w, points: np.ndarray = points,
                   loses: np.ndarray = loses, beats: np.ndarray = beats) -> Iterator[pd.DataFrame]:
            total = np.zeros(2 * SIZE + SIZE ** 2 + 3)
            for batch in batches:
                for good, bad in zip(map(unpacked, batch["good"]), map(unpacked, batch["bad"])):
                    total += np.concatenate([np.interp(good @ w, points, loses) @ good, np.interp(bad @ w, points, beats) @ bad,
                                             curvature(good, bad, w), [len(good), len(bad), len(good) * len(bad)]])
            yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

        sums = groups.mapInPandas(summed, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        up, down, curve, (good, bad, pairs) = np.split(sums.sort_values("at")["value"].to_numpy(), [SIZE, 2 * SIZE, -3])
        # Means, as groups repeat each document of the rarer kind equally often.
        slope, curve = weight * (up / good - down / bad), weight * curve.reshape(SIZE, SIZE) / pairs
        step = np.linalg.solve(curve + l2 * np.eye(SIZE), slope - l2 * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w.round(6)  # sums taken in another order give the same weights


def quantile(rows: DataFrame, w: np.ndarray, share: float) -> float:
    """The strength below which ``share`` of the documents in ``rows`` (x) lie, between the two nearest ones."""
    found = rows.groupBy(F.round(strength(w), DECIMALS).alias("strength")).count().toPandas().sort_values("strength")
    upto = found["count"].cumsum().to_numpy()
    place = share * (upto[-1] - 1)
    near = np.searchsorted(upto, [np.floor(place), np.ceil(place)], side="right")
    low, high = found["strength"].to_numpy()[near]
    return float(low + (high - low) * (place % 1))


def quality_score(docs: DataFrame, labels: DataFrame, rivals: int = 20) -> Column:
    """Fit on all labelled documents and return the score expression over a ``text`` column.

    ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1) hold the
    rows to learn from.  What a bad document's comparisons tell weighs as much
    as ``rivals`` of them.  The threshold is the quantile of all labelled
    documents' strengths at their share of bad ones; there the score is ``CUT``.

    NULL text counts as empty; NULL ids and labels are not learnt from;
    repeated label rows count once.  Without both kinds of label every score
    is 0.5.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    with working_tables():
        # Features are short, whatever the texts; so they are what a join may have to shuffle.
        rows = saved(docs.select("doc_id", features("text").alias("x")).join(known, "doc_id"), "labelled")
        good, bad = rows.agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).first()
        if not good or not bad:
            return F.lit(0.5)
        weights = fit_preferences(rows, saved(dealt(rows, good, bad), "groups"), rivals * bad)
        threshold = quantile(rows, weights, bad / (good + bad))
    offset = np.log(CUT / (1 - CUT)) - threshold

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        strength = np.array([text_features(t) @ weights for t in text], dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(strength + offset, -500, 500))))

    return score(F.col("text"))
