"""Identify the language of a text: its family first, then the language within the family.

At both levels one linear support vector machine for each pair of classes
votes, so closely related languages meet in machines of their own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.graph import saved

#: Languages by family; one that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
}
FAMILY = {lang: family for family, langs in FAMILIES.items() for lang in langs}
#: Buckets that byte trigrams are hashed to.
BUCKETS = 1 << 12
#: ASCII bytes that are not letters become spaces: digits and marks tell nothing of the language.
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def trigrams(text: str | None) -> np.ndarray:
    """Hashed byte trigrams of the lower-cased words of a whole text, as a vector of length 1."""
    raw = b" " + b" ".join((text or "").lower().encode().translate(LETTERS).split()) + b" "
    b = np.frombuffer(raw, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(BUCKETS)
    key = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(32 - 12)
    counts = np.sqrt(np.bincount(key, minlength=BUCKETS))
    return counts / np.linalg.norm(counts)


@F.pandas_udf(T.ArrayType(T.FloatType()))
def features(text: pd.Series) -> pd.Series:
    return pd.Series([trigrams(t).astype(np.float32) for t in text], dtype=object)


class Votes:
    """One-versus-one machines over some classes; ``planes`` maps a pair to the weights and offset that favour its first."""

    def __init__(self, classes: list[str], planes: dict[tuple[str, str], tuple[np.ndarray, float]]):
        self.classes, self.pairs = classes, [tuple(map(classes.index, p)) for p in planes]
        self.weights = np.array([w for w, _ in planes.values()]).reshape(-1, BUCKETS)
        self.offsets = np.array([b for _, b in planes.values()])

    def __call__(self, x: np.ndarray) -> tuple[str, float]:
        """The class with most votes, ties to the larger sum of margins, and how sure its closest duel was (0 to 1)."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = self.weights @ x + self.offsets
        duels = np.zeros((len(self.classes), len(self.classes)))
        for (a, b), m in zip(self.pairs, margins):
            duels[a, b], duels[b, a] = m, -m
        best = max(range(len(duels)), key=lambda i: ((duels[i] > 0).sum(), duels[i].sum()))
        return self.classes[best], float(1 / (1 + np.exp(-2 * np.delete(duels[best], best).min())))


def fit_votes(rows: DataFrame, label: str, classes: list[str]) -> Votes:
    """Train a machine for each pair of classes on the ``x`` of their rows."""
    planes = {}
    for a, b in combinations(classes, 2):
        pair = rows.where(F.col(label).isin(a, b)).select("x", (F.col(label) == a).cast("double").alias("label"))
        model = LinearSVC(featuresCol="x", maxIter=15, regParam=1e-3, standardization=False).fit(pair)
        planes[a, b] = model.coefficients.toArray(), model.intercept
    return Votes(classes, planes)


def language_of(docs: DataFrame, sample: int = 300):
    """Fit on labelled documents and return a column function: text to (lang, score).

    ``docs`` has ``doc_id``, ``text`` and ``lang``.  Of each language at most
    ``sample`` documents that have letters are learnt from, picked by a hash of their id and
    text; rows with NULL ``lang`` are not.  A text that is NULL or has no
    letters is ``und`` with score 0, and so is every text if there is nothing
    to learn from.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.xxhash64("doc_id", "text").alias("pick"))
    # A hash below twice the sample's share of a language leaves few of its documents to rank, however many it has.
    share = known.groupBy("lang").agg((F.lit(2 * sample) / F.count("*")).alias("share"))
    few = F.pmod("pick", F.lit(1_000_000)) <= F.col("share") * 1_000_000
    place = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    picked = (known.select("lang", "pick").join(F.broadcast(share), "lang").where(few).select("lang", "pick").distinct()
              .withColumn("place", place).where(F.col("place") <= sample).drop("place"))
    texts = known.join(F.broadcast(picked), ["lang", "pick"]).dropDuplicates(["lang", "pick"])
    rows = saved(texts.select("lang", features("text").alias("x")), "language-sample").select("lang", array_to_vector("x").alias("x"))
    langs = sorted(r.lang for r in rows.select("lang").distinct().collect())
    families = {lang: FAMILY.get(lang, lang) for lang in langs}
    names = sorted(set(families.values()))
    if langs:
        family = F.create_map(*(F.lit(x) for pair in families.items() for x in pair))[F.col("lang")]
        first = fit_votes(rows.withColumn("family", family), "family", names)
        then = {f: fit_votes(rows, "lang", [x for x in langs if families[x] == f]) for f in names}

    @F.pandas_udf("lang string, score double")
    def identify(text: pd.Series) -> pd.DataFrame:
        out = []
        for t in text:
            if not langs or t is None or not any(map(str.isalpha, t)):
                out.append(("und", 0.0))
                continue
            x = trigrams(t)
            family, sure = first(x)
            lang, surer = then[family](x)
            out.append((lang, sure * surer))
        return pd.DataFrame(out, columns=["lang", "score"])

    return identify
