"""Find personal data and the terms around it that give it away.

Addresses, card and phone numbers are found by their form.  The words of the
texts that hold them are then weighed by information theory: a word that is seldom met without a
certain address or number tells a reader which one was there, even after the
value itself is removed.  Everything is built from SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.graph import saved

#: Form of each kind.  A match can only begin where a run of its first characters does, or right
#: after the last match (\G), so a long run without a match is read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
#: Four numbers up to 255.
BYTES = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"
#: A term is a word of letters; names can be short.
TERM = r"\p{L}+"


@dataclass(frozen=True)
class Disclosure:
    """When a term gives a value away.

    A term discloses a value in the same text if their pointwise mutual
    information reaches ``most`` times the value's own
    information, both estimated over all documents: a rare word in the
    only text that holds a value is judged like any other.  As a single text
    would prove that of each of its rare words, a term must also stand within
    ``near`` characters of a value in one of the texts.
    """

    most: float = 0.9
    near: int = 60


def luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    each = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), lambda d: d.cast("int"))
    doubled = F.transform(each, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def valid(kind: Column, value: Column) -> Column:
    """Whether a match of a kind's form can be such a value."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(kind == "ip", value.rlike(BYTES))
            .when(kind == "card", F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def matches(text: Column, kind: str, near: int) -> Column:
    """Every match of a kind with the length of the text between the last one and it.

    ``head`` and ``tail`` are the whole words in the first and last ``near`` characters of that text.
    """
    def edge(gap: Column, start: int, cut: str) -> Column:
        return F.when(F.length(gap) > near, F.regexp_replace(F.substring(gap, start, near + 1), cut, "")).otherwise(gap)

    hits, gaps = F.regexp_extract_all(text, F.lit(KINDS[kind]), F.lit(0)), F.split(text, KINDS[kind], -1)
    rows = F.transform(F.arrays_zip(hits, gaps), lambda z: F.struct(
        F.lit(kind).alias("kind"), z["0"].alias("value"), F.length(z["1"]).alias("gap"),
        edge(z["1"], 1, r"\p{L}+$").alias("head"), edge(z["1"], -near - 1, r"^\p{L}+").alias("tail")))
    possible = F.contains(text, F.lit("@")) if kind == "email" else text.rlike("[0-9][^A-Za-z]*[0-9]")
    return F.when(possible & text.rlike(KINDS[kind]), rows).otherwise(F.array())


def find_spans(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """Spans of personal data in every ``docs.text``, and of the terms that disclose it.

    Returns one row per document: ``doc_id`` and ``spans``, sorted structs of
    ``place`` (0 to 3 for email, ip, card and phone, 4 for a term), ``start``, ``end`` (in characters, ``end`` exclusive)
    and ``kind``.  NULL text counts as empty.

    A term is marked wherever it stands in a text with a value that it gives
    away, but not within a value.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.monotonically_increasing_id().alias("row_id"), text.alias("text"),
                        F.concat(*(matches(text, k, rule.near) for k in KINDS)).alias("hits"))
    rows = saved(found.withColumn("text", F.when(F.size("hits") > 0, F.col("text"))), "personal-data")
    one = rows.where(F.size("hits") > 0).select("row_id", F.posexplode("hits").alias("i", "hit")).select("row_id", "i", "hit.*")
    so_far = Window.partitionBy("row_id", "kind").orderBy("i")
    beside = F.concat_ws(" ", "tail", F.lead("head").over(so_far))
    placed = (one.withColumn("end", F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(so_far)).withColumn("beside", beside)
              .where(F.col("value").isNotNull() & valid(F.col("kind"), F.col("value")))
              .withColumn("start", F.col("end") - F.length("value")))
    placed = saved(placed.select("row_id", "kind", "value", "start", "end", "beside"), "values")
    telling = disclosing(docs, rows, placed, rule).groupBy("row_id").agg(F.collect_set("term").alias("terms"))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    every = (placed.select("row_id", place.alias("place"), "start", "end", "kind")
             .union(occurrences(rows.select("row_id", "text").join(telling, "row_id"))
                    .select("row_id", F.lit(len(KINDS)), "start", "end", F.lit("term"))))
    before = Window.partitionBy("row_id").orderBy("start", "place").rowsBetween(Window.unboundedPreceding, 0)
    is_value = F.col("place") < len(KINDS)
    every = (every.withColumn("covered", F.coalesce(F.max(F.when(is_value, F.col("end"))).over(before), F.lit(0)))
             .where(is_value | (F.col("end") > F.col("covered"))))
    spans = every.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("place", "start", "end", "kind"))).alias("spans"))
    return rows.select("doc_id", "row_id").join(spans, "row_id", "left").select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def terms_of(text: Column) -> Column:
    """The different terms of a text in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def occurrences(texts: DataFrame) -> DataFrame:
    """``row_id``, ``start`` and ``end`` of every place in ``text`` where one of its ``terms`` stands."""
    words, gaps = F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), F.split("text", TERM, -1)
    pieces = F.transform(F.arrays_zip(words, gaps), lambda z: F.struct(
        F.length(z["0"]).alias("size"), F.length(z["1"]).alias("gap"), F.array_contains("terms", F.lower(z["0"])).alias("told")))
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row_id").orderBy("i"))
    return (texts.select("row_id", F.posexplode(pieces).alias("i", "piece")).select("row_id", "i", "piece.*")
            .withColumn("end", end).where("told").select("row_id", (F.col("end") - F.col("size")).alias("start"), "end"))


def disclosing(docs: DataFrame, rows: DataFrame, values: DataFrame, rule: Disclosure) -> DataFrame:
    """The (``row_id``, ``term``) of which the term gives away a value in that document.

    With n documents of which n_v hold the value, n_t the term and n_vt both,
    the mutual information log(n n_vt / (n_v n_t)) is set against the value's
    information log(n / n_v).

    Values held by the same documents are weighed as one.  As n_vt is at most
    n_v, a term in more than n (n_v / n)^most documents can't disclose the
    value, so only rarer ones are paired with it.  Only terms that stand near a
    value in one of these documents count, but then in all of them.
    """
    n = max(rows.count(), 1)
    held = values.select("row_id", "kind", "value").distinct()
    holders = held.groupBy("kind", "value").agg(F.count("*").alias("n_v"), F.bit_xor(F.xxhash64("row_id")).alias("holders"))
    held = saved(held.join(holders.where(F.col("n_v") < n), ["kind", "value"]).select("row_id", "n_v", "holders").distinct(), "holders")
    most = F.lit(n * (1 + 1e-9)) * F.pow(F.col("n_v") / n, F.lit(rule.most))
    limits = held.groupBy("row_id").agg(F.max(most).alias("limit"))
    highest = limits.agg(F.max("limit")).first()[0] or 0
    common = (docs.select(F.explode(terms_of(F.col("text"))).alias("term")).groupBy(F.xxhash64("term").alias("term_hash"))
              .agg(F.count("*").alias("n_t")).where(F.col("n_t") <= highest))
    terms = (rows.select("row_id", "text").join(limits, "row_id").select("row_id", "limit", F.explode(terms_of(F.col("text"))).alias("term"))
             .withColumn("term_hash", F.xxhash64("term")).join(common, "term_hash").where(F.col("n_t") <= F.col("limit")))
    pairs = saved(terms.select("row_id", "term", "n_t").join(held, "row_id").where(F.col("n_t") <= most), "pairs")
    shared = F.log(n * F.col("n_vt") / (F.col("n_v") * F.col("n_t")))
    told = (pairs.groupBy("holders", "n_v", "term", "n_t").agg(F.count("*").alias("n_vt"))
            .where(shared >= rule.most * F.log(F.lit(n) / F.col("n_v")) - 1e-9))
    near = values.select("row_id", F.explode(terms_of(F.col("beside"))).alias("term")).distinct()
    for known in (told, pairs.join(near, ["row_id", "term"], "left_semi")):
        pairs = pairs.join(known, ["holders", "n_v", "term"], "left_semi")
    return pairs.select("row_id", "term").distinct()


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans are merged into the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    done = F.aggregate(ordered, start, lambda a, s: F.when(s["start"] < a["at"], F.struct(
        a["out"].alias("out"), F.greatest(a["at"], s["end"].cast("long")).alias("at"))).otherwise(F.struct(
            F.concat(a["out"], F.substring(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")), F.lit("["), s["kind"], F.lit("]")).alias("out"),
            s["end"].cast("long").alias("at"))))
    return F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
