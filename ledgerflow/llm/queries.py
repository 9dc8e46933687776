"""The corpus operators over a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontaminate import contaminated, find_passages
from ledgerflow.llm.language_id import language_of
from ledgerflow.llm.language_model import score_texts
from ledgerflow.llm.lexical_search import search
from ledgerflow.llm.minhash import similar_texts
from ledgerflow.llm.mixing import taken_words
from ledgerflow.llm.neighbours import nearest
from ledgerflow.llm.personal_data import KINDS, find_spans
from ledgerflow.llm.quality import CUT, quality_score
from ledgerflow.llm.sharding import shard_documents
from ledgerflow.llm.simhash import near_duplicates
from ledgerflow.llm.url_filter import judge_urls

#: Host, path prefix and verdict of the listed addresses.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def fold(parts: int) -> Column:
    """A fixed part, 0 to ``parts`` - 1, for every ``doc_id``; a NULL id is in the last."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(parts - 1))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; fold 0 of 5 is held out from learning."""
    docs, held_out = table(spark, sf_dir, "documents"), fold(5) == 0
    score = quality_score(docs.where(~held_out), table(spark, sf_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= CUT).cast("int")))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    rows = near_duplicates(table(spark, sf_dir, "documents"), width=3, distance=3, keep=["doc_id"])
    return rows.select("row.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = find_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), keep=["doc_id"])
    ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
                        contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that a mix of the sources to their target weights takes."""
    return taken_words(table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document; the shards' sizes are near equal."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", (F.octet_length(text) + 1).cast("long").alias("size"),
                                                    F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def text_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of every document by words and by bytes; fold 1 of 5 is held out from learning."""
    docs, held_out = table(spark, sf_dir, "documents"), fold(5) == 1
    return score_texts(docs.withColumn("held_out", held_out), ~F.col("held_out"), ["doc_id", "held_out"]).select(
        "row.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    return nearest(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; fold 2 of 4 is held out from learning."""
    docs, held_out = table(spark, sf_dir, "documents"), fold(4) == 2
    found = language_of(docs.where(~held_out))("text")
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and spans of the personal data in every document, with the terms that disclose it."""
    found = find_spans(table(spark, sf_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["place"] < len(KINDS))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether every page may be used, by the listed hosts and paths."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, sf_dir, "pages"), rules, ["page_id"]).select("row.page_id", "host", "path", "rule", "verdict")


def similar_text_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of every document by the similarity of its four-word shingles; the first of each group is kept."""
    rows = similar_texts(table(spark, sf_dir, "documents"), width=4, share=0.8, keep=["doc_id"])
    return rows.select("row.doc_id", "n_shingles", "component_id", F.col("row.doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), k=10)
