"""Corpus jobs over the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.decontamination import find_leaks
from carestar.llm.filter_audit import audit_filters
from carestar.llm.language import identify_languages
from carestar.llm.licenses import license_summary
from carestar.llm.mixing import mix_sources
from carestar.llm.neighbours import nearest_neighbours
from carestar.llm.passages import remove_shared_passages
from carestar.llm.quality import score_quality
from carestar.llm.repeats import remove_repeats
from carestar.llm.secrets import credential_digest
from carestar.llm.simhash import near_duplicate_groups
from carestar.llm.urls import judge_urls
from carestar.sources.tables import read_table


def held_out():
    """Whether a document is kept out of training: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, at most four differing bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts, digest and places."""
    return credential_digest(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, also with other numbers or names."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """As many words as the corpus has, mixed as evenly over sources as four repeats allow."""
    return mix_sources(read_table(spark, folder, "documents"), max_repeats=4.0)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    return remove_repeats(read_table(spark, folder, "documents"), length=100, digest=True)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence wording in every document."""
    return license_summary(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels of documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    found = score_quality(docs, read_table(spark, folder, "labels").where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which site rule."""
    return judge_urls(read_table(spark, folder, "pages"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, in every order they could run in."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 13 words that an earlier document has."""
    return remove_shared_passages(read_table(spark, folder, "documents"), length=13, digest=True)
