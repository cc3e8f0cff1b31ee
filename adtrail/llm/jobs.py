"""Entry points: each applies one operator to the whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.alignment import align_tokens, score_links
from adtrail.llm.decontaminate import find_leaks
from adtrail.llm.embeddings import link_embeddings
from adtrail.llm.extraction import extract_main_text
from adtrail.llm.jaccard import near_duplicates
from adtrail.llm.language import fit_language, identify_language
from adtrail.llm.mixing import mix_sources
from adtrail.llm.quality import describe_texts, fit_quality, score_quality
from adtrail.llm.sentences import remove_repeated_spans
from adtrail.llm.sharding import shard_by_size
from adtrail.llm.suffixes import remove_repeated_bytes
from adtrail.llm.tables import read_table
from adtrail.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from adtrail.session import materialize


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes of each document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, numbered within each shard."""
    sharded = shard_by_size(read_table(spark, data_dir, "documents"), n_shards=8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          "slot", F.lit(None).cast("int").alias("grown_shard"))


def id_fold(folds: int) -> Column:
    """A fold from 0 to ``folds - 1`` by the checksum of doc_id's digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(id_fold(5) != 0)
    model = fit_toxicity(labelled_sample(docs, labels))
    held_out = F.coalesce(id_fold(5) == 0, F.lit(False))
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), width=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, copied or edited, with the passage's place."""
    return find_leaks(read_table(spark, data_dir, "documents"),
                      read_table(spark, data_dir, "benchmark")).drop("row_key")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.95 or more, with their groups."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language(docs.where(id_fold(4) != 2))
    held_out = F.coalesce(id_fold(4) == 2, F.lit(False))
    return identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def documents_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the sentence runs that an earlier document has."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur elsewhere."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents"), length=400).drop("spans")


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out quarter."""
    docs = materialize(describe_texts(
        read_table(spark, data_dir, "documents").select("doc_id", "text")))
    labels = read_table(spark, data_dir, "labels").where(id_fold(4) != 2)
    model = fit_quality(docs.join(labels.select("doc_id", "quality"), "doc_id"))
    held_out = F.coalesce(id_fold(4) == 2, F.lit(False))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def token_alignment_of_documents(spark: SparkSession, data_dir: str,
                                 tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary overlap in every document.

    ``tokenizers`` is the folder with both files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, data_dir, "documents"),
                           os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                         "groups_sha256")
