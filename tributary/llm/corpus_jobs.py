"""Corpus jobs: each applies one operator to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.alignment import align_tokens, score_links
from tributary.llm.decontaminate import contamination, find_passages
from tributary.llm.line_dedup import remove_boilerplate
from tributary.llm.mixing import mix_sources, word_count
from tributary.llm.packing import pack
from tributary.llm.quality import score_quality, train_quality
from tributary.llm.ranked_search import search_ranked
from tributary.llm.repeated_passages import remove_repeated_passages
from tributary.llm.sampling import id_remainder
from tributary.llm.simhash import near_duplicates
from tributary.llm.storage import saved
from tributary.llm.text_labels import detect_language, score_toxicity, train_language, train_toxicity
from tributary.llm.topk_search import top_k

TOXIC_SCORE = 0.7
GOOD_SCORE = 0.3
#: The id that ends each document in packed sequences.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names: by default the word-level BPE."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sources share: what is left to learn from."""
    return remove_boilerplate(_table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors most like each twentieth vector, for recall checks of other indexes."""
    return top_k(_table(spark, folder, "embeddings"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and whether that taints it."""
    found = find_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return contamination(found).select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity; a third of the labels is held out to judge the model."""
    docs, held_out = _table(spark, folder, "documents"), id_remainder("doc_id", 3) == 1
    model = train_toxicity(docs, _table(spark, folder, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality; a fifth of the labels is held out to judge the model."""
    docs, held_out = _table(spark, folder, "documents"), id_remainder("doc_id", 5) == 0
    model = train_quality(docs, _table(spark, folder, "labels").filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; a third of the known languages is held out."""
    docs, held_out = _table(spark, folder, "documents"), id_remainder("doc_id", 3) == 1
    return detect_language(docs, train_language(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    pieces = pack(_table(spark, folder, "documents"), tokenizer_file(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents already have, and what is left of it."""
    cleaned = remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, and how usual those matches are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = align_tokens(_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = saved(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return score_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_like_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to judge leaks that are no exact copies."""
    return search_ranked(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a training mix with set weights per source."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"))
    return mix_sources(saved(docs, "sizes")).select("doc_id", "size", "source_size", "target", "taken")
