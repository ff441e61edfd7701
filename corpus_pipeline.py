"""From raw documents to packed training sequences, stage by stage.

``run(spark, folder)`` applies ``STAGES`` in order to the ``documents`` table of a folder.
Each stage's result is written to the shared work folder and read back as the next one's
input, so a run that loses executors repeats only their tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import corpus_jobs
from tributary.llm.decontaminate import contamination, find_passages
from tributary.llm.line_dedup import remove_boilerplate
from tributary.llm.packing import pack
from tributary.llm.simhash import keep_one_of_each
from tributary.llm.storage import saved
from tributary.llm.text_labels import score_toxicity, train_toxicity

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Columns that stages read or change; others only pass through.
USED = ("doc_id", "text", "source", "n_chars")


def keeping_columns(stage: Stage) -> Stage:
    """``stage`` with the columns it does not use out of its way, so that no name clashes."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = [c if c in USED else f"_passed_{k}" for k, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), folder).select(*names).toDF(*docs.columns)

    return run


@keeping_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts, learnt from the folder's labels."""
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_toxicity(docs, model, docs.columns)
    return scored.filter(F.col("score") < corpus_jobs.TOXIC_SCORE).drop("score")


@keeping_columns
def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many sources share; their length follows."""
    cleaned = remove_boilerplate(docs)
    return cleaned.withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    ).select(*docs.columns)


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each(docs)


@keeping_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not repeat the folder's benchmark items."""
    found = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return contamination(found).filter("not contaminated").select(*docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and places in training sequences."""
    return pack(docs, corpus_jobs.tokenizer_file(), corpus_jobs.END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents, with all stages applied."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
