"""Toxicity scores and languages of documents, by the subword classifier."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tributary.llm.sampling import training_sample
from tributary.llm.subword import SubwordClassifier, train

UNDETERMINED = "und"
_LETTER = r"\pL"


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 8_000) -> SubwordClassifier:
    """A classifier fitted on at most ``rows`` labelled documents, a bounded sample."""
    sample = training_sample(docs, labels, label, rows)
    return train(sample["text"].combine_chunks(), sample["label"].to_pylist(), dim=4, epochs=12, rate=0.5)


def score_toxicity(docs: DataFrame, model: SubwordClassifier, columns: list[str] | None = None) -> DataFrame:
    """``columns`` (doc_id alone by default) and score: the probability of the highest label.

    Every row is scored; null, empty and wordless texts get the score of a text without
    words.  A model that knows one label only gives 0.
    """
    columns = columns or ["doc_id"]
    # A text that is returned as well is sent to Python once.
    sent = columns if "text" in columns else [*columns, "text"]
    text = sent.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = shared.value.probabilities(batch.column(text))
            score = chances[:, -1] if chances.shape[1] > 1 else np.zeros(len(chances))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(columns)], pa.array(score, pa.float64())], [*columns, "score"]
            )

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*sent).mapInArrow(run, f"{kinds}, score double")


def train_language(docs: DataFrame, rows: int = 4_000) -> SubwordClassifier:
    """A classifier fitted on the ``lang`` of at most ``rows`` documents, a bounded sample."""
    sample = training_sample(docs, docs.select("doc_id", "lang"), "lang", rows)
    return train(sample["text"].combine_chunks(), sample["label"].to_pylist(), dim=4, epochs=4, rate=0.5)


def detect_language(docs: DataFrame, model: SubwordClassifier, least_score: float = 0.0) -> DataFrame:
    """(doc_id, lang_pred, score) for every row.

    ``score`` is the calibrated probability of the predicted language.  Texts without a
    letter, null texts and texts that score below ``least_score`` are ``und``; the first two
    have score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model, texts = shared.value, batch.column(1)
            chances = model.probabilities(texts)
            best = chances.argmax(1)
            score = chances[np.arange(len(best)), best].astype(np.float64)
            lettered = pc.fill_null(pc.match_substring_regex(texts, _LETTER), False).to_numpy(zero_copy_only=False)
            score = np.where(lettered & (model.classes != [None]), score, 0)
            sure = (score > 0) & (score >= least_score)
            named = [model.classes[b] if ok else UNDETERMINED for b, ok in zip(best, sure, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(named, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
