"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic documents and documents in an unidentified language, removes near duplicates,
redacts PII, then tokenizes and packs the text. Each stage is checkpointed as Parquet in the shared
directory and read back by the next stage. A checkpoint is deleted once the next stage's output
has been persisted.

    spark-submit corpus_pipeline.py <input tables directory> <new output directory>
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fundlake.llm.jaccard_join import drop_near_duplicates
from fundlake.llm.language import drop_unidentified, train_language_model
from fundlake.llm.pii import redact_personal_data
from fundlake.llm.queries import read_table, build_training_pieces
from fundlake.llm.toxicity import drop_toxic, train_toxicity_model
from fundlake.session import build_session, run_checkpointed_stages


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Null and empty texts are kept. If no document is labelled toxic, nothing is dropped.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently identified as one of the languages in the ``lang`` column.

    Null texts and texts with no letters are dropped, but a null ``lang`` alone does not drop a
    row. If no document has a language label, the input is returned unchanged.
    """
    model = train_language_model(docs)
    return drop_unidentified(docs, model) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and deduplicate repeated rows.

    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, which is null for null text."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training sequence pieces with their token ids; null or empty text yields one token."""
    return build_training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("jaccard_join", remove_near_duplicates),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table; empty input produces an empty result."""
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_checkpointed_stages(read_table(spark, sf_dir, "documents"), stages)


if __name__ == "__main__":
    tables, destination = sys.argv[1:]
    run(build_session(), tables).write.parquet(destination)
