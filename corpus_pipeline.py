"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the `documents`, `labels`
and `benchmark` tables. Every stage except the last preserves the `documents` schema.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm.contamination import drop_contaminated
from clickloom.llm.documents import SHUFFLE_CLEANUP_CONF
from clickloom.llm.near_duplicates import drop_near_duplicates
from clickloom.llm.packing import pack_documents
from clickloom.llm.queries import training_labels
from clickloom.llm.repeats import remove_repeated_text
from clickloom.llm.tokenizer import Tokenizer
from clickloom.llm.toxicity import drop_toxic, fit_toxicity
from clickloom.session import build_session, default_settings
from clickloom.sources.storage import (
    is_complete,
    read_table,
    new_scratch_dir,
    write_table,
)
from clickloom.sources.tables import load_table


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit the toxicity model on `docs` and drop the documents it classifies as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty."""
    return remove_repeated_text(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, Tokenizer.from_file())


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("decontamination", decontaminate_documents),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output."""
    return run_with_checkpoints(spark, sf_dir, new_scratch_dir(spark, "corpus"))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Run all stages, checkpointing each one as a Parquet table under `output_dir`.

    Rerunning with the same `output_dir` resumes after the last completed stage.
    """
    docs = load_table(spark, sf_dir, "documents")
    resuming = True
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        resuming = resuming and is_complete(spark, stage_dir)
        if not resuming:
            result = stage(spark, docs, sf_dir)
            with default_settings(spark, SHUFFLE_CLEANUP_CONF):
                write_table(result, stage_dir)
        docs = read_table(spark, stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="folder for one table per stage")
    arguments = parser.parse_args()
    run_with_checkpoints(build_session(), arguments.tables, arguments.output)
