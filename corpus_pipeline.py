"""From raw documents to token files for training, in five stages.

Each stage takes what the one before it kept. All but the last return documents with all their
columns; between stages the documents are written as Parquet and read again, so a lost executor
never sets the run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listwise.llm.decontaminate import drop_contaminated
from listwise.llm.mixing import training_order
from listwise.llm.simhash import drop_near_duplicates
from listwise.llm.token_files import encode_documents
from listwise.llm.toxicity import drop_toxic, train
from listwise.operators.ordering import stored_positions
from listwise.session import run_folder
from listwise.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels table does not find toxic."""
    return drop_toxic(docs, train(docs, read_table(spark, sf_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most three bits."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often, and in the order, as the mix of sources trains on them."""
    return training_order(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents, and the index of each document in them.

    ``position`` keeps the order in which the mix stored the documents for training.
    """
    return encode_documents(stored_positions(docs, ["doc_id", "text"]), position="position")


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
    ("token files", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a warehouse folder."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES) - 1:
            path = f"{folder}/stage-{number + 1}"
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
