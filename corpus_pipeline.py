"""From raw documents to training sequences: four stages, each stored before the next one reads it.

1. ``languages``: documents in none of the languages learned from their labels go.
2. ``near_duplicates``: of documents that are copies or nearly so, the one with the smallest id stays.
3. ``secrets``: credentials are masked in the texts.
4. ``packing``: the texts become token sequences of equal length and even cost.

A stage takes the session, the documents that the stage before kept and the
folder of the tables. All but the last return documents with the columns they
came with. A NULL, empty or very long text is a text like any other to the
stages that it reaches; the first one drops texts without a letter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.language import detect_language, fit_languages
from stockflow.llm.packing import pack_documents
from stockflow.llm.secrets import redact_secrets
from stockflow.llm.simhash import near_duplicates
from stockflow.session import load_table, new_work_dir, ship_package


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are close enough to a learned language; the text alone decides."""
    ship_package(spark)
    return docs.where(detect_language("text", fit_languages(docs))["accepted"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Every row counts as a document of its own, also where ids repeat or are
    missing. Of rows with the same id one stays, and a row without an id stays
    only where no row of its group has one.
    """
    # Rows are numbered once and stored, so that a number means the same row in both reads.
    path = new_work_dir(spark, "numbered")
    key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("row"))
    docs.select(key.alias("key"), F.struct("*").alias("doc")).write.parquet(path)
    rows = spark.read.parquet(path)
    found = near_duplicates(rows.select("key", "doc.text"), id_col="key").where("key != component_id")
    return rows.join(found.select(F.col("key.row").alias("copy")), F.col("key.row") == F.col("copy"), "left_anti").select("doc.*")


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials; ``n_chars`` follows the new text."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("languages", known_languages),
    ("near_duplicates", one_of_each_group),
    ("secrets", masked_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table; returns the packed sequences."""
    docs, folder = load_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
