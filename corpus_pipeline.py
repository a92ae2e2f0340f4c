"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, documents with
benchmark passages go, personal data is replaced by placeholders, and what is left is
tokenized and packed.  Each stage is written before the next one reads it, so a lost
executor never sends the run back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import contaminated_documents
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packing import pack_pieces, token_pieces
from quarry.llm.personal_data import personal_data
from quarry.llm.queries import TOXIC_FROM, vocabulary_path
from quarry.llm.storage import stored
from quarry.llm.toxicity import held_out, learn_toxicity, score_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that score as toxic; the labels of held-out documents are not used."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    score = max(docs.columns, key=len) + "_toxicity"  # longer than every column's name, so it is free
    scored = score_toxicity(docs, learn_toxicity(docs, labels), score_column=score)
    return scored.where(F.col(score) < TOXIC_FROM).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; documents without an id stay."""
    surplus = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that share passages with the benchmark; documents without an id stay."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = contaminated_documents(docs, benchmark).where("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put placeholders in the place of personal data; all documents stay, with their new length in ``n_chars``."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    found = personal_data(docs.select(others, "text"), redacted=True)
    new = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}
    return found.select(*(new.get(c, F.col(f"others.{c}")).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of 2048 tokens."""
    return pack_pieces(token_pieces(docs, vocabulary_path()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
