"""The operators applied to whole tables of a folder, with production settings.

Each function takes ``(spark, folder)``, reads the Parquet tables it needs from the
folder and returns one DataFrame.  Tokenizer files come from the folder named by
the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.cross_entropy import cross_entropy_difference
from quarry.llm.decontamination import contaminated_documents
from quarry.llm.languages import identify_languages, learn_languages
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.neighbours import nearest_neighbours
from quarry.llm.packing import pack_pieces, token_pieces
from quarry.llm.page_text import page_texts
from quarry.llm.personal_data import personal_data
from quarry.llm.phrases import collocations
from quarry.llm.toxicity import held_out, learn_toxicity, score_toxicity
from quarry.llm.url_filter import judge_urls
from quarry.llm.whitening import identity_error, learn_whitening, whiten
from quarry.llm.word_pieces import token_counts

VOCABULARY = "byte_bpe_50k.tiktoken"
TOXIC_FROM = 0.7

#: Hosts with all their subdomains, paths, and what becomes of the pages under them.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The vocabulary file used for packing and token counts."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words they share with benchmark items, and whether they are contaminated."""
    judged = contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return judged.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document lies in training sequences of 2048 tokens."""
    pieces = token_pieces(_table(spark, folder, "documents"), vocabulary_path())
    # The packer needs no ids; their checksum is all that is reported.
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of documents that are not held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = score_toxicity(docs.select("doc_id", "text"), learn_toxicity(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents, by sets of four-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts(_table(spark, folder, "documents"), vocabulary_path())


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts by kind, a digest, and all spans."""
    found = personal_data(_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: str) -> F.Column:
        return F.array_join(F.expr(f"transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end))"), ",")

    certain = "filter(spans, s -> s.kind in ('email', 'ip', 'card', 'phone'))"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
          for kind in ("email", "ip", "card", "phone")),
        F.sha2(listed(certain), 256).alias("base_sha256"), listed("spans").alias("spans"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def quality_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document reads like those labelled good, against all documents.

    Every document is scored by models that leave it out.  Good documents that are held
    out take no part in the target model at all, so their scores show how well it generalises.
    """
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return cross_entropy_difference(docs, labels.where((F.col("quality") == 1) & ~held_out()).select("doc_id"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page may be used, by its address and by its host's links."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), rules)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("language_score").alias("score"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row each.

    Entries count in steps of 1/64, so sums are exact.  Embeddings that are null or
    hold null or non-finite entries are left out.
    """
    def steps(x: F.Column) -> F.Column:
        # Entries beyond 2**34 either way count as that, as sums could overflow.
        return F.floor(F.least(F.greatest(x.cast("double") * 64, F.lit(-2.0 ** 40)), F.lit(2.0 ** 40))) + 1_000_000

    finite = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    vectors = _table(spark, folder, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", steps).alias("vector"))
    model = learn_whitening(vectors)
    found = whiten(vectors, model)
    return found.select("vec_id", F.posexplode("whitened").alias("component", "whitened"), "deviation").select(
        "vec_id", (F.col("component") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.lit(model.variances / model.total_variance), F.col("component") + 1).alias("explained"),
        F.lit(identity_error(found, model)).alias("identity_error"))


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words of every language."""
    return collocations(_table(spark, folder, "documents"))
