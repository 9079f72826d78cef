"""Jobs over stored tables: each applies one operator to a whole table and returns its full result."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.bpe import encode_documents, load_tokenizer
from flowlab.llm.chat_format import format_conversations, read_turns, unescape
from flowlab.llm.embedding_dedup import embedding_groups
from flowlab.llm.exact_dedup import exact_duplicates
from flowlab.llm.filter_audit import audit_filters, document_failures
from flowlab.llm.infilling import infill_digests
from flowlab.llm.language_model import fit_language_model, score_documents
from flowlab.llm.mixing import mix_sources
from flowlab.llm.scaled_sketch import as_text, likeness, sketch_edits
from flowlab.llm.simhash import simhash_groups
from flowlab.llm.toxicity import fit_toxicity, toxicity
from flowlab.llm.url_filter import match_lists
from flowlab.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def fold(id_col: str, folds: int) -> Column:
    """A row's fold from 0 to ``folds - 1``, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, sf_dir, "documents"), shingle_words=4, radius=4)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and digest what can be read back from the result.

    ``turns_sha256`` covers every role and text, ``loss_sha256`` the words under the loss mask.
    """
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def read(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, marks in zip(formatted, spans):
            turns = read_turns(text)
            learned = "".join(unescape(text[m["start"]:m["end"]]) for m in marks)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    return format_conversations(conversations).withColumn("r", read("formatted", "loss_spans")).select(
        "conv_id", "r.*", F.length("formatted").cast("long").alias("formatted_chars"))


def equal_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with the same text; the latest of each stays."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"), keep="largest")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(model, docs["text"]).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
                         "t.evidence")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the text decoded from them."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    coded = encode_documents(docs.withColumn("decoded", F.lit("")), load_tokenizer(spark, tokenizer_path()),
                             ids_col="ids", decoded_col="decoded")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The reading order of a mixture in which no source is read more than twice and every document at least once."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "source", "text"])
    return mix_sources(docs).select("doc_id", "source", "copy", "mix_order")


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_groups(read_table(spark, sf_dir, "embeddings"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    held_out = fold("doc_id", 10) == 0
    model = fit_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")


def listed_pages(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Lists that named each page's host when it was fetched."""
    return match_lists(captures, entries)


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike the copy and the next document are to it."""
    found = sketch_edits(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five quality filters remove from each source, for every order in which they could be applied."""
    failures = document_failures(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return audit_filters(failures, {f: f for f in "ABCDE"}, {"good_lost": "good", "toxic_lost": "toxic"})


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document in fill-in-the-middle form and of the text rebuilt from it."""
    return infill_digests(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
