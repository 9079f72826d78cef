"""From raw documents to token ids: drop toxic texts, recurring lines and near copies, mix the sources, encode.

Each stage takes and returns documents; ``run`` stores what a stage returns before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.bpe import encode_documents, load_tokenizer
from flowlab.llm.line_dedup import drop_recurring_lines
from flowlab.llm.mixing import mix_sources
from flowlab.llm.queries import tokenizer_path
from flowlab.llm.simhash import simhash_groups
from flowlab.llm.toxicity import fit_toxicity, toxicity
from flowlab.session import cut_lineage
from flowlab.sources.tables import read_table

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model of the labelled ones. Empty texts stay."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(model, docs["text"])["score"] < TOXIC)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier document already has; ``n_chars`` follows the text."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once even if it is stored twice.

    Documents without an id come last. Different texts under one id are different documents.
    """
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    keyed = docs.withColumn("__key", key)
    groups = simhash_groups(keyed, id_col="__key", shingle_words=4, radius=4)
    stays = groups.where(F.col("__key") == F.col("component_id")).select("__key").distinct()
    return keyed.join(stays, "__key", "left_semi").dropDuplicates(["__key"]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in reading order: every one at least once, those of small sources up to twice."""
    return mix_sources(docs, max_passes=2.0, copy_col="__copy", order_col="__order").orderBy("__order").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document instead of its text."""
    coded = encode_documents(docs, load_tokenizer(spark, tokenizer_path()), ids_col="token_ids")
    return coded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing", mix),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
