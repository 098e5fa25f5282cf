"""From raw documents to token ids: five stages, each written as Parquet before the next.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that the
one before it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from analogcast.llm.byte_bpe import encode_texts
from analogcast.llm.common import saved
from analogcast.llm.decontaminate import find_contamination
from analogcast.llm.jobs import tokenizer_path
from analogcast.llm.quality import quality_rules
from analogcast.llm.repeats import remove_repeats
from analogcast.llm.simhash import near_duplicates


def _with_text(docs: DataFrame, columns: list[str], text: str) -> DataFrame:
    """``columns`` with a new text, and the count of its characters where they have one."""
    new = {"text": F.col(text)}
    if "n_chars" in columns:
        new["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return docs.select(*[new[c].alias(c) if c in new else c for c in columns])


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop bad lines, and documents that fail the quality rules."""
    judged = quality_rules(docs).where("kept")
    return _with_text(judged, docs.columns, "cleaned")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each class of near duplicates."""
    classes = near_duplicates(docs, shingle=3, max_bits=2)
    first = classes.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return first.dropDuplicates(["fingerprint", "doc_id"]).select(*docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of 200 bytes or more that stand elsewhere too; drop emptied documents."""
    cut = remove_repeats(docs, length=200).where("trim(kept_text) <> ''")
    return _with_text(cut, docs.columns, "kept_text")


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark phrases out of the documents."""
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _with_text(found, docs.columns, "clean_text")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left, checked by decoding them."""
    coded = encode_texts(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"))


STAGES = [("quality rules", clean), ("near duplicates", drop_near_duplicates), ("repeated passages", drop_repeats),
          ("benchmark decontamination", decontaminate), ("token ids", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
