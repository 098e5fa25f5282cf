"""Jobs over the corpus tables: each applies one operator to a whole table.

``data_dir`` holds ``documents``, ``benchmark`` and ``pages`` as Parquet. The
tokenizer jobs read their files from the folder ``tokenizers``, by default the
one that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from analogcast.llm.alignment import align_tokenizers
from analogcast.llm.byte_bpe import encode_texts
from analogcast.llm.decontaminate import find_contamination
from analogcast.llm.fill_in_middle import fill_in_middle, restored_text
from analogcast.llm.language_model import score_documents
from analogcast.llm.licenses import scan_licenses
from analogcast.llm.mixing import mix_sources
from analogcast.llm.quality import quality_rules
from analogcast.llm.repeats import remove_repeats
from analogcast.llm.sharding import shard_documents
from analogcast.llm.simhash import near_duplicates
from analogcast.llm.token_counts import count_tokens
from analogcast.llm.warc import archive_round_trip

# Context length that a training example may fill.
TOKEN_LIMIT = 4096


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _sha256(binary: Column) -> Column:
    return F.sha2(binary, 256)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None,
                          cache: str | None = None) -> DataFrame:
    """Bytes and SentencePiece tokens of each document, and whether it exceeds the context."""
    counted = count_tokens(_texts(spark, data_dir), tokenizer_path("piece_bpe_32k.model", tokenizers), cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states, with the known sentences they rest on."""
    return scan_licenses(_texts(spark, data_dir), keep_text=False)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark phrases, and of which items."""
    found = find_contamination(_texts(spark, data_dir), _table(spark, data_dir, "benchmark"), keep_text=False)
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        _sha256(F.array_join("hit_items", ",").cast("binary")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "hit_spans")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document by the recurrent model and by word frequencies."""
    return score_documents(_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without its repeated passages of 200 bytes or more."""
    cut = remove_repeats(_texts(spark, data_dir), length=200, keep_text=False)
    spans = F.size("removed_spans")
    removed = F.aggregate("removed_spans", F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-1).alias("sign")),
                          lambda a, x: F.struct((a["sum"] + a["sign"] * x).alias("sum"), (-a["sign"]).alias("sign")))
    return cut.select("doc_id", (F.octet_length("kept_bytes") + removed["sum"]).cast("long").alias("n_bytes"),
                      removed["sum"].alias("n_removed"), (spans / 2).cast("long").alias("n_spans"),
                      _sha256(F.col("kept_bytes")).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near equal size in bytes."""
    placed = shard_documents(_texts(spark, data_dir), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the archives it was written to."""
    return archive_round_trip(_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    judged = quality_rules(_texts(spark, data_dir), keep_text=False)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and class of near duplicates of each document."""
    return near_duplicates(_texts(spark, data_dir), shingle=3, max_bits=2, keep_text=False)


def document_encodings(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    coded = encode_texts(_texts(spark, data_dir), tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizers),
                         keep_text=False)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        _sha256(F.col("token_bytes")).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def middle_last_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of the documents with their middle moved to the end, and the texts restored from them."""
    arranged = fill_in_middle(_texts(spark, data_dir), keep_text=False)
    restored = restored_text("arranged", "form")
    return arranged.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                           _sha256(F.col("arranged").cast("binary")).alias("output_sha256"),
                           _sha256(restored.cast("binary")).alias("restored_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece model line up in each document."""
    aligned = align_tokenizers(_texts(spark, data_dir), tokenizer_path("byte_bpe_50k.json", tokenizers),
                               tokenizer_path("piece_bpe_32k.model", tokenizers), keep_text=False)
    digest = F.when(F.col("n_a") > 0, _sha256(F.col("groups").cast("binary"))).otherwise("")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          digest.alias("groups_sha256"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, keep_text=False).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
