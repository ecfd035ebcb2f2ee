"""Predefined queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from reviewtone.llm import bpe, licenses, packing
from reviewtone.llm.backoff import StupidBackoff
from reviewtone.llm.jaccard_join import JaccardJoin
from reviewtone.llm.language import LanguageTrainer
from reviewtone.llm.top_k import TopK, quantize
from reviewtone.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from reviewtone.sources.tables import read_table, read_text_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity or more on 4-word shingles."""
    return JaccardJoin(words=4, percent=85).components(_read_documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), bpe.load_tokenizer(TOKENIZER_FILE)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the exact and fuzzy licence notice matches in each document."""
    return licenses.summarize_notices(
        licenses.find_notices(_read_documents(spark, data_dir))
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents."""
    return StupidBackoff().score(_read_documents(spark, data_dir))


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    docs = _read_documents(spark, data_dir)
    chunks = packing.tokenize_and_chunk(
        docs, bpe.load_tokenizer(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    checksummed = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.pack_chunks(checksummed, packing.shard_count(docs))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    prediction = (
        LanguageTrainer().fit(docs.filter(~held_out)).identify().alias("verdict")
    )
    return docs.select("doc_id", prediction).select(
        "doc_id", held_out.alias("held_out"), "verdict.*"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the five others with the highest quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return TopK(k=5).search(vectors.filter(col("vec_id") % 50 == 0), vectors)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of ``held_out`` rows from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return docs.select("doc_id", model.assess().alias("verdict")).select(
        "doc_id",
        held_out.alias("held_out"),
        "verdict.score",
        (col("verdict.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("verdict.passages").alias("n_passages"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids yield null and are never trained on."""
    return crc32(col("doc_id").cast("string")) % of == fold
