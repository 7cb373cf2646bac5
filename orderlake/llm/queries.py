"""End-to-end corpus jobs, each reading its input Parquet tables from a folder.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, trim

from orderlake.llm import mixing
from orderlake.llm.chat import format_windows
from orderlake.llm.decontamination import find_leaks, flag_contaminated
from orderlake.llm.documents import normalize_whitespace
from orderlake.llm.exact_dedup import ContentIndex
from orderlake.llm.licences import summarise_licences, train_licence_scanner
from orderlake.llm.lm_scoring import train_masked_model
from orderlake.llm.near_dedup import near_duplicate_groups
from orderlake.llm.substring_dedup import remove_repeated_spans
from orderlake.llm.token_files import TokenFiles, write_token_files
from orderlake.llm.tokenizing import Encoder
from orderlake.llm.toxicity import train_toxicity
from orderlake.sources.scratch import scratch_path

END_ID = 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of a third of the ids for evaluation."""
    documents = read_table(spark, folder, "documents")
    scores = train_toxicity(documents, training_labels(spark, folder)).score(documents)
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and return each document's offset, token count and checksum."""
    documents = read_table(spark, folder, "documents")
    return token_checksums(
        write_token_files(documents, scratch_path(spark, "tokens"), Encoder(), END_ID)
    )


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Train the masked language model on all documents and use it to score each one."""
    documents = read_table(spark, folder, "documents")
    return train_masked_model(documents).score(documents)


def chat_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Format all conversations as training windows with their target spans."""
    return format_windows(read_table(spark, folder, "conversations"), Encoder())


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Insert all documents into a new content index and map each to the canonical document for its text."""
    index = ContentIndex(spark, scratch_path(spark, "content-index"))
    index.insert(read_table(spark, folder, "documents"))
    return index.groups()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different template slot values."""
    documents = read_table(spark, folder, "documents")
    return flag_contaminated(
        documents, find_leaks(documents, read_table(spark, folder, "benchmark"))
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licence families mentioned in each document and their most restrictive terms."""
    documents = read_table(spark, folder, "documents")
    return summarise_licences(
        documents, train_licence_scanner(documents).scan(documents)
    )


def tempered_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample and order documents with temperature-balanced sources, using the corpus size as the token budget."""
    sizes = mixing.measure(read_table(spark, folder, "documents"), Encoder())
    return mixing.sample_documents(sizes, mixing.build_temperature_mixture(sizes))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word passages and return per-document word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_spans(read_table(spark, folder, "documents"))
    digest = sha2(trim(normalize_whitespace(col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels that are not held out."""
    return read_table(spark, folder, "labels").filter(~_is_held_out())


def token_checksums(files: TokenFiles) -> DataFrame:
    """Return each document's offset and length in the token files, with the CRC-32 of its stored token ids."""
    return files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
