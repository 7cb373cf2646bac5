"""Turn raw documents into token files: filter toxic text, deduplicate, decontaminate, mix sources, and tokenize.

``spark-submit corpus_pipeline.py TABLES OUTPUT`` reads ``documents``, ``labels`` and ``benchmark`` from the TABLES
directory and writes the token files to OUTPUT.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import mixing
from orderlake.llm.decontamination import drop_contaminated, find_leaks
from orderlake.llm.documents import join_ids, deduplicate_by_id
from orderlake.llm.near_dedup import drop_near_duplicates
from orderlake.llm.queries import END_ID, read_table, token_checksums, training_labels
from orderlake.llm.token_files import write_token_files
from orderlake.llm.tokenizing import Encoder
from orderlake.llm.toxicity import train_toxicity
from orderlake.session import start_session
from orderlake.sources.scratch import materialize, scratch_path

# Config key for the token file directory. Defaults to scratch storage, which is deleted when the application exits.
OUTPUT_SETTING = "spark.orderlake.tokenFolder"


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that score below the toxicity threshold. Scoring uses only the text and treats null as empty."""
    return train_toxicity(docs, training_labels(spark, sf_dir)).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents with no words are kept. Rows with a null id are dropped and the rest are deduplicated by id.
    """
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark items.

    Documents with null text are kept. Rows with a null id are dropped and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs)
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def with_sources_mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with temperature sampling, which may drop or repeat a document.

    A null source is treated as its own source. Rows with a null id are dropped and the rest are deduplicated by id
    before sampling.
    """
    docs = deduplicate_by_id(docs)
    sizes = mixing.measure(docs, Encoder())
    return join_ids(
        docs,
        mixing.sample_documents(sizes, mixing.build_temperature_mixture(sizes)),
        "inner",
    )


def as_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token files and return its location. Duplicates are kept and null text is written as empty."""
    output_dir = spark.conf.get(OUTPUT_SETTING, None) or scratch_path(spark, "tokens")
    return token_checksums(write_token_files(docs, output_dir, Encoder(), END_ID))


# Every stage but the last preserves its input columns, regardless of name. Empty input produces empty output.
STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", with_sources_mixed),
    ("token_files", as_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn a corpus into token files.")
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="a new folder for the token files and the list of their documents",
    )
    args = parser.parse_args()
    spark = start_session("corpus pipeline")
    spark.conf.set(OUTPUT_SETTING, args.output)
    run(spark, args.tables).write.parquet(f"{args.output}/documents")


if __name__ == "__main__":
    main()
