"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Every stage takes a session, the previous stage's output and the data directory. All but the last return the
``documents`` schema and drop any other input columns. Texts are never truncated, a null ``lang`` or ``n_chars``
passes through, and empty input produces empty output at every stage.

    spark-submit --py-files adlens.zip corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import jaccard, jobs, mixing, quality_rules, repeats
from adlens.llm.tasks import checkpoint
from adlens.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule.

    Null and empty texts are dropped. The rules depend only on the text, so duplicate rows get the same result.
    """
    return (
        quality_rules.apply_quality_rules(docs.select(DOCUMENT_COLUMNS))
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 0.8 Jaccard similarity over five-word shingles, keeping the lowest id.

    When rows share an id, the one with the longest text is used. Texts with no words never match and are kept, as are
    all rows with a null id.
    """
    return jaccard.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=5, similarity=0.8
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that also occur in earlier documents, and drop documents that become empty.

    Null texts, empty texts and rows with a null id are unchanged. Duplicate rows are not matched against each other.
    """
    has_removed_spans = F.size("removed_spans") > 0
    return (
        repeats.remove_repeats(docs.select(DOCUMENT_COLUMNS), min_bytes=50)
        .filter(~has_removed_spans | (F.col("text") != ""))
        .withColumn(
            "n_chars",
            F.when(has_removed_spans, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to match the target source weights. Upsampled documents appear as duplicate rows.

    Texts with no words are never sampled. Null is treated as a separate source, and duplicate rows count individually.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    mix_plan = mixing.plan_mix(
        docs,
        mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS),
        whole_documents=True,
    )
    return mix_plan.apply().select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its pieces with their token ids and positions in the training sequences.

    A null or empty text becomes a single end-of-document token. Duplicate rows and null ids get no special handling.
    """
    return jobs.build_packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
