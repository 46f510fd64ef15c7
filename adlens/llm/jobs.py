"""Jobs that run each operator on the full tables of a data directory, with production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html). Where an operator's output is large, its job returns a digest.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.distributed.joins import SaltedJoin
from adlens.functions.frames import aggregate
from adlens.llm import (
    html_text,
    jaccard,
    language,
    mixing,
    neighbours,
    packing,
    quality_model,
    repeats,
    warc,
)
from adlens.llm.quality_rules import BASE_RULES, apply_quality_rules
from adlens.llm.tasks import checkpoint
from adlens.session import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the pieces, each with a token checksum in ``ids_crc32``.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = packing.pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT, capacity=4096
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings, k=20),
        embeddings.filter("vec_id % 20 = 0"),
        k=20,
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.9 over three-word shingles."""
    return jaccard.jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.9
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of the remainder."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_bytes_sql = (
        "aggregate(removed_spans, 0L, (so_far, span) -> so_far + span.end - span.start)"
    )
    return repeats.remove_repeats(docs, min_bytes=50).selectExpr(
        "doc_id",
        f"{removed_bytes_sql} + length(kept_bytes) AS n_bytes",
        f"{removed_bytes_sql} AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a mix whose source weights cycle through 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget=1.0,
        max_epochs=3,
    )
    sampled_word_counts = aggregate(plan.draws, ["row"], "sum(words) AS taken")
    return plan.documents.join(sampled_word_counts, "row", "left").selectExpr(
        "doc_id", "size", "source_size", "target", "zeroifnull(taken) AS taken"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the documents, then predict each document's language and flag low-similarity predictions."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _validation_fold(4) == 2
    return (
        language.fit_language_model(docs.filter(~held_out))
        .predict(docs)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            F.col("nearest_language").alias("lang_pred"),
            "score",
            (F.col("language") == language.UNDETERMINED).alias("rejected"),
        )
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels, then predict each document's probability of being high quality.

    Labels are deduplicated, and a document with both labels counts towards both classes.
    """
    features = checkpoint(
        quality_model.extract_document_features(
            read_table(spark, data_dir, "documents")
        )
    )
    held_out = _validation_fold(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(
        ~held_out & F.col("quality").isin(0, 1)
    )
    labels = labels.selectExpr("bigint(doc_id)", "quality AS label").distinct()
    scored = quality_model.fit_quality_model(
        SaltedJoin(features, ["doc_id"]).join(labels)
    ).score(features)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.3D) AS predicted"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails either base rule, and whether it passes all rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = apply_quality_rules(
        read_table(spark, data_dir, "documents"), report=count_cols
    )
    base_failed = F.greatest(
        *(
            rule.rejects({name: F.col(name) for name in count_cols})
            for rule in BASE_RULES
        )
    )
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text and its length in code points."""
    articles = html_text.extract_articles(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC, read them back, and return each page's payload size, digest and record type."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_warc(
        read_table(spark, data_dir, "pages"),
        archive_dir,
        revisit_bytes=1000,
        segment_bytes=16 << 10,
    )
    records = checkpoint(
        warc.read_warc(spark, archive_dir).selectExpr(
            *("record_id", "record_type", "refers_to", "page_id"),
            "bigint(length(payload)) AS size",
            "if(error IS NULL, sha1(payload), raise_error(concat(file, ': ', error))) AS digest",
        )
    )
    payload_cols = ["size AS payload_bytes", "digest AS payload_digest"]
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to", "page_id AS original_id", *payload_cols
    ).distinct()
    revisits = SaltedJoin(
        records.filter("record_type = 'revisit'"), ["refers_to"]
    ).join(originals, "left")
    return responses.selectExpr(
        "page_id", *payload_cols, "record_type", "bigint(NULL) AS refers_to"
    ).union(
        revisits.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "original_id"
        )
    )


def _validation_fold(n_folds: int) -> Column:
    """Hash ``doc_id`` to a validation fold. A null id gives a null fold, which excludes the row from training."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
