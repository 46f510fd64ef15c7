"""Exact similarity join of documents using the Jaccard distance between their word shingle sets.

``regions`` implements the metric-space join with pivots, Voronoi regions, windows and recursive partitioning. Pivots
cannot separate unrelated documents, which are at distance 1 from every pivot. ``blocking`` therefore first separates
documents that provably cannot match, and its blocks become the join's initial regions.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.distributed.components import connected_components
from adlens.distributed.joins import SaltedJoin
from adlens.functions.frames import aggregate
from adlens.llm.census import SHARD_BYTES
from adlens.llm.jaccard.blocking import profile_documents
from adlens.llm.jaccard.regions import REGION_BYTES, RegionJoin
from adlens.llm.tasks import checkpoint


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    count_links: bool = False,
    shard_bytes: int = SHARD_BYTES,
    region_bytes: int = REGION_BYTES,
) -> DataFrame:
    """Find the connected components of documents linked by a Jaccard similarity of at least ``similarity``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, after ASCII lowercasing. A
    shorter text forms a single shingle. Shingles are compared by 64-bit hash, and the threshold is inclusive.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.
    With ``count_links``, ``n_links`` is the number of directly linked documents. This requires all pairwise
    comparisons within a cluster of near-duplicates, most of which can otherwise be skipped.

    Texts that are null or contain no words have no links, and long texts are not truncated. Rows with the same
    ``doc_id`` count as one document. Rows with a null ``doc_id`` are excluded from matching and get a null
    ``component_id``. Other columns are ignored, and empty input yields empty output.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "The similarity must be above 0 and at most 1, and a shingle needs a word."
        )
    threshold = Fraction(str(similarity)).limit_denominator(1_000_000)
    profiles = checkpoint(
        profile_documents(docs, shingle_words, threshold, shard_bytes)
    )
    blocks = connected_components(
        profiles.selectExpr("doc_id AS a", "explode(partners) AS b")
    )
    members = profiles.filter("shingles IS NOT NULL").join(
        blocks.toDF("doc_id", "region"), "doc_id"
    )
    copy_counts = aggregate(
        profiles, ["representative"], "count(DISTINCT doc_id) AS copies"
    )
    members = (
        members.join(copy_counts, "representative")
        if count_links
        else members.withColumn("copies", F.lit(1))
    )

    links = checkpoint(RegionJoin(threshold, count_links, region_bytes).links(members))
    labels = checkpoint(
        connected_components(links.selectExpr("doc_id AS a", "linked_to AS b"))
    )
    components = SaltedJoin(labels, ["component"]).join(
        aggregate(labels, ["component"], "min(node) AS least_id")
    )
    components = components.withColumnRenamed("node", "representative")
    columns = [
        "doc_id",
        "n_shingles",
        "coalesce(least_id, representative) AS component_id",
    ]
    if count_links:
        link_counts = aggregate(
            links, ["doc_id AS representative"], "sum(n_links) AS others"
        )
        components = copy_counts.join(link_counts, "representative", "left").join(
            components, "representative", "left"
        )
        columns.append("zeroifnull(others) + zeroifnull(copies - 1) AS n_links")
    return (
        SaltedJoin(profiles, ["representative"])
        .join(components, "left")
        .selectExpr(*columns)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component from ``jaccard_components``, preserving all columns.

    Rows with a null ``doc_id`` are always kept. Rows that share an id are first deduplicated to the one with the
    longest text. Ties are broken by row values, so the result does not depend on row order.
    """
    unique_docs = _deduplicate_by_id(docs.filter("doc_id IS NOT NULL"))
    components = jaccard_components(unique_docs, shingle_words, similarity)
    retained_ids = checkpoint(
        components.filter("doc_id = component_id").select("doc_id")
    )
    return docs.filter("doc_id IS NULL").unionByName(
        unique_docs.join(retained_ids, "doc_id", "semi")
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the longest text per id. Ids are counted first so that only duplicates are aggregated."""
    duplicate_ids = checkpoint(
        aggregate(docs, ["doc_id"], "count(*) AS n_rows").filter("n_rows > 1")
    )
    duplicates = docs.join(duplicate_ids, "doc_id", "semi").selectExpr(
        "doc_id", "struct(*) AS own"
    )
    longest_rows = aggregate(
        duplicates,
        ["doc_id"],
        "max_by(own, struct(length(own.text), to_json(own))) AS own",
    )
    return docs.join(duplicate_ids, "doc_id", "anti").unionByName(
        checkpoint(longest_rows.select("own.*"))
    )
