"""Exact substring deduplication across documents using enhanced suffix arrays.

A suffix array is many times larger than its corpus, so the input is first filtered and partitioned without losing
any matches:

1. ``passages`` extracts candidate passages and assigns an ``owner`` key that is the same for identical windows.
2. Identical passages are deduplicated, then partitioned by owner into cells of bounded size.
3. ``suffix_array`` sorts each cell's suffixes and scans the longest common prefix (LCP) intervals for maximal repeats.
4. An owner that is too large for one cell is salted across several. Windows with no earlier occurrence in their own
   cell are then compared across cells.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from adlens.llm.census import SHARD_BYTES
from adlens.llm.repeats.cells import CELL_BYTES, CellSearch
from adlens.llm.repeats.passages import find_shared_passages
from adlens.llm.tasks import checkpoint

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "kept_bytes": pa.binary(), "removed_spans": _SPANS_TYPE}
)


def maximal_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Find all occurrences of maximal repeats of at least ``min_bytes`` in text shared between documents.

    Returns one row per occurrence: ``repeat_id`` (a hash of the repeated bytes), ``doc_id``, and ``start`` and
    ``length`` in UTF-8 bytes. A repeat is maximal if its occurrences cannot all be extended by the same byte on either
    side within their passages. A repeat is therefore reported as overlapping parts if it crosses into a passage with a
    different owner or exceeds 16 kB, and as individual windows if it spans the cells of a salted owner.

    Rows with null or empty text or a null ``doc_id`` produce no repeats. Other columns are ignored.
    """
    passages = checkpoint(find_shared_passages(docs, min_bytes, shard_bytes))
    occurrences = CellSearch(min_bytes, cell_bytes, every_group=True).occurrences(
        passages
    )
    return occurrences.select("repeat_id", "doc_id", "start", "length").distinct()


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.

    Matching uses the original input, so the first document keeps its copy and repeats within a single document are
    preserved. Returns all input rows and columns, with the following columns added or replaced:

    - ``removed_spans``: the merged removed spans, as ``start`` and ``end`` UTF-8 byte offsets into the input;
    - ``kept_bytes``: the exact remaining bytes;
    - ``text``: the remaining text, excluding partially removed multibyte characters.

    Null or empty text is unchanged and has empty ``kept_bytes``. Long texts are not truncated. Rows with the same
    ``doc_id`` are not deduplicated against each other, and rows with a null ``doc_id`` are excluded from matching and
    left intact. Empty input produces an empty result.
    """
    passages = checkpoint(find_shared_passages(docs, min_bytes, shard_bytes))
    spans = checkpoint(
        CellSearch(min_bytes, cell_bytes)
        .occurrences(passages)
        .where("doc_id > first_doc_id")
        .groupBy("doc_id", "text_crc")
        .agg(F.expr("collect_set(struct(start, start + length AS end)) AS spans"))
    )

    original_text = docs["text"].cast("string")
    content = F.coalesce(original_text, F.lit("")).cast("binary")
    join_condition = (docs["doc_id"] == spans["doc_id"]) & (
        F.crc32(content) == spans["text_crc"]
    )
    result = F.arrow_udf(_remove_spans_batch, from_arrow_type(_REMOVAL_RESULT_TYPE))(
        F.when(spans["spans"].isNotNull(), content), spans["spans"]
    )
    passthrough = docs.drop(*_REMOVAL_RESULT_TYPE.names)
    return docs.join(spans, join_condition, "left").select(
        passthrough["*"],
        F.coalesce(result["text"], original_text).alias("text"),
        F.coalesce(result["kept_bytes"], content).alias("kept_bytes"),
        F.coalesce(result["removed_spans"], F.array()).alias("removed_spans"),
    )


def _remove_spans_batch(contents: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(contents, spans, strict=True)
    return pa.array(
        [
            (
                _remove_spans(content.as_py(), doc_spans.as_py())
                if doc_spans.is_valid
                else None
            )
            for content, doc_spans in rows
        ],
        _REMOVAL_RESULT_TYPE,
    )


def _remove_spans(
    content: bytes, spans: list[dict[str, int]]
) -> tuple[str, bytes, list[dict[str, int]]]:
    merged: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda span: span["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    gaps = zip(
        [0, *(span["end"] for span in merged)],
        [*(span["start"] for span in merged), len(content)],
        strict=True,
    )
    kept_parts = [content[start:end] for start, end in gaps]
    return (
        "".join(part.decode(errors="ignore") for part in kept_parts),
        b"".join(kept_parts),
        merged,
    )
