"""CSV file I/O: reading platform exports and exporting the fact table."""

from pyspark.sql import DataFrame, SparkSession

from adlens.functions.frames import aggregate, create_local_dataframe, stack
from adlens.platforms import FACEBOOK, GOOGLE, PLATFORM_NAMES, TIKTOK
from adlens.schemas import FACT_SCHEMA, Schema, to_ddl
from adlens.session import materialize
from adlens.sources.exports import LINES_PER_BLOCK

# RFC 4180: embedded quotes are escaped by doubling; backslashes and leading or trailing spaces are literal.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Validate each file's header instead of binding columns by position, and fail on the first malformed value.
_STRICT_READ_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST"}


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read trusted CSV files with headers using an explicit schema, failing on the first malformed record.

    Files may be of any size, as they are split across tasks. To quarantine invalid records instead, pass the result
    of ``read_landing_files`` to the warehouse loaders.
    """
    return (
        spark.read.options(**_CSV_OPTIONS, **_STRICT_READ_OPTIONS)
        .schema(to_ddl(schema))
        .csv(path)
    )


def stage_facebook(spark: SparkSession, path: str) -> DataFrame:
    """Read Facebook's 13-column exports for ``save_staging``."""
    return read_csv(spark, path, FACEBOOK.layout)


def stage_google(spark: SparkSession, path: str) -> DataFrame:
    """Read Google's 14-column exports for ``save_staging``."""
    return read_csv(spark, path, GOOGLE.layout)


def stage_tiktok(spark: SparkSession, path: str) -> DataFrame:
    """Read TikTok's 17-column exports for ``save_staging``."""
    return read_csv(spark, path, TIKTOK.layout)


def read_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recursively read files of any name or size from a landing directory into the loaders' input format.

    Files are decompressed if needed, read by line and returned in chunks, so no file has to fit in a single row. Only
    names that start with a dot or an underscore are skipped, as they mark files that are still being written.

    The platform is the last one named in the file's path. ``file_id`` is a hash of the path and the lines, so a file
    that stays in the directory, or is copied there again, is not loaded twice.
    """
    lines = spark.read.text(landing_dir, lineSep="\n", recursiveFileLookup=True)
    indexed_lines = lines.selectExpr(
        "value", "_metadata.*", "monotonically_increasing_id() AS place"
    )
    split_key = [
        _normalize_path("file_path"),
        "file_modification_time",
        "file_block_start",
    ]
    chunks = aggregate(
        indexed_lines,
        [*split_key, f"place DIV {LINES_PER_BLOCK} AS part"],
        "sort_array(collect_list(struct(place, value))).value AS lines",
        "count(*) AS n_lines",
        "min_by(value, place) AS opening",
        "sum(CAST(xxhash64(value) AS decimal(28, 0))) AS checksum",
    )
    chunks = materialize(chunks)

    chunk_key = ["path", "file_block_start", "part"]
    file_window = "OVER (PARTITION BY path ORDER BY file_block_start, part)"
    chunk_metadata = chunks.selectExpr(
        *chunk_key,
        "xxhash64(path, sum(checksum) OVER (PARTITION BY path)) AS file_id",
        f"sum(n_lines) {file_window} - n_lines AS earlier_lines",
        f"first(opening) {file_window} AS header",
    )
    input_paths = create_local_dataframe(
        spark, [(path,) for path in lines.inputFiles()], "uri string"
    ).selectExpr(_normalize_path("uri"))
    empty_files = input_paths.join(chunks, "path", "left_anti").selectExpr(
        "path", "xxhash64(path) AS file_id"
    )
    return stack([chunks.join(chunk_metadata, chunk_key), empty_files]).selectExpr(
        "file_id",
        f"regexp_extract(lower(path), '.*({'|'.join(PLATFORM_NAMES)})', 1) AS platform",
        "substring_index(path, '/', -1) AS file_name",
        "convert_timezone('UTC', cast(file_modification_time AS timestamp_ntz)) AS received_at",
        r"coalesce(if(earlier_lines > 0, header || '\n', '') || array_join(lines, '\n') || '\n', '') AS content",
        "greatest(earlier_lines - 1, 0) AS skipped_lines",
    )


def write_csv(df: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Write CSV files with headers to a directory that must not already exist.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_fact_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table from CSV. Names may contain newlines, so each file is read by a single task."""
    df = (
        spark.read.options(
            **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, multiLine=True, lineSep="\n"
        )
        .schema(to_ddl(FACT_SCHEMA))
        .csv(path)
    )
    # The reader converts empty strings to null, but the fact table's string columns are never null.
    return df.fillna("")


def export_fact_csv(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact table as CSV files and return the rows read back."""
    write_csv(fact.selectExpr(*FACT_SCHEMA), path)
    return read_fact_csv(fact.sparkSession, path)


def _normalize_path(uri_column: str) -> str:
    """Return SQL to normalize a file URI, which Spark reports with one or three slashes, URL-encoded or not."""
    decoded_uri = (
        f"coalesce(try_url_decode(replace({uri_column}, '+', '%2B')), {uri_column})"
    )
    return f"replace({decoded_uri}, ':///', ':/') AS path"
