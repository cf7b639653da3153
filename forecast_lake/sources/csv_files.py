"""Read CSV files from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecast_lake.formats import CSV
from forecast_lake.functions.csv_text import split_fields
from forecast_lake.operators.joins import skew_join
from forecast_lake.operators.numbering import add_exclusive_prefix_sum
from forecast_lake.schemas import TEXT, columns, concat
from forecast_lake.sources.csv_ranges import read_in_ranges
from forecast_lake.workspace import materialize

MAX_DOCUMENT_BYTES = 4 * 1024 * 1024
SCHEMES_SETTING = "spark.forecast_lake.csv.schemes"

_ARROW_SCHEMES = "file,hdfs,s3,s3a,gs"
# File extensions that Spark decompresses automatically.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_RECORDS_PER_DOCUMENT = 1000


def scan_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with a header. Blank files produce no rows and a missing path raises an error.

    Columns are matched to ``schema`` by position. If it is omitted, the schema is inferred, which takes
    an extra pass and is intended for exploration.
    """
    reader = CSV.reader(spark)
    return (
        reader.schema(schema) if schema else reader.option("inferSchema", True)
    ).load(paths)


def scan_lookup(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a manually maintained lookup file, numbering its records in file order as ``line_no``.

    The other columns of ``schema`` are matched by header name, ignoring case and order.
    """
    header_df = CSV.reader(spark).load(path)
    if len(header_df.inputFiles()) != 1:
        raise ValueError(
            f"a lookup must be exactly one file, so that its lines have an order: {path}"
        )
    declared_types = {field.name: field.dataType for field in schema}
    file_schema = columns(
        **{
            name: declared_types.get(name, TEXT)
            for name in map(str.lower, header_df.columns)
        }
    )
    lookup_df = scan_csv(spark, path, file_schema)
    return lookup_df.withColumn("line_no", F.monotonically_increasing_id() + 1).select(
        *schema.names
    )


def scan_documents(
    spark: SparkSession, paths: str | list[str], max_bytes: int = MAX_DOCUMENT_BYTES
) -> DataFrame:
    """Read CSV files as rows of raw ``content``, with the file path as ``file_id``.

    A file larger than ``max_bytes`` is processed in parallel and split into chunks, one per row. Each chunk
    holds the header and complete records, and ``records_before`` counts the records that precede it in the file.

    Large files are split into byte ranges by :mod:`forecast_lake.sources.csv_ranges`. This requires a URI scheme
    that Arrow supports, as listed in ``spark.forecast_lake.csv.schemes``. For compressed files or other
    storage, Spark reads the lines and shuffles them to reassemble the records.
    """
    schemes = spark.conf.get(SCHEMES_SETTING, _ARROW_SCHEMES).split(",")
    path = F.col("_metadata.file_path")
    size = F.col("_metadata.file_size")
    file_id = path.alias("file_id")
    is_large = size > max_bytes
    is_seekable = F.substring_index(path, ":", 1).isin(schemes) & ~path.rlike(
        _COMPRESSED_FILE_PATTERN
    )

    small_files_df = spark.read.text(paths, wholetext=True).filter(~is_large)
    documents_df = small_files_df.select(
        file_id,
        F.col("value").alias("content"),
        F.lit(0).cast("bigint").alias("records_before"),
    )
    large_files_df = spark.read.format("binaryFile").load(paths).filter(is_large)
    seekable_bytes, non_seekable_count = large_files_df.agg(
        F.sum(F.when(is_seekable, size)), F.count_if(~is_seekable)
    ).first()
    if seekable_bytes:
        seekable_files_df = large_files_df.filter(is_seekable).select(
            file_id, size.alias("size")
        )
        documents_df = documents_df.unionByName(
            read_in_ranges(seekable_files_df, seekable_bytes)
        )
    if non_seekable_count:
        lines_df = spark.read.text(paths, lineSep="\n").filter(is_large & ~is_seekable)
        order_cols = (
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("line"),
        )
        documents_df = documents_df.unionByName(
            _group_lines_into_chunks(
                materialize(lines_df.select(file_id, *order_cols, "value"), "lines")
            )
        )
    return documents_df


def _group_lines_into_chunks(lines_df: DataFrame) -> DataFrame:
    """Group lines into chunks of complete records, each prefixed with the file's header.

    A line starts a record if it is non-empty and preceded by an even number of quotes.
    """
    window_args = (["file_id"], "file_block_start", "line")
    lines_df = add_exclusive_prefix_sum(
        lines_df, *window_args, F.regexp_count("value", F.lit('"')), "quotes"
    )
    is_record_start = F.expr(r"IF(quotes % 2 = 0 AND value NOT IN ('', '\r'), 1, 0)")
    # The header is record 0 and goes into chunk -1, along with any surrounding empty lines.
    chunk_id = F.floor(
        F.greatest(F.col("starts") + is_record_start - 2, F.lit(-1))
        / _RECORDS_PER_DOCUMENT
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("file_block_start", "line", "value"))
    )["value"]
    chunk_text = F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("text")
    chunks_df = (
        add_exclusive_prefix_sum(lines_df, *window_args, is_record_start, "starts")
        .groupBy("file_id", chunk_id.alias("piece"))
        .agg(chunk_text)
    )
    chunks_df = materialize(chunks_df, "pieces")
    headers_df = chunks_df.filter("piece < 0").selectExpr("file_id", "text AS header")
    return skew_join(chunks_df, headers_df, ["file_id"], "piece").selectExpr(
        "file_id",
        "IF(piece < 0, header, header || text) AS content",
        f"greatest(piece, 0) * {_RECORDS_PER_DOCUMENT} AS records_before",
    )


def scan_records(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read CSV files of any size as records for loading, matching fields to ``schema`` by position.

    The result has the columns described in :mod:`forecast_lake.operators.records`, with the file path as
    ``file_id`` and a null ``record_no``. It uses Spark's built-in type conversions, which suit files
    written by Spark; for strict validation, start from :func:`scan_documents`.
    """
    reader = (
        CSV.reader(spark)
        .option("columnNameOfCorruptRecord", "malformed")
        .option("columnPruning", False)
    )
    parsed_df = reader.schema(concat(schema, columns(malformed=TEXT))).load(paths)
    return parsed_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.lit(None).cast("bigint").alias("record_no"),
        split_fields("malformed").alias("fields"),
        F.when(F.col("malformed").isNotNull(), "malformed").alias("problem"),
        *schema.names,
    )
