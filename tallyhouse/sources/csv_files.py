"""Read CSV files with a header and validate them strictly against a declared schema.

Spark's CSV reader trims, coerces and repairs values without reporting the affected line numbers.
Uploads are therefore read as text and validated line by line with built-in expressions:

* Each record is a single line. The header and empty lines are skipped.
* A field either contains no double quotes or is fully quoted with inner quotes doubled.
* Whitespace is not trimmed, and empty fields are read as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    left,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    translate,
    unbase64,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from tallyhouse.folders import ScratchFolder
from tallyhouse.operators.ordering import compute_block_offsets
from tallyhouse.session import shuffle_partitions

LINES_PER_PART = 100_000

# Number of subfolders to shard part files across. Spark lists each subfolder in its own task.
SHARDS = 64

# Matches one quoted or unquoted field. Possessive quantifiers avoid backtracking on long malformed lines.
_FIELD = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^",]*+))'

# A part's path encodes its first line number and the original file name in URL-safe Base64.
# Any of the encoded name beyond _NAME_WIDTH overflows from the upload folder into the shard folder.
_PART_PATH = r"^.*/shard=\d+-([^/]*)/upload=(\d+)-([^/]*)/[^/]+$"
_NAME_WIDTH = 200


def read_seed(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a trusted CSV file, inferring the schema if none is given. Fails on a malformed line or header."""
    reader = spark.read.options(
        header=True, escape='"', mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(path, schema, inferSchema=schema is None)


def write_uploads(
    lines: DataFrame,
    folder: str,
    schema: StructType,
    *,
    partition_by: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Append rows of ``file_name``, ``line_no`` and ``line_text`` to ``folder`` as CSV files.

    Large files are split into parts that are written in parallel, each with its own header.
    """
    part_no = floor(greatest(col("line_no") - 1, lit(0)) / lines_per_part)
    partition_cols = [*partition_by, "shard", "upload"]
    encoded_name = translate(base64("file_name"), "+/=\r\n", "-_")
    shard_no = pmod(xxhash64("file_name", part_no), lit(SHARDS))
    parts = lines.withColumns(
        {
            "shard": concat_ws(
                "-", shard_no, substr(encoded_name, lit(_NAME_WIDTH + 1))
            ),
            "upload": concat_ws(
                "-", part_no * lines_per_part + 1, left(encoded_name, lit(_NAME_WIDTH))
            ),
        }
    )
    is_header = col("line_no") == 1
    header = coalesce(
        F.max(when(is_header, col("line_text"))), lit(",".join(schema.names))
    )
    headers = parts.groupBy(*partition_cols).agg(header.alias("line_text"))
    records = (
        parts.filter(~is_header)
        .select(*partition_cols, "line_no", "line_text")
        .distinct()
    )
    output_lines = (
        records.unionByName(headers, allowMissingColumns=True)
        .repartition(shuffle_partitions(lines.sparkSession), *partition_cols)
        .sortWithinPartitions(*partition_cols, col("line_no").asc_nulls_first())
        .drop("line_no")
    )
    # Committer v2 lets tasks commit their many files directly. Retries are safe: they write identical files.
    writer = output_lines.write.option(
        "mapreduce.fileoutputcommitter.algorithm.version", "2"
    )
    writer.mode("append").partitionBy(*partition_cols).text(folder)


def scan_uploads(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Recursively read the files in ``folder`` as text lines for ``check_uploads``, in batch or streaming mode."""
    return reader.text(folder, recursiveFileLookup=True).select(
        col("value").alias("line_text"),
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_block"),
    )


def check_uploads(
    raw_lines: DataFrame, schema: StructType, scratch: ScratchFolder
) -> DataFrame:
    """Assign line numbers to the output of ``scan_uploads`` and validate it as ``check_lines`` does.

    Tasks read file blocks independently and number the rows within each block. Adding the row counts
    of preceding blocks gives the line number. Parsed lines are materialized, so each is parsed only once.
    """
    parsed = scratch.store(
        _parse(raw_lines.withColumn("_position", monotonically_increasing_id()), schema)
    )
    offsets = compute_block_offsets(parsed, "_block", "_position", within=["_path"])
    path = col("_path")
    blocks = scratch.store(
        offsets.withColumns(
            {"file_name": _upload_name(path), "_skipped": _lines_skipped(path)}
        )
    )
    numbered = parsed.join(blocks, ["_path", "_block"]).withColumn(
        "line_no", col("_position") + col("_offset")
    )
    return _flag_valid_lines(numbered, schema, col("_skipped"))


def check_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into typed fields and add an ``is_good`` flag, which is null for skipped lines.

    Only invalid lines retain ``line_text``, with their first validation error in ``problem``.
    """
    return _flag_valid_lines(_parse(lines, schema), schema)


def good_lines(checked_lines: DataFrame) -> DataFrame:
    """Return the valid lines as typed records with their file name and line number."""
    return checked_lines.filter("is_good").drop("is_good", "line_text", "problem")


def bad_lines(checked_lines: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine."""
    return checked_lines.filter("NOT is_good").select(
        "file_name", "line_no", "line_text", "problem"
    )


def _flag_valid_lines(
    parsed: DataFrame, schema: StructType, line_offset: Column | int = 0
) -> DataFrame:
    is_valid = when((col("line_no") != 1) & ~col("_empty"), col("problem").isNull())
    line_no = (col("line_no") + line_offset).alias("line_no")
    return parsed.select(
        "file_name",
        line_no,
        *schema.names,
        is_valid.alias("is_good"),
        "problem",
        "line_text",
    )


def _parse(lines: DataFrame, schema: StructType) -> DataFrame:
    # A single regex match rewrites a well-formed line as newline-terminated fields, which is safe
    # because a line cannot contain a newline. Malformed lines don't match and remain unsplit.
    record_pattern = r"\A" + ",".join([_FIELD] * len(schema)) + r"\z"
    replacement = "".join(
        f"${2 * index + 1}${2 * index + 2}\n" for index in range(len(schema))
    )
    fields = split(regexp_replace("line_text", record_pattern, replacement), "\n")
    # Explode a single-element array so that downstream filters don't each re-evaluate the regex.
    split_df = lines.withColumn("_fields", explode(array(fields)))

    typed_cols = {}
    problem = when(size("_fields") == 1, f"not {len(schema)} fields")
    for index, field in enumerate(schema):
        text = get("_fields", index)
        typed_cols[field.name] = _parse_field(text, field.dataType)
        problem = problem.when(
            (text != "") & col(field.name).isNull(), f"bad {field.name}"
        )

    typed_df = split_df.withColumns(typed_cols).withColumns(
        {"problem": problem, "_empty": col("line_text") == ""}
    )
    return typed_df.withColumn(
        "line_text", when(col("problem").isNotNull(), col("line_text"))
    ).drop("_fields")


def _parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty or not in the type's required format."""
    if isinstance(data_type, StringType):
        return when(text != "", replace(text, lit('""'), lit('"')))
    if isinstance(data_type, IntegralType):
        pattern = "-?[0-9]{1,18}"
    elif isinstance(data_type, DateType):
        pattern = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    elif isinstance(data_type, DecimalType):
        pattern = f"-?[0-9]{{1,{max(1, data_type.precision - data_type.scale)}}}"
        pattern += rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
    else:
        raise TypeError(f"Uploads cannot hold {data_type.simpleString()} columns")
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def _lines_skipped(path: Column) -> Column:
    """Return the number of lines in the original file between the header and this part's first record."""
    first_line = regexp_extract(path, _PART_PATH, 2).try_cast("bigint")
    return greatest(first_line - 2, lit(0))


def _upload_name(path: Column) -> Column:
    """Return the file's base name, or the original file name for a part written by ``write_uploads``."""
    base_name = url_decode(
        replace(substring_index(path, "/", -1), lit("+"), lit("%2B"))
    )
    original_name = unbase64(
        translate(regexp_replace(path, _PART_PATH, "$3$1"), "-_", "+/")
    ).cast("string")
    return when(path.rlike(_PART_PATH), original_name).otherwise(base_name)
