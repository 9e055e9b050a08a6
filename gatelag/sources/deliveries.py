"""Raw CSV ingestion: validate each line against the 56-column flight schema and parse the valid ones.

A lines DataFrame has ``line_id``, ``file_name``, ``line_no`` and ``line_text``. Each line gets exactly one status:
good (56 well-formed fields that match their types), skipped (blank, or a header at any position) or
rejected. Validation requires no shuffle and no Python UDFs.
"""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.columns import SOURCE_COLUMNS, SOURCE_TYPES
from gatelag.functions import csv_fields
from gatelag.operators.reshape import pad_slots, slot_name
from gatelag.sources import files
from gatelag.sources.numbering import mark_positions, number_records
from gatelag.workspace import materialize

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")
GOOD = "good"
SKIPPED = "skipped"
REJECTED = "rejected"
# Files per Spark job: enough to saturate a cluster, while bounding the work lost if a run is interrupted.
FILES_PER_BATCH = 1_000
QUARANTINE_SCHEMA = (
    "line_id bigint, file_name string, line_no bigint, reason string, bad_column string, bad_field string, "
    "line_text string"
)

_FIRST_HEADER_FIELD = "MONTH"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the raw lines from a directory or a list of CSV files.

    ``line_id`` is a 63-bit hash of the file name plus the line number, so it is stable across runs and
    independent of which other files are read.
    """
    text_df = spark.read.text(
        paths if isinstance(paths, str) else list(paths), lineSep="\n"
    )
    lines = text_df.select(_file_name(), F.col("value").alias("line_text"))
    numbered_lines = number_records(
        materialize(mark_positions(lines)), "line_no", per_file=True
    )
    line_id = F.shiftright(F.xxhash64("file_name"), 1) + F.col("line_no")
    return numbered_lines.withColumn("line_id", line_id).select(*LINE_COLUMNS)


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``file_name`` of each non-empty file in a directory, without opening any files."""
    return spark.read.format("binaryFile").load(directory).select(_file_name())


def read_named_files(
    spark: SparkSession, directory: str, file_names: Iterable[str]
) -> DataFrame:
    """Read the given files from a directory with ``read_lines``."""
    return read_lines(
        spark, [f"{directory}/{files.escape_glob(name)}" for name in file_names]
    )


def iter_pending_files(
    available_files: DataFrame, processed_files: DataFrame
) -> Iterator[str]:
    """Iterate over the unprocessed file names in sorted order, fetching one partition at a time."""
    pending_files = (
        available_files.select("file_name")
        .distinct()
        .join(processed_files, "file_name", "anti")
    )
    return (
        row.file_name for row in pending_files.orderBy("file_name").toLocalIterator()
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` column and the 56 typed columns, which are null unless the line is valid."""
    records = F.posexplode_outer(
        csv_fields.parse_record(_line_content(), SOURCE_TYPES)
    ).alias("parsed", "record")
    status = (
        F.when(F.col("parsed").isNotNull(), GOOD)
        .when(_is_skipped(), SKIPPED)
        .otherwise(REJECTED)
    )
    validated_lines = lines.select("*", records).select(
        *lines.columns, status.alias("status"), "record.*"
    )
    return validated_lines.drop(csv_fields.CORRUPT_RECORD_COLUMN)


def select_valid_rows(validated_lines: DataFrame) -> DataFrame:
    """Return the valid lines as typed rows, keeping the lineage columns and dropping the raw text."""
    return validated_lines.filter(F.col("status") == GOOD).drop("status", "line_text")


def select_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, each with a ``reason``. Lines that pass a regex pre-check are not parsed.

    The reason is ``bad_shape`` if the line does not have 56 well-formed fields. Otherwise it is ``bad_value``, and
    ``bad_column`` and ``bad_field`` identify the first field that does not match its declared type.
    """

    def is_valid_field(field: Column, position: Column) -> Column:
        declared_type = F.lit(list(SOURCE_TYPES.values()))[position]
        is_valid = F.when(field == "", True)
        for type_name in csv_fields.TYPE_PATTERNS:
            is_valid = is_valid.when(
                declared_type == type_name,
                csv_fields.is_valid_for_type(field, type_name),
            )
        return is_valid.otherwise(True)

    fields = F.when(
        csv_fields.has_field_count(_line_content(), len(SOURCE_TYPES)),
        csv_fields.split_fields(_line_content()),
    )
    first_invalid_index = (
        F.array_position(F.transform("fields", is_valid_field), False) - 1
    ).cast("int")
    passes_precheck = csv_fields.matches_type_patterns(
        _line_content(), SOURCE_TYPES.values(), csv_fields.SAFE_TYPE_PATTERNS
    )
    validated_lines = validate_lines(lines.filter(~passes_precheck))
    rejected_lines = (
        validated_lines.filter(F.col("status") == REJECTED)
        .withColumn("fields", fields)
        .withColumn("slot", first_invalid_index)
    )
    return rejected_lines.select(
        "line_id",
        "file_name",
        "line_no",
        F.when(F.col("fields").isNull(), "bad_shape")
        .otherwise("bad_value")
        .alias("reason"),
        slot_name(SOURCE_COLUMNS).alias("bad_column"),
        F.get("fields", "slot").alias("bad_field"),
        "line_text",
    )


def route_lines(lines: DataFrame) -> dict[str, DataFrame]:
    """Route valid lines to the typed ``flights`` table and rejected lines to ``quarantine``."""
    return {
        "flights": select_valid_rows(validate_lines(lines)),
        "quarantine": select_rejected_lines(lines),
    }


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Infer each column's type from its counts of empty, int, double, date and text fields.

    Each field is counted under the first type it matches. Headers and malformed lines are excluded.
    """
    records = lines.filter(
        csv_fields.has_field_count(_line_content(), len(SOURCE_TYPES)) & ~_is_skipped()
    )
    field_arrays = records.select(
        csv_fields.split_fields(_line_content()).alias("fields")
    )
    fields = field_arrays.select(F.posexplode_outer("fields").alias("slot", "field"))

    type_names = ["empty", *csv_fields.TYPE_PATTERNS, "text"]
    type_index = F.when(F.col("field") == "", type_names.index("empty"))
    for type_name in csv_fields.TYPE_PATTERNS:
        type_index = type_index.when(
            csv_fields.is_valid_for_type(F.col("field"), type_name),
            type_names.index(type_name),
        )
    classified_fields = fields.select(
        "slot", type_index.otherwise(type_names.index("text")).alias("kind_no")
    )
    counts = pad_slots(classified_fields, len(SOURCE_TYPES)).groupBy("slot")
    counts = counts.agg(
        *[
            F.count_if(F.col("kind_no") == i).alias(f"n_{type_name}")
            for i, type_name in enumerate(type_names)
        ]
    )

    n_int = F.col("n_int")
    n_double = F.col("n_double")
    n_date = F.col("n_date")
    n_non_empty = n_int + n_double + n_date + F.col("n_text")
    inferred_type = (
        F.when(n_non_empty == 0, "string")
        .when(n_int == n_non_empty, "int")
        .when(n_int + n_double == n_non_empty, "double")
        .when(n_date == n_non_empty, "date")
        .otherwise("string")
    )
    return counts.select(
        (F.col("slot") + 1).alias("column_no"),
        slot_name(SOURCE_COLUMNS).alias("column_name"),
        slot_name(SOURCE_TYPES.values()).alias("declared_type"),
        inferred_type.alias("inferred_type"),
        *[f"n_{type_name}" for type_name in type_names],
    )


def _file_name() -> Column:
    """Decode Spark's URI-encoded file name. Plus signs are escaped first so they are not decoded as spaces."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    ).alias("file_name")


def _line_content() -> Column:
    return csv_fields.clean_line(F.col("line_text"))


def _is_skipped() -> Column:
    content = _line_content()
    return (
        content.isNull()
        | (content == "")
        | csv_fields.starts_with_field(content, _FIRST_HEADER_FIELD)
    )
