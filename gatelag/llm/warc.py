"""Write pages as WARC 1.1 archives, and index archive records by byte offset."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelag.sources import files
from gatelag.workspace import materialize_compacted

_LINE_END = "\r\n"
_RECORD_END = "\r\n\r\n"
_RECORD_START = "WARC/1."
_SCHEME_AND_HOST_PATTERN = r"^[^/]*:(//[^/]*)?"
# Matches the random per-write UUID in Spark's part file names.
_WRITE_ID_PATTERN = r"(?<=part-\d{5})-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def build_warc_records(pages: DataFrame, captured_at: str) -> DataFrame:
    """Return each page's ``page_id`` and a WARC resource ``record`` containing its ``url`` and full ``html``.

    ``captured_at`` is a UTC timestamp such as ``2025-01-31T12:00:00Z``. A null url or html is treated as empty, and
    line breaks in a url are percent-encoded. The record id is a hash of the page id and url, so duplicate rows
    produce duplicate records.
    """
    url, html = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("url", "html")
    )
    id_hash = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), url))
    uuid = F.regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    fields = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.replace(
            F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        ),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(html).cast("string"),
    }
    header = [
        F.lit(f"{_RECORD_START}1"),
        *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()],
    ]
    return pages.select(
        "page_id", F.concat_ws(_LINE_END, *header, F.lit(""), html).alias("record")
    )


def write_archives(
    records: DataFrame,
    output_dir: str,
    records_per_archive: int = 50_000,
    compress: bool = True,
) -> None:
    """Write each partition's ``record`` values in order to archives in a new directory, gzipped per file by default."""
    options = {
        "maxRecordsPerFile": records_per_archive,
        "zlib.compress.level": "BEST_SPEED",
    }
    writer = records.select("record").write.options(**options)
    writer.text(
        output_dir, compression="gzip" if compress else "none", lineSep=_RECORD_END
    )


def index_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the location, identifiers and digest of every record in the files under ``archive_dir``.

    Columns: ``archive`` (the path relative to the directory), ``offset``, ``length``, ``record_id``, ``target_uri``
    and ``digest``, the SHA-256 of the entire record.

    Records are delimited by ``WARC/1.``, regardless of their declared length. A corrupt header therefore cannot affect
    later records, and a large uncompressed file can be split across tasks. However, a payload containing the marker
    is indexed as multiple fragments, and any bytes before the first record are indexed as a fragment too. For gzip
    files, offsets refer to uncompressed bytes, and records after a corrupt or truncated point are omitted.
    """
    file_system, hadoop_path = files.resolve_hadoop_path(spark, archive_dir)
    base_path = file_system.makeQualified(hadoop_path).toUri().getRawPath()
    file_path = F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, "")
    header = F.make_valid_utf8(F.substring_index("value", _RECORD_END, 1))
    fragments = spark.read.option("ignoreCorruptFiles", True).text(
        archive_dir, lineSep=_RECORD_START, recursiveFileLookup=True
    )
    hashed = materialize_compacted(
        fragments.select(
            F.regexp_replace(
                F.substr(file_path, F.lit(len(base_path) + 2)), _WRITE_ID_PATTERN, ""
            ).alias("archive"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("piece_no"),
            (F.octet_length("value") + len(_RECORD_START)).cast("long").alias("stride"),
            _extract_header_field(header, "WARC-Record-ID").alias("record_id"),
            _extract_header_field(header, "WARC-Target-URI").alias("target_uri"),
            F.unhex(F.sha2(F.concat(F.lit(_RECORD_START), "value"), 256)).alias(
                "digest"
            ),
        )
    )

    preceding_splits = (
        Window.partitionBy("archive")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_sizes = hashed.groupBy("archive", "split").agg(
        F.sum("stride").alias("n_bytes")
    )
    split_starts = split_sizes.withColumn(
        "split_start", F.coalesce(F.sum("n_bytes").over(preceding_splits), F.lit(0))
    )
    split_window = Window.partitionBy("archive", "split").orderBy("piece_no")
    # A file's first fragment holds the bytes before the first marker and is normally empty.
    end = F.col("split_start") + F.sum("stride").over(split_window) - len(_RECORD_START)
    offset = F.greatest(F.col("end") - F.col("stride"), F.lit(0))
    with_offsets = (
        hashed.join(split_starts, ["archive", "split"])
        .withColumn("end", end)
        .filter(F.col("end") > 0)
    )
    length = F.col("end") - offset
    return with_offsets.select(
        "archive",
        offset.alias("offset"),
        length.alias("length"),
        "record_id",
        "target_uri",
        "digest",
    )


def _extract_header_field(header: Column, name: str) -> Column:
    return F.regexp_extract(header, rf"(?i)\n{name}: *([^\r\n]*)", 1)
