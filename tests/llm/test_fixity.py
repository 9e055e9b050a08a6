"""Tests for WARC files and fixity audits. The pages are synthetic and the archives are deliberately corrupted."""

import gzip
import hashlib
import shutil

import pytest
from pyspark.sql import functions as F

from gatelag.llm.fixity import (
    MerkleTreeShape,
    audit_replicas,
    build_merkle_levels,
    find_suspect_records,
)
from gatelag.llm.warc import index_archives, build_warc_records, write_archives
from tests.building import session_settings
from tests.comparing import assert_same_rows, values
from tests.llm.corpora import table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = "2025-01-01T00:00:00Z"
SMALL_TREE_SHAPE = MerkleTreeShape(range_bytes=300, fan_out=3, n_levels=3)


def make_record(record_id: int, payload: bytes = b"\xff\x00binary") -> bytes:
    header = b"WARC/1.0\r\nWARC-Record-ID: <%03d>\r\nContent-Length: %d" % (
        record_id,
        len(payload),
    )
    return b"\r\n\r\n".join([header, payload, b""])


RECORDS = [make_record(record_id) for record_id in range(100)]
RECORD_SIZE = len(RECORDS[0])


@pytest.fixture
def replicas(tmp_path):
    """Return a function that writes replicas, each given as a mapping of archive name to records."""

    def write_replicas(**archives_by_replica: dict[str, list[bytes]]) -> dict[str, str]:
        for replica, archives in archives_by_replica.items():
            (tmp_path / f"the {replica}" / "2025").mkdir(parents=True)
            for name, records in archives.items():
                (tmp_path / f"the {replica}" / name).write_bytes(b"".join(records))
        return {
            replica: str(tmp_path / f"the {replica}") for replica in archives_by_replica
        }

    return write_replicas


@pytest.mark.parametrize("compress", [False, True])
def test_written_archives_have_correct_content_lengths_and_index_offsets(
    spark, tmp_path, compress
):
    pages = [
        (1, "http://a.example/\r\nx", "é\r\n\r\nb"),
        (None, None, None),
        (3, "http://c.example/", "c" * 2_000_000),
    ]
    pages += [(4, "http://d.example/", "")] * 2
    records_df = build_warc_records(
        with_conflicting_columns(table(spark, pages, PAGE_SCHEMA)).coalesce(1),
        CAPTURED_AT,
    )
    write_archives(records_df, str(tmp_path / "warc"), compress=compress)
    [path] = (tmp_path / "warc").glob("part-*")
    content, offset, expected = (
        gzip.decompress(path.read_bytes()) if compress else path.read_bytes(),
        0,
        [],
    )
    for _, _, html in pages:
        payload_start = content.index(b"\r\n\r\n", offset) + 4
        headers = dict(
            line.split(": ")
            for line in content[offset : payload_start - 4].decode().split("\r\n")[1:]
        )
        end = payload_start + int(headers["Content-Length"]) + 4
        assert content[payload_start:end].decode() == (html or "") + "\r\n\r\n"
        digest = hashlib.sha256(content[offset:end]).digest()
        expected.append(
            (
                offset,
                end - offset,
                headers["WARC-Record-ID"],
                headers["WARC-Target-URI"],
                digest,
            )
        )
        offset = end
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300k"}):
        assert_same_rows(
            index_archives(spark, str(tmp_path / "warc")).drop("archive"), expected
        )


def test_majority_vote_locates_and_classifies_every_fault(spark, replicas):
    intact_archives = {
        "2025/a.warc": RECORDS,
        "b.warc": RECORDS[:5],
        "c.warc": RECORDS[:1],
    }
    replica_dirs = replicas(
        first=intact_archives
        | {
            "2025/a.warc": [
                *RECORDS[:40],
                make_record(40, b"\xfe\x00binary"),
                *RECORDS[41:99],
            ]
        },
        second=intact_archives
        | {"b.warc": [*RECORDS[:3], make_record(777), *RECORDS[3:5]]},
        third={"2025/a.warc": RECORDS, "b.warc": [*RECORDS[:3], RECORDS[4]]},
    )
    report_df = audit_replicas(spark, replica_dirs, SMALL_TREE_SHAPE)
    faults_df = report_df.filter(F.col("problem") != "intact").select(
        "replica", "archive", "problem", "offset", "record_id"
    )
    expected = [
        ("first", "2025/a.warc", "altered", 40 * RECORD_SIZE, "<040>"),
        ("first", "2025/a.warc", "missing", 99 * RECORD_SIZE, "<099>"),
        ("second", "b.warc", "unexpected", 3 * RECORD_SIZE, "<777>"),
        ("second", "b.warc", "moved", 3 * RECORD_SIZE, "<003>"),
        ("second", "b.warc", "moved", 4 * RECORD_SIZE, "<004>"),
        ("third", "b.warc", "missing", 3 * RECORD_SIZE, "<003>"),
        ("third", "b.warc", "moved", 4 * RECORD_SIZE, "<004>"),
        ("third", "c.warc", "missing", 0, "<000>"),
    ]
    assert_same_rows(faults_df, expected)
    intact_counts_df = (
        report_df.filter(F.col("problem") == "intact")
        .groupBy("archive", "root_sha256")
        .count()
    )
    assert_same_rows(
        intact_counts_df.drop("root_sha256"),
        [("2025/a.warc", 2), ("b.warc", 1), ("c.warc", 2)],
    )


def test_merkle_traversal_returns_only_corrupted_range(spark, replicas):
    replica_dirs = replicas(
        a={"x": RECORDS},
        b={"x": [*RECORDS[:60], make_record(60, b"\xff\x01binary"), *RECORDS[61:]]},
    )
    a_df, b_df = (
        index_archives(spark, path).withColumn("replica", F.lit(name))
        for name, path in replica_dirs.items()
    )
    suspects_df = find_suspect_records(
        build_merkle_levels(a_df.union(b_df), SMALL_TREE_SHAPE), 2, SMALL_TREE_SHAPE
    )
    assert {offset // 300 for offset in values(suspects_df, "offset")} == {
        60 * RECORD_SIZE // 300
    }


def test_truncated_gzip_is_reported_as_missing_records(spark, tmp_path):
    pages_df = spark.range(3000, numPartitions=1).selectExpr(
        "id page_id", "'u' url", "sha2(string(id), 512) html"
    )
    write_archives(build_warc_records(pages_df, CAPTURED_AT), str(tmp_path / "a"))
    shutil.copytree(tmp_path / "a", tmp_path / "b", ignore=shutil.ignore_patterns(".*"))
    [path] = (tmp_path / "b").glob("part-*")
    path.write_bytes(path.read_bytes()[:-50_000])
    report_df = audit_replicas(spark, {name: str(tmp_path / name) for name in "ab"})
    assert_same_rows(
        report_df.select("replica", "problem").distinct(),
        [("a", "intact"), ("b", "missing")],
    )
    assert 100 < report_df.count() < 1500


def test_handles_empty_replicas(spark, replicas):
    assert audit_replicas(
        spark, replicas(a={}, b={"empty.warc": []}), SMALL_TREE_SHAPE
    ).isEmpty()
