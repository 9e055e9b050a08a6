"""Fixity (integrity) audit of replicated WARC archives using Merkle trees.

The digests of the records that start in one offset range are hashed, in order, into that range's node. Sibling
nodes are hashed into their parent, up to one root per archive and replica. The audit compares the roots, then
descends level by level into only the nodes that differ between replicas, until it reaches the corrupt records.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm.warc import index_archives
from gatelag.operators.lookup import broadcast_if_small
from gatelag.workspace import materialize_compacted


@dataclass(frozen=True)
class MerkleTreeShape:
    """Bytes covered by a lowest-level node, fan-out of higher nodes, and number of node levels including the root.

    Roots are comparable only between trees of the same shape. The default stays within its fan-out up to 64 GiB per
    archive; beyond that the root has more children.
    """

    range_bytes: int = 2**18
    fan_out: int = 64
    n_levels: int = 4

    def parent(self, level: int) -> Column:
        """Return the parent id of a ``node`` at this level. Level 0 holds the records, identified by offset."""
        if level == self.n_levels - 1:
            return F.lit(0).cast("long")
        return F.expr(f"node DIV {self.fan_out if level else self.range_bytes}")


def build_merkle_levels(
    records: DataFrame, shape: MerkleTreeShape = MerkleTreeShape()
) -> list[DataFrame]:
    """Materialize the levels of all trees from the records up, as (``replica``, ``archive``, ``node``, ``digest``).

    ``records`` is the output of ``index_archives`` plus a ``replica`` column. Each node collects a bounded number of
    children.
    """
    levels = [materialize_compacted(records.withColumnRenamed("offset", "node"))]
    children = F.sort_array(F.collect_list(F.struct("node", "digest")))
    entries = F.transform(
        children, lambda child: F.concat_ws(":", child["node"], F.hex(child["digest"]))
    )
    for level in range(shape.n_levels):
        parents = levels[-1].groupBy(
            "replica", "archive", shape.parent(level).alias("parent")
        )
        digest = F.unhex(
            F.sha2(F.concat(F.lit(f"{level}/"), F.array_join(entries, ",")), 256)
        )
        levels.append(
            materialize_compacted(
                parents.agg(digest.alias("digest")).withColumnRenamed("parent", "node")
            )
        )
    return levels


def find_suspect_records(
    levels: Sequence[DataFrame],
    n_replicas: int,
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Traverse the trees top-down and return all replicas' records in the offset ranges where replicas differ."""
    frontier = levels[-1]
    for level in reversed(range(shape.n_levels)):
        replicas_match = (F.count("*") == n_replicas) & (
            F.min("digest") == F.max("digest")
        )
        compared = frontier.groupBy("archive", F.col("node").alias("parent")).agg(
            replicas_match.alias("agree")
        )
        children = levels[level].withColumn("parent", shape.parent(level))
        frontier = children.join(
            broadcast_if_small(compared.filter(~F.col("agree"))),
            ["archive", "parent"],
            "left_semi",
        )
    return frontier.drop("parent").withColumnRenamed("node", "offset")


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Audit named folders that should hold the same archives, returning one row per faulty record or intact copy.

    Columns: ``archive``, ``replica``, that copy's ``root_sha256`` (null if it is absent or empty), ``problem``, and the
    record's ``offset``, ``length``, ``record_id`` and ``target_uri``. The expected record at an offset is chosen by
    majority vote; ties go to the replica listed first. A record is ``altered``, ``missing``, ``unexpected``, or
    unchanged but ``moved`` by earlier corruption. A copy without faults is ``intact``. Empty folders produce no rows.
    """
    replica_names = list(replicas)
    indexes = [
        index_archives(spark, folder).withColumn("replica", F.lit(name))
        for name, folder in replicas.items()
    ]
    levels = build_merkle_levels(reduce(DataFrame.union, indexes), shape)
    faults = materialize_compacted(
        _classify_faults(
            _find_majority_mismatches(
                find_suspect_records(levels, len(replica_names), shape), replica_names
            )
        )
    )

    roots = levels[-1].select(
        "archive", "replica", F.lower(F.hex("digest")).alias("root_sha256")
    )
    archive_replicas = (
        roots.select("archive")
        .distinct()
        .withColumn("replica", F.explode(F.lit(replica_names)))
    )
    archive_replicas = materialize_compacted(
        archive_replicas.join(roots, ["archive", "replica"], "left")
    )
    return archive_replicas.join(faults, ["archive", "replica"], "left").fillna(
        {"problem": "intact"}
    )


def _find_majority_mismatches(
    records: DataFrame, replica_names: Sequence[str]
) -> DataFrame:
    """Return the ``expected`` and ``found`` records (null if absent) wherever a replica differs from the majority."""
    record = F.struct("digest", "length", "record_id", "target_uri")
    replica_records = F.array(
        *[F.max(F.when(F.col("replica") == name, record)) for name in replica_names]
    )
    votes = F.transform(
        "held",
        lambda candidate: F.size(
            F.filter("held", lambda other: other.eqNullSafe(candidate))
        ),
    )
    majority_position = F.array_position(votes, F.array_max(votes)).cast("int")
    return (
        records.groupBy("archive", "offset")
        .agg(replica_records.alias("held"))
        .select(
            "*",
            F.element_at("held", majority_position).alias("expected"),
            F.posexplode("held").alias("number", "found"),
        )
        .filter(~F.col("found").eqNullSafe(F.col("expected")))
        .select(
            "archive",
            F.get(F.lit(replica_names), F.col("number")).alias("replica"),
            "offset",
            "expected",
            "found",
        )
    )


def _classify_faults(mismatches: DataFrame) -> DataFrame:
    """Classify mismatches as altered, missing, unexpected, or intact but moved to another offset."""
    mismatches = materialize_compacted(
        mismatches.selectExpr("*", "expected.digest AS lost", "found.digest AS gained")
    )
    replica_key = ["archive", "replica"]
    found_digests = mismatches.select(
        *replica_key, F.col("gained").alias("lost"), F.lit(True).alias("turned_up")
    ).distinct()
    expected_digests = mismatches.select(
        *replica_key, F.col("lost").alias("gained"), F.lit(True).alias("is_known")
    ).distinct()
    is_unknown = F.col("gained").isNotNull() & F.col("is_known").isNull()
    problem = (
        F.when(F.col("turned_up"), "moved")
        .when(
            F.col("lost").isNotNull(),
            F.when(is_unknown, "altered").otherwise("missing"),
        )
        .when(is_unknown, "unexpected")
    )
    # An unknown record that displaced an intact one is reported as a second fault at that offset.
    secondary_problem = F.when(F.col("turned_up") & is_unknown, "unexpected")
    faults = F.array(
        F.struct(
            problem.alias("problem"), F.coalesce("expected", "found").alias("record")
        ),
        F.struct(secondary_problem.alias("problem"), F.col("found").alias("record")),
    )
    return (
        mismatches.join(found_digests, [*replica_key, "lost"], "left")
        .join(expected_digests, [*replica_key, "gained"], "left")
        .select(*replica_key, "offset", F.inline(faults))
        .filter(F.col("problem").isNotNull())
        .select(
            *replica_key,
            "problem",
            "offset",
            "record.length",
            "record.record_id",
            "record.target_uri",
        )
    )
