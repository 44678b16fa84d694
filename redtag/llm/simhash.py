"""Group near-duplicate documents using SimHash fingerprints and BK-tree search.

A single tree over all fingerprints would bottleneck on one machine. Instead, fingerprints are
sharded so that near duplicates always fall in the same or neighbouring shards. Each shard builds
its own tree, and a join sends it to all neighbouring shards without going through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.llm.columns import row_key, to_utf8
from redtag.llm.tasks import apply_scalar_udf
from redtag.operators.families import find_connected_components
from redtag.operators.joins import lookup
from redtag.session import configure_session
from redtag.sources.scratch import materialize

_SEED = 42
_MAX_SHARD_BITS = 16
_TREE_SCHEMA = "struct<nodes: array<long>, parents: array<int>, distances: array<int>>"


def simhash(text: Column | str = "text", shingle: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle`` words forms a single shingle. Null text or text with no words has fingerprint 0.
    """
    return apply_scalar_udf(partial(_fingerprint, shingle), "long", to_utf8(text))


def group_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2, shard_size: int = 512
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the group's
    minimum id), ``row_key``, and ``keep``, which is true for one row key per group, the one with
    the minimum id. Other input columns are ignored.

    Null and empty texts have fingerprint 0 and are grouped normally; long texts are not truncated.
    Duplicate rows get the same result. A row with a null id is grouped normally, but can be kept
    only if every id in its group is null, in which case ``component_id`` is null. Empty input
    yields an empty result.
    """
    configure_session(docs.sparkSession)
    hashed = docs.select(
        row_key().alias("row_key"), simhash("text", shingle).alias("fingerprint")
    )
    hashed = materialize(hashed, "simhashes")
    sort_key = F.struct(F.isnull("row_key.doc_id").alias("anonymous"), "row_key")
    distinct = hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))

    edges = find_near_duplicate_edges(
        distinct.select("fingerprint"), max_distance, shard_size
    )
    components = find_connected_components(
        materialize(edges, "links"), "fingerprint", ["anchor"]
    )
    members = materialize(components.join(distinct, "fingerprint"), "linked")
    canonical_by_component = members.groupBy("family").agg(F.min("first").alias("head"))
    assignments = lookup(members, canonical_by_component, ["family"]).select(
        "fingerprint", "head"
    )
    canonical_by_fingerprint = distinct.join(assignments, "fingerprint", "left").select(
        "fingerprint", F.coalesce("head", "first")["row_key"].alias("kept_key")
    )
    return lookup(hashed, canonical_by_fingerprint, ["fingerprint"]).select(
        F.col("row_key.doc_id").alias("doc_id"),
        "fingerprint",
        F.col("kept_key.doc_id").alias("component_id"),
        "row_key",
        (F.col("row_key") == F.col("kept_key")).alias("keep"),
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return (``fingerprint``, ``anchor``) edges that connect distinct near-duplicate fingerprints.

    Each search emits a star graph around each anchor rather than all matching pairs. The connected
    components are the same as if every pair within ``max_distance`` bits had an edge.
    """
    shards = _shards(fingerprints, max_distance, shard_size)
    trees = materialize(
        shards.withColumn(
            "tree", apply_scalar_udf(_build_bk_tree, _TREE_SCHEMA, F.col("nodes"))
        ).drop("nodes"),
        "trees",
    )
    flip_masks = F.expr(
        f"filter(sequence(0, shiftleft(1, bits) - 1), flip -> bit_count(flip) <= {max_distance})"
    )
    replicated_trees = (
        trees.withColumn("flip", F.explode(flip_masks))
        .filter("shard ^ flip >= shard")
        .selectExpr("mask", "prefix", "shard ^ flip AS shard", "tree")
    )
    probes = trees.selectExpr("mask", "prefix", "shard", "tree.nodes AS probes")
    edges = apply_scalar_udf(
        partial(_link_probes, max_distance),
        "array<struct<fingerprint: long, anchor: long>>",
        F.col("tree"),
        F.col("probes"),
    )
    joined = replicated_trees.join(probes, ["mask", "prefix", "shard"]).select(
        edges.alias("links")
    )
    return joined.select(F.inline_outer("links")).filter("anchor IS NOT NULL")


def _shards(fingerprints: DataFrame, max_distance: int, shard_size: int) -> DataFrame:
    """Shard the near-duplicate candidates, returning one row of ``nodes`` per shard.

    The bits are split into ``max_distance + 2`` blocks. Near duplicates match on at least two
    blocks, so they share a prefix under some mask. A hot prefix is split into 2**bits shards of
    about ``shard_size`` by XOR-folding the fingerprint. Folding never increases Hamming distance,
    so the shard ids of near duplicates are also within ``max_distance`` bits. At distance 2, shard
    size is bounded by 2**16 * sqrt(shard_size).
    """
    blocks = np.array_split(np.arange(64), max_distance + 2)
    masks = [np.bitwise_or.reduce(1 << np.r_[a, b]) for a, b in combinations(blocks, 2)]
    prefixes = F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(int(mask))) for mask in masks)
    )
    keyed = fingerprints.select(
        "fingerprint", F.posexplode(prefixes).alias("mask", "prefix")
    )
    bits = f"least(greatest(int(ceil(log2(count / {shard_size}))), 0), {_MAX_SHARD_BITS}) AS bits"
    collisions = keyed.groupBy("mask", "prefix").count().filter("count > 1")
    shard_id = F.expr(
        "if(bits = 0, 0L, aggregate(sequence(0, 63, bits), 0L, "
        "(fold, i) -> fold ^ shiftrightunsigned(fingerprint, i)) & (shiftleft(1L, bits) - 1))"
    )
    return (
        lookup(
            keyed,
            collisions.selectExpr("mask", "prefix", bits),
            ["mask", "prefix"],
            "inner",
        )
        .groupBy("mask", "prefix", "bits", shard_id.alias("shard"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("nodes"))
    )


def _fingerprint(shingle: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) & 0xFFFFFFFFFFFFFFFF).bit_count()


def _build_bk_tree(nodes: list[int]) -> dict:
    """Build a BK-tree rooted at the first node, storing each child's parent and edge distance."""
    children: dict[tuple[int, int], int] = {}
    for i in range(1, len(nodes)):
        current = 0
        while current != i:
            current = children.setdefault(
                (current, _hamming_distance(nodes[current], nodes[i])), i
            )
    return {
        "nodes": nodes,
        "parents": [parent for parent, _ in children],
        "distances": [distance for _, distance in children],
    }


def _search_bk_tree(
    tree: dict, probes: list[int], radius: int
) -> Iterator[tuple[int, int]]:
    """Yield unequal (probe, node) pairs within ``radius``, pruning by the triangle inequality."""
    nodes = tree["nodes"]
    edges: list[dict[int, int]] = [{} for _ in nodes]
    for child, (parent, distance) in enumerate(
        zip(tree["parents"], tree["distances"]), 1
    ):
        edges[parent][distance] = child
    for probe in probes:
        stack = [0]
        while stack:
            current = stack.pop()
            probe_dist = _hamming_distance(probe, nodes[current])
            if 0 < probe_dist <= radius:
                yield probe, nodes[current]
            stack += [
                child
                for key, child in edges[current].items()
                if abs(key - probe_dist) <= radius
            ]


def _link_probes(radius: int, tree: dict, probes: list[int]) -> list[tuple[int, int]]:
    """Pair each matched fingerprint with the minimum of its local component, using union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for pair in _search_bk_tree(tree, probes, radius):
        min_root, max_root = sorted(map(find_root, pair))
        parents[max_root] = min_root
    return [(node, find_root(node)) for node in parents]
