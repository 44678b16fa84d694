"""Mine hard negatives for contrastive training: rows scoring just below an anchor's positives.

All rows are indexed in a single `gnat` tree. Spark builds the root by assigning each row to its
nearest split point and aggregating distance ranges per subtree. Score window queries are routed
only to the subtrees that those ranges cannot prune. Large subtrees are salted into shards, and each
task builds and searches a local tree for its shard.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redtag.llm import gnat
from redtag.llm.gnat import SCORE_LIMIT
from redtag.llm.tasks import limit_arrow_batch_size, lengths_to_offsets
from redtag.sources.scratch import materialize

_WINDOW_BATCH_SIZE = 4096

_TRIPLES_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
    "negative_score long"
)


def mine_hard_negatives(
    embeddings: DataFrame,
    anchor_step: int = 50,
    positives: int = 5,
    negatives: int = 3,
    percent_window: tuple[int, int] = (50, 95),
    scale: int = 256,
    root_arity: int = 16,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Build (anchor, positive, hard negative) triples from vec_id, label and embedding columns.

    Components are multiplied by ``scale`` and rounded down, and a row's score is its exact inner
    product with the anchor. Rows are ranked by descending score, with ties broken by lowest id.
    Anchors are the rows whose id is divisible by ``anchor_step``. Each anchor is paired with the
    top ``positives`` other rows that share its label. Each pair gets the top ``negatives`` rows
    with a different label whose score is within ``percent_window`` (inclusive) of the positive's
    score, so a positive that scores below zero gets no negatives.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. The search is exact regardless of ``root_arity`` and ``shard_bytes``.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if
    its squared norm is at least 2**62, where scores could overflow. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the smallest (label, vector). Other columns
    are ignored, and empty input produces empty output.
    """
    spark = embeddings.sparkSession
    limit_arrow_batch_size(spark)
    vectors = materialize(_quantise_embeddings(embeddings, scale), "vectors")
    is_anchor = F.col("vec_id") % anchor_step == 0
    anchor_count, width, squared_radius = vectors.agg(
        F.count_if(is_anchor), F.max(F.size("vector")), F.max("squared_length")
    ).first()
    if not anchor_count:
        return spark.createDataFrame([], _TRIPLES_SCHEMA)
    sphere = gnat.Sphere(max(width, 1), math.sqrt(max(squared_radius, 1)))
    index = _ShardedIndex(
        vectors.drop("squared_length"), sphere, root_arity, shard_bytes
    )

    anchors = vectors.filter(is_anchor).select("vec_id", "label", "vector")
    unbounded = anchors.withColumns(
        {"low": F.lit(-SCORE_LIMIT), "high": F.lit(SCORE_LIMIT)}
    )
    pairs = index.search(
        unbounded, anchor_count, positives, same_label=True
    ).selectExpr("vec_id", "found_id AS positive_id", "score AS positive_score")
    low, high = (
        f"CAST(positive_score AS DECIMAL(19)) * {p} * 0.01" for p in percent_window
    )
    windows = (
        pairs.join(anchors, "vec_id")
        .withColumn("low", F.expr(f"greatest(ceil({low}), {-SCORE_LIMIT})"))
        .withColumn("high", F.expr(f"least(floor({high}), {SCORE_LIMIT})"))
        .filter("low <= high")
        .withColumns({bound: F.col(bound).cast("long") for bound in ("low", "high")})
    )
    return index.search(
        windows, anchor_count * positives, negatives, same_label=False
    ).selectExpr(
        "vec_id AS anchor_id",
        "positive_id",
        "rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantise embeddings to integers, drop invalid rows and deduplicate by id.

    Spark orders NaN above every number, so NaN components fail the range check.
    """
    scaled = f"double(x) * {scale}"
    vector = f"transform(embedding, x -> if(abs({scaled}) <= {1 << 31}, floor({scaled}), NULL))"
    squared_norm = "aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)"
    return (
        embeddings.selectExpr(
            "bigint(vec_id) vec_id", "bigint(label) label", f"{vector} AS vector"
        )
        .withColumn("squared_length", F.expr(squared_norm))
        .filter(
            f"vec_id IS NOT NULL AND label IS NOT NULL AND squared_length < {SCORE_LIMIT}"
        )
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "vector", "squared_length")).alias("least"))
        .select("vec_id", "least.*")
    )


class _ShardedIndex:
    """A distributed index: the root node, plus a table assigning each row to a subtree and shard.

    Split points are chosen from a sample of ``3 * arity`` rows. Only that sample and one row of
    distance ranges per subtree are collected to the driver.
    """

    def __init__(
        self, rows: DataFrame, sphere: gnat.Sphere, arity: int, shard_bytes: int
    ):
        self._sphere = sphere
        self._shard_rows = max(shard_bytes // (8 * sphere.width + 16), 1)
        sample = rows.orderBy(F.xxhash64("vec_id")).limit(3 * arity).toArrow()
        splits = gnat.choose_split_points(
            sphere.lift(_to_padded_matrix(sample["vector"], sphere)), arity
        )

        def compute_distances(vectors: pa.Array) -> pa.Array:
            distances = gnat.distances(
                sphere.lift(_to_padded_matrix(vectors, sphere)), splits
            )
            return _to_list_array(
                np.full(len(distances), len(splits)), distances.ravel()
            )

        with_distances = rows.withColumn(
            "away", F.arrow_udf(compute_distances, "array<double>")("vector")
        )
        subtree = F.expr("int(array_position(away, array_min(away))) - 1")
        indexed = materialize(
            with_distances.withColumn("subtree", subtree), "indexed-vectors"
        )
        ranges = (
            F.array(*(agg(F.col("away")[i]) for i in range(len(splits))))
            for agg in (F.min, F.max)
        )
        summary = sorted(
            indexed.groupBy("subtree").agg(F.count("*"), *ranges).collect()
        )
        _, sizes, min_distances, max_distances = zip(*summary)
        self._root = gnat.Node(splits, np.array(min_distances), np.array(max_distances))
        self._shards = F.lit([math.ceil(n / self._shard_rows) for n in sizes])[
            F.col("subtree")
        ]
        shard = F.pmod(F.hash("vec_id"), self._shards)
        self._rows = indexed.drop("away").withColumn("shard", shard)

    def search(
        self, windows: DataFrame, max_windows: int, k: int, same_label: bool
    ) -> DataFrame:
        """Return found_id, score and rank for the top ``k`` rows in each score window.

        A window is an anchor row with ``low`` and ``high`` score bounds. It is keyed by vec_id and
        any extra columns, which are passed through. ``max_windows`` is an upper bound on the number
        of windows. Each task searches one shard for one block of windows.
        """
        keys = windows.drop("label", "vector", "low", "high")
        num_blocks = math.ceil(max_windows / self._shard_rows)
        routed = (
            windows.withColumn(
                "block", F.pmod(F.hash(*keys.columns), F.lit(num_blocks))
            )
            .withColumn("subtrees", self._reachable_subtrees())
            .withColumn("subtree", F.explode_outer("subtrees"))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), self._shards - 1)))
            .drop("subtrees")
        )
        rows = self._rows.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        tile_keys = ("subtree", "shard", "block")
        num_partitions = int(
            windows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        rows, routed = (
            df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
            for df in (rows, routed)
        )
        matches = rows.cogroup(routed).applyInArrow(
            partial(_search_tile, self._sphere, keys.columns, k, same_label),
            f"{keys.schema.toNullable().toDDL()}, found_id long, score long",
        )
        by_score = Window.partitionBy(*keys.columns).orderBy(
            F.desc("score"), "found_id"
        )
        return matches.withColumn("rank", F.row_number().over(by_score)).filter(
            F.col("rank") <= k
        )

    def _reachable_subtrees(self) -> Column:
        root, sphere = self._root, self._sphere

        def route_windows(vectors: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
            points, top_scores = sphere.aim(_to_padded_matrix(vectors, sphere))
            radii = gnat.compute_annuli(
                points, top_scores, low.to_numpy(), high.to_numpy()
            )
            reachable = root.reachable(points, *radii)
            return _to_list_array(
                reachable.sum(axis=1), reachable.nonzero()[1].astype(np.int32)
            )

        return F.arrow_udf(route_windows, "array<int>")("vector", "low", "high")


def _search_tile(
    sphere: gnat.Sphere,
    keys: list[str],
    k: int,
    same_label: bool,
    rows: pa.Table,
    windows: pa.Table,
) -> pa.Table:
    def to_labelled_vectors(table: pa.Table) -> gnat.LabelledVectors:
        ids = table["vec_id"].to_numpy()
        labels = table["label"].to_numpy()
        return gnat.LabelledVectors(
            ids, labels, _to_padded_matrix(table["vector"], sphere)
        )

    tree = gnat.Tree(to_labelled_vectors(rows), sphere) if rows and windows else None
    results = []
    for start in range(0, len(windows) if tree else 0, _WINDOW_BATCH_SIZE):
        batch = windows.slice(start, _WINDOW_BATCH_SIZE)
        low = batch["low"].to_numpy()
        high = batch["high"].to_numpy()
        window_idx, ids, scores = tree.search(
            to_labelled_vectors(batch), low, high, k, same_label
        )
        results.append([start + window_idx, ids, scores])
    window_idx, ids, scores = np.concatenate(
        [np.empty((3, 0), np.int64), *results], axis=1
    )
    matches = windows.select(keys).take(window_idx)
    return matches.append_column("found_id", pa.array(ids)).append_column(
        "score", pa.array(scores)
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, sphere: gnat.Sphere
) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded to the sphere's width."""
    matrix = np.zeros((len(vectors), sphere.width), np.int64)
    has_value = (
        np.arange(sphere.width) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
