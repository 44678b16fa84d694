"""Tests that core operators stay correct and distribute work across tasks under data skew."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from redtag.operators import eligibility, joins, snapshots
from redtag.operators.families import find_connected_components
from redtag.operators.layout import ProductPartitioning
from redtag.operators.numbering import number_rows
from redtag.sources.scratch import materialize
from tests.support import (
    RUN_DATE,
    simulate_large_data,
    bag,
    collect_by_key,
    get_executed_plan,
    create_df,
    values,
    with_options,
)

ROW_COUNT = 60_000


def get_max_partition_share(df, partition_col):
    counts = [
        row["count"]
        for row in df.select(partition_col.alias("t")).groupBy("t").count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.fixture
def skewed(spark):
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id", "if(id % 3 > 0, 0, id) AS key"
    )


def test_aggregate_lookup_distributes_hot_key_across_partitions(spark, skewed):
    with simulate_large_data(spark):
        counted = joins.count_found(skewed, skewed, ["key"], "copies")
        result = counted.withColumn("task", F.spark_partition_id()).toArrow()
    rows_per_partition = bag(result.select(["task"]))
    assert bag(result.select(["copies"])) == {(40_001,): 40_001, (1,): 19_999}
    assert max(rows_per_partition.values()) < ROW_COUNT / 4


def test_many_to_many_join_distributes_high_fanout_key(spark):
    left, right = (
        spark.range(size).selectExpr(
            f"id AS {name}", "if(id > 9, 0, nullif(id, 5)) AS key"
        )
        for name, size in (("line", 609), ("colour", 109))
    )
    joined = joins.many_to_many_join(left, right, ["key"], pairs_per_task=1_000)
    assert bag(joined.toArrow()) == bag(left.join(right, "key").toArrow())
    assert get_max_partition_share(joined, F.spark_partition_id()) < 0.3


def test_filter_by_keys_applies_bloom_filter_before_shuffle(spark, skewed):
    keys = create_df(
        spark, "id long, key long", (1, 0), (1, 0), (3, 3), (6, 0), (None, 0)
    )
    df = materialize(skewed.union(keys), "rows")
    keys = materialize(keys, "keys")
    no_scan_threshold = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
    }
    with simulate_large_data(spark), with_options(spark, no_scan_threshold):
        filtered = joins.filter_by_keys(df, keys)
        assert bag(filtered) == {(1, 0): 3, (3, 3): 2, (6, 0): 1}
    assert get_executed_plan(filtered).count("might_contain") == 1


def make_stock_df(spark, colour_expr):
    return spark.range(30_000).selectExpr(
        *(f"id % 100 AS {name}" for name in ("geo_id", "store")),
        "id div 100 AS prod_id",
        f"{colour_expr} AS colour",
        *(f"decimal(id % 7) AS {name}" for name in ("unit_retail", "original_retail")),
        *(
            f"DATE '2001' AS {name}"
            for name in ("first_received", "last_received", "insert_dt")
        ),
        "if(id = 0, NULL, 1L) AS style",
        "'ACTIVE' AS status",
    )


@pytest.mark.parametrize(
    "colour, crowded", [("id div 100", []), ("if(id < 10000, 0, id div 100)", [0])]
)
def test_skewed_style_or_product_is_priced_stored_and_joined_across_partitions(
    spark, colour, crowded
):
    stock = make_stock_df(spark, colour)
    empty_df = stock.limit(0).withColumnRenamed("insert_dt", "end_dt")

    def build_priced_pairs(partitioning):
        pairs = eligibility.summarize_pairs(
            stock, empty_df, empty_df, RUN_DATE, partitioning
        )
        return eligibility.add_store_price_rollup(pairs).drop("leads_store")

    with simulate_large_data(spark):
        partitioning = ProductPartitioning.fitted_to(stock)
        bucketed = materialize(
            build_priced_pairs(partitioning), "pairs", partitioning.bucketing()
        )
        joined = partitioning.join(bucketed, stock.select("style", "colour").distinct())
        for df in (build_priced_pairs(partitioning), joined):
            assert get_max_partition_share(df, F.spark_partition_id()) < 0.25
    assert (
        values(partitioning.crowded, "colour") if partitioning.crowded else []
    ) == crowded
    expected = build_priced_pairs(ProductPartitioning()).filter("style IS NOT NULL")
    assert bag(joined.select(expected.columns).toArrow()) == bag(expected.toArrow())


def test_null_keys_match_only_in_null_safe_lookup(spark):
    left = create_df(spark, "key int", (0,), (None,))
    right = create_df(spark, "key int, n int", (None, 1))
    assert collect_by_key(joins.lookup(left, right, ["key"]), "key", "n") == {
        0: None,
        None: None,
    }
    null_safe_result = joins.lookup(left, right, ["key"], nulls_alike=True)
    assert collect_by_key(null_safe_result, "key", "n") == {0: None, None: 1}


def test_only_small_file_backed_tables_are_broadcast(spark, monkeypatch):
    file_backed_df = materialize(spark.range(10), "small")
    unknown_size_df = spark.range(10)
    assert joins.broadcast_if_small(file_backed_df) is not file_backed_df
    assert joins.broadcast_if_small(unknown_size_df) is unknown_size_df
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 10)
    assert joins.broadcast_if_small(file_backed_df) is file_backed_df


@pytest.mark.parametrize("order", ["id", "0"], ids=["distinct rows", "equal rows"])
def test_number_rows_distributes_skewed_group_across_partitions(spark, skewed, order):
    with simulate_large_data(spark):
        df = skewed.selectExpr("key", f"{order} AS value")
        numbered = number_rows(df, ["key"], ["value"], {"size": F.lit(1)})
    materialized = spark.read.parquet(*numbered.inputFiles())
    assert get_max_partition_share(materialized, F.input_file_name()) < 0.25
    hot_key_rows = sorted(bag(numbered.filter("key = 0"), "row_no", "value", "size"))
    assert [row_no for row_no, _, _ in hot_key_rows] == list(range(1, 40_002))
    assert [value for _, value, _ in hot_key_rows] == sorted(
        value for _, value, _ in hot_key_rows
    )
    assert {size for _, _, size in hot_key_rows} == {40_001}


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "", None]), st.none() | st.integers(-3, 3))
    )
)
def test_number_rows_matches_row_number_window(spark, rows):
    source = create_df(spark, "key string, value int", *rows)
    window_expr = "row_number() OVER (PARTITION BY key ORDER BY value NULLS LAST)"
    with simulate_large_data(spark):
        assert bag(number_rows(source, ["key"], ["value"])) == bag(
            source.selectExpr("*", window_expr)
        )


def test_large_duplicate_count_is_expanded_across_partitions(spark):
    versions = create_df(
        spark,
        "snapshot_dt date, geo_id long, prod_id long, copies long",
        *((RUN_DATE, 1, copies, copies) for copies in (1, 2, 101, 102, 9_001)),
    )
    duplicates = snapshots.get_duplicate_rows(versions, chunk_size=100)
    assert bag(duplicates, "prod_id") == {
        (2,): 1,
        (101,): 100,
        (102,): 101,
        (9_001,): 9_000,
    }
    assert get_max_partition_share(duplicates, F.spark_partition_id()) < 0.3


def test_connected_components_span_long_chains_and_high_degree_keys(spark):
    chain_nodes = random.Random(1).sample(range(100, 400), 300)
    chain_edges = [
        (node, key)
        for key, endpoints in enumerate(zip(chain_nodes, chain_nodes[1:]))
        for node in endpoints
    ]
    star_edges = [(node, -1) for node in range(1_000, 6_000)]
    isolated_nodes = [(1, None), (2, None), (3, -2), (3, -2)]
    df = create_df(
        spark, "node int, key int", *chain_edges, *star_edges, *isolated_nodes
    )
    components = find_connected_components(df, "node", ["key"])
    assert collect_by_key(components, "node", "family") == {
        **dict.fromkeys(chain_nodes, 100),
        **dict.fromkeys(range(1_000, 6_000), 1_000),
        **{1: 1, 2: 2, 3: 3},
    }
