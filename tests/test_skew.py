"""Tests for the code paths that handle large or skewed tables, triggered with low thresholds."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortkit.frames import collect_summary, create_local_df
from cohortkit.operators.graphs import connected_components
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.ordering import with_previous_value, rank_rows, top_fraction
from tests.compare import collect_sorted_rows
from tests.spark_settings import session_settings


@pytest.fixture
def skewed(spark):
    """Return a 6,000-row DataFrame in which half of the rows have key 7."""
    return spark.range(6000, numPartitions=6).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 101 != 0 THEN id % 997 END AS key",
        "nullif(pmod(hash(id), 5), 0) AS value",
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_splits_hot_key_when_too_large_to_broadcast(spark, skewed, how):
    lookup_df = spark.range(900).selectExpr("id AS key", "string(id * 2) AS label")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, conf):
        joined_df = lookup_join(skewed, lookup_df, ["key"], how, broadcast_bytes=1000)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed.join(lookup_df, "key", how)
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1200


@pytest.mark.parametrize("by", [[], ["key"]])
def test_rank_rows_matches_row_number_across_slices(skewed, by):
    order = [F.desc("value"), "id"]
    window = Window.partitionBy(*by).orderBy(*order)
    expected = skewed.withColumn("rank", F.row_number().over(window))
    assert collect_sorted_rows(
        rank_rows(skewed, order, "rank", by, slices=9)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    ("rows", "levels"), [(1, 9), (11, 10**9), (60_001, 10**9), (6000, 3)]
)
def test_top_fraction_is_exact_and_rounds_row_count_up(spark, rows, levels):
    df = spark.range(rows).selectExpr("id", f"pmod(hash(id), {levels}) AS visits")
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("visits"), "id"))
    )
    actual = top_fraction(df, "visits", "id", Fraction(1, 10), "rank")
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        ranked_df.filter(F.col("rank") <= (rows + 9) // 10)
    )


def test_with_previous_value_matches_lag_across_slices(skewed):
    window = Window.partitionBy("key").orderBy("id")
    expected = skewed.withColumn("before", F.lag("value").over(window))
    actual = with_previous_value(skewed, "value", "before", ["key"], ["id"], slices=9)
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_connected_components_contracts_path_and_star_graphs(spark):
    path_nodes = np.random.default_rng(1).permutation(400).tolist()
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1500, leaf) for leaf in range(1000, 1300)),
    ]
    edges += [(-5, -9), (-9, -5), (77_000, 77_000), (None, 3)]
    actual = connected_components(
        create_local_df(spark, edges, "a long, b long"), task_edges=60
    )
    expected = dict.fromkeys(path_nodes, 0) | dict.fromkeys(
        [1500, *range(1000, 1300)], 1000
    )
    assert dict(actual.collect()) == expected | {-5: -9, -9: -9}


def test_collect_summary_raises_instead_of_truncating(spark):
    assert len(collect_summary(spark.range(10), max_rows=10)) == 10
    with pytest.raises(ValueError, match="at most 10"):
        collect_summary(spark.range(11), max_rows=10)
