"""Test the distributed algorithms against brute-force reference implementations."""

import random
import statistics
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.distributed.components import connected_components
from adlens.distributed.groups import with_group_totals
from adlens.distributed.joins import SaltedJoin
from adlens.distributed.medians import with_medians
from adlens.distributed.ordering import with_running_totals, with_slice_id
from adlens.distributed.skyline import filter_pareto_optimal
from adlens.functions.frames import create_local_dataframe
from tests.support import day, collect_as_dict, without_coalescing

hypothesis_settings = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)


@hypothesis_settings
@given(
    st.lists(
        st.none() | st.integers(-5, 5).map(float) | st.floats(-1e9, 1e9),
        min_size=1,
        max_size=60,
    )
)
def test_medians_match_reference_on_small_inputs(spark, values):
    df = create_local_dataframe(spark, [(value,) for value in values], "v double")
    non_null_values = [value for value in values if value is not None]
    actual = with_medians(df, ["v"]).first().median_v
    assert actual == (
        pytest.approx(statistics.median(non_null_values)) if non_null_values else None
    )


@pytest.mark.parametrize("seed", [0, 100, 10**6])
@pytest.mark.parametrize(
    "kind, median",
    [("continuous", statistics.median), ("upper", statistics.median_high)],
)
def test_medians_per_period_are_exact(spark, seed, kind, median):
    rng = random.Random(seed)
    periods = {
        day(0): [rng.lognormvariate(0, 3) for _ in range(20_000)],
        day(1): [
            rng.choice([2.0, rng.uniform(0, 5), rng.uniform(0, 5)]) for _ in range(5001)
        ],
        day(2): [1.0] * 500 + [9.0] * 500,
        day(3): [4.0],
        day(4): [-1 - rng.randrange(10**7) * 2**-52 for _ in range(3000)],
        day(5): [-1e300, -5e-324, 0.0, 5e-324, 1e300],
    }
    df = create_local_dataframe(
        spark,
        [(date, v) for date, values in periods.items() for v in values],
        "date date, v double",
    )
    result_df = (
        with_medians(df.repartition(7), ["v"], "date", kind).drop("v").distinct()
    )
    assert collect_as_dict(result_df, "date", "median_v") == {
        date: median(values) for date, values in periods.items()
    }


@pytest.mark.parametrize("slices", [None, 1, 7, 40])
def test_running_totals_accumulate_across_slices(spark, slices):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, 5, 5, rng.randrange(99)]), n, rng.randrange(-9, 99))
        for n in range(500)
    ]
    result_df = with_running_totals(
        create_local_dataframe(spark, rows, "price int, id int, amount bigint"),
        [F.asc_nulls_last("price"), "id"],
        slices,
        position="1",
        total="amount",
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1]))
    totals = enumerate(accumulate(amount for *_, amount in sorted_rows), start=1)
    assert collect_as_dict(result_df, "id", "position", "total") == dict(
        zip((row[1] for row in sorted_rows), totals, strict=True)
    )


def test_hot_key_is_spread_across_slices(spark):
    df = spark.range(8000).selectExpr("if(id % 2 = 0, 7, id) AS price", "id")
    slice_sizes = collect_as_dict(
        with_slice_id(df, ["price", "id"], "part", 8).groupBy("part").count(),
        "part",
        "count",
    )
    assert max(slice_sizes.values()) < 1500


def test_group_totals_match_window_aggregates(spark):
    df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, -1, id % 500) AS team")
    actual_df = with_group_totals(
        df, "team", ["id"], total=("sum", "id"), least=("min", "id")
    )
    window = "OVER (PARTITION BY team)"
    expected_df = df.selectExpr(
        "id", f"sum(id) {window} AS total", f"min(id) {window} AS least"
    )
    assert collect_as_dict(actual_df, "id", "total", "least") == collect_as_dict(
        expected_df, "id", "total", "least"
    )


def test_group_totals_reject_non_mergeable_aggregate(spark):
    with pytest.raises(ValueError, match="avg"):
        with_group_totals(spark.range(1), "id", ["id"], mean=("avg", "id"))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    left_df = session.range(60_000).selectExpr("if(id % 10 < 3, 0, id) AS key")
    right_df = session.range(0, 60_000, 7).selectExpr("id AS key", "-id AS value")
    salted_join = SaltedJoin(left_df, ["key"])
    partition_sizes = [
        n
        for _, n in salted_join.join(right_df, "left")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert len(partition_sizes) == 32 and max(partition_sizes) < 2 * statistics.median(
        partition_sizes
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        actual_df = salted_join.join(right_df, how)
        expected_df = left_df.join(right_df, "key", how)
        assert (
            actual_df.toArrow().sort_by("key").to_pydict()
            == expected_df.toArrow().sort_by("key").to_pydict()
        )


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(0)
    chain = [f"chain {n}" for n in rng.sample(range(300), 300)]
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [("hub", f"spoke {n}") for n in range(200)] * 2
    edges += [
        (f"é{rng.randrange(150)}", f"é{rng.randrange(150)}") for _ in range(90)
    ] + [("loop", "loop")]

    expected = []
    for endpoints in (set(edge) for edge in edges if edge[0] != edge[1]):
        merged = endpoints.union(*(group for group in expected if group & endpoints))
        expected = [group for group in expected if not group & endpoints] + [merged]

    labels_df = connected_components(
        create_local_dataframe(spark, edges, "a string, b string")
    )
    actual = {}
    for node, component in collect_as_dict(labels_df, "node", "component").items():
        actual.setdefault(component, set()).add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(label in members for label, members in actual.items())


@pytest.mark.parametrize("points_per_task", [12, 10_000])
@pytest.mark.parametrize("shape", ["ties", "trade-off", "all optimal"])
def test_pareto_optimal_rows_match_pairwise_comparison(spark, shape, points_per_task):
    rng = random.Random(shape)

    def generate_point() -> tuple[int, int, int]:
        x, y = (rng.randrange(6 if shape == "ties" else 30) for _ in "xy")
        return x, y, -x - y + (0 if shape == "all optimal" else rng.randrange(5))

    points = [generate_point() for _ in range(400)]

    def is_dominated(point) -> bool:
        return any(
            other != point and all(a <= b for a, b in zip(other, point, strict=True))
            for other in points
        )

    df = create_local_dataframe(
        spark, [(n, *p) for n, p in enumerate(points)], "id int, x int, y int, z bigint"
    )
    with without_coalescing(spark):
        actual = filter_pareto_optimal(df, ["x", "y", "z"], points_per_task).collect()
    assert sorted(row.id for row in actual) == [
        n for n, point in enumerate(points) if not is_dominated(point)
    ]
