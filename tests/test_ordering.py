"""Dense numbering without a global window, checked against a plain Python sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from carestar.operators.ordering import positions, sequence_ids, top_n_per_group


def test_sequence_ids_across_buckets_and_files(spark):
    rng = random.Random(7)
    rows = []
    for f in range(6):
        lines = rng.sample(range(2, 200), rng.randint(0, 40))
        rows += [(f % 3, f"file{f}", line) for line in lines]
    df = spark.createDataFrame(rows, "batch int, file string, line long").repartition(5)
    got = sequence_ids(df, ["batch", "file"], "line", "id", start=100, bucket_size=16).collect()
    expected = {key: i for i, key in enumerate(sorted(rows), start=101)}
    assert {(r.batch, r.file, r.line): r.id for r in got} == expected


def test_positions_follow_code_point_order(spark):
    names = ["Zona", "Árvore", "alfa", "Alfa", "Alfa ", "beta", "Éter", "zz", "ação"]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(3)
    got = {r.name: r.p for r in positions(df, [F.col("name")], "p", num_partitions=4).collect()}
    assert got == {n: i for i, n in enumerate(sorted(names), start=1)}


def test_top_n_per_group_breaks_ties_by_name(spark):
    rows = [("a", "x", 5), ("a", "y", 5), ("a", "w", 1), ("b", "z", 2)]
    df = spark.createDataFrame(rows, "g string, name string, total long")
    order = [F.col("total").desc(), F.col("name").asc()]
    got = sorted((r.g, r.rank, r.name) for r in top_n_per_group(df, ["g"], 2, order).collect())
    assert got == [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")]


def test_positions_stay_dense_on_shuffled_input(spark):
    rng = random.Random(11)
    names = [f"n{rng.randrange(10**6):07d}" for _ in range(3000)]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    expected = {n: i for i, n in enumerate(sorted(set(names)), start=1)}
    for _ in range(3):
        # Row order inside partitions changes from run to run after a shuffle.
        keys = df.repartition(7).select("name").distinct()
        got = {r.name: r.p for r in positions(keys, [F.col("name")], "p", num_partitions=6).collect()}
        assert got == expected
