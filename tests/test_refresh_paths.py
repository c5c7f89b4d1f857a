from geomarts.operators.skew import grid_join


def test_grid_join_finds_every_pair_of_hot_and_rare_keys(spark):
    left = spark.createDataFrame([(i % 10 and 1, i) for i in range(100)], "k long, a long")
    right = spark.createDataFrame([(i % 7 and 1, i) for i in range(70)] + [(9, 0)], "k long, b long")
    got = grid_join(left, right, ["k"], ["a"], ["b"], pairs_per_cell=50)
    want = left.join(right, "k")
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
