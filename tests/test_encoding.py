import numpy as np
from pyspark.sql import functions as F

from salescast.operators import encoding


def test_pruning_worked_example(spark):
    rows = [(1.0, 1.0, 1.0, 7.0), (2.0, 2.0, 2.0, 7.0), (3.0, 3.0, 4.0, 7.0), (4.0, 5.0, 5.0, 7.0), (5.0, 4.0, 3.0, 7.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, k double")
    names = ["a", "b", "c", "k"]
    m = encoding.correlation_matrix(df, names, names)
    assert np.isclose(m[0][1], 0.9) and np.isclose(m[1][2], 0.9) and np.isclose(m[0][2], 0.7)
    assert np.isnan(m[0][3])
    assert encoding.prune_decisions(names, m) == [True, False, False, True]
    state = encoding.fit_feature_state(df.withColumn("season", F.lit("x")), columns=["season"], numerics=names).collect()
    assert [(r.feature, r.kept) for r in sorted(state)] == [("season_x", True), ("a", True), ("b", False), ("c", False), ("k", True)]
    stats = {r.feature: (r.mean, r.scale) for r in state}
    assert np.allclose(stats["a"], (3.0, 1.414214), atol=1e-6) and stats["k"] == (7.0, 0.0) and stats["season_x"] == (1.0, 0.0)


def test_pruning_agrees_with_the_whole_matrix(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        a = rng.choice(["p", "q", "r"], p=[0.9, 0.08, 0.02])
        b = {"p": "u", "q": "v", "r": "v"}[a] if rng.random() < 0.98 else "w"
        rows.append((str(a), b, None if i % 50 == 0 else ("on" if i % 2 else "off"), float(a == "q") + rng.normal() / 20, float(i), 2.0 * i))
    df = spark.createDataFrame(rows, "a string, b string, c string, x double, y double, z double")
    state = sorted(encoding.fit_feature_state(df, columns=["a", "b", "c"], numerics=["x", "y", "z"]).collect())
    values = np.array([[float(r["abc".index(s.source_col)] == s.level) if s.level else r["abcxyz".index(s.feature)] for s in state] for r in rows])
    assert [s.kept for s in state] == encoding.prune_decisions([s.feature for s in state], np.corrcoef(values.T).tolist())
    assert np.allclose([s.mean for s in state], values.mean(0)) and np.allclose([s.scale for s in state], values.std(0))
    arrays = encoding.scaled_features(df, spark.createDataFrame(state, encoding.STATE_SCHEMA), ["y"], "z").orderBy("y").collect()
    kept = [s.kept for s in state]
    assert np.allclose([r.features for r in arrays], ((values - values.mean(0)) / values.std(0))[:, kept])


def test_correlations_of_all_features(spark):
    rng = np.random.default_rng(4)
    rows = [(str(rng.choice(list("pqr"))), None if i % 9 == 0 else str(rng.choice(["u", "v"])), "same", rng.normal(), float(i % 7), 2.0) for i in range(200)]
    df = spark.createDataFrame(rows, "a string, b string, c string, x double, y double, z double")
    state = encoding.fit_feature_state(df, columns=["a", "b", "c"], numerics=["x", "y", "z"])
    features = sorted(state.collect())
    values = np.array([[float(r["abc".index(s.source_col)] == s.level) if s.level else r["abcxyz".index(s.feature)] for s in features] for r in rows])
    with np.errstate(invalid="ignore"):
        want = np.corrcoef(values.T)
    got = {(r.feature_a, r.feature_b): r.r for r in encoding.feature_correlation_matrix(df, state).collect()}
    names = [s.feature for s in features]
    pairs = [(i, j) for j in range(len(names)) for i in range(j)]
    assert set(got) == {(names[i], names[j]) for i, j in pairs}
    assert np.allclose([got[names[i], names[j]] for i, j in pairs], [want[i, j] for i, j in pairs], equal_nan=True)
    stored = encoding.level_correlations(df, state)
    assert stored.count() < len(pairs) and stored.where("a >= b").count() == 0


def test_many_levels(spark):
    df = spark.range(10_000).selectExpr("concat('b', id % 5000) brand", "if(id % 2 = 0, 'x', 'y') season", "cast(id as double) price_unit")
    state = encoding.fit_feature_state(df, columns=["brand", "season"], numerics=["price_unit"])
    assert state.count() == 5003 and [r.feature for r in state.where("not kept").collect()] == ["season_y"]


def test_vocabulary_order_and_unseen_levels(spark):
    df = spark.createDataFrame([("b", "x"), ("B", "y"), ("b ", "x")], "brand string, season string")
    v = encoding.category_vocabulary(df, ["brand", "season"]).orderBy("position").collect()
    assert [(r.position, r.feature) for r in v] == [(1, "brand_B"), (2, "brand_b"), (3, "brand_b "), (4, "season_x"),
                                                    (5, "season_y")]


def test_transform_with_fitted_state(spark):
    train = spark.createDataFrame([("a", 1.0, 10.0), ("b", 3.0, 20.0)], "brand string, price_unit double, y double")
    state = spark.createDataFrame(
        [(1, "brand_a", "brand", "a", True, 0.5, 0.5), (2, "price_unit", None, None, True, 2.0, 1.0)],
        "position int, feature string, source_col string, level string, kept boolean, mean double, scale double")
    new = spark.createDataFrame([("zzz", 5.0, 1.0)], "brand string, price_unit double, y double")
    r = encoding.transform_features(new, state, target="y").first()
    assert r.brand_a == -1.0 and r.price_unit == 3.0 and r.y == 1.0
    assert encoding.transform_features(train, state, target="y").count() == 2


def test_random_split_exact_size_and_partition_independent(spark):
    import datetime as dt
    rows = [(f"s{i % 37}", dt.date(2020, 1, 5) + dt.timedelta(days=7 * i)) for i in range(1001)]
    df = spark.createDataFrame(rows, "sku string, date date")
    a = encoding.random_holdout_split(df, ["sku", "date"])
    b = encoding.random_holdout_split(df.repartition(13).orderBy(F.rand(1)), ["sku", "date"], bucket_bits=4)
    test_a = {(r.sku, r.date) for r in a.where("split = 'test'").collect()}
    test_b = {(r.sku, r.date) for r in b.where("split = 'test'").collect()}
    assert len(test_a) == 201 and test_a == test_b
    c = encoding.random_holdout_split(df, ["sku", "date"], seed=7)
    assert {(r.sku, r.date) for r in c.where("split = 'test'").collect()} != test_a


def test_label_codes_and_dummies(spark):
    df = spark.createDataFrame([("k1", "online"), ("k2", "Online"), ("k3", None), ("k4", "retail")],
                               "sku string, channel string")
    codes = {r.value: r.code for r in encoding.label_codes(df, ["channel"]).collect()}
    assert codes == {"Online": 0, "online": 1, "retail": 2}
    d = encoding.dummies_long(df, "channel", ["sku"])
    flags = {(r.sku, r.level): r.flag for r in d.collect()}
    assert sum(flags.values()) == 3 and not any(v for (s, _), v in flags.items() if s == "k3")


def test_case_variant_levels_get_distinct_columns(spark, tmp_path):
    rows = spark.createDataFrame(
        [(b, s, float(i), float(i % 3), float(i)) for i, (b, s) in
         enumerate([("Alvora", "Fall"), ("ALVORA", "Winter"), ("Alvora ", "Fall"), ("Sola", "Spring")] * 5)],
        "brand string, season string, price_unit double, lag_1 double, avg_weekly_sales double")
    vocab = encoding.category_vocabulary(rows, ["brand", "season"])
    assert vocab.count() == 7
    fitted = encoding.fit_feature_state(rows, columns=["brand", "season"], numerics=["price_unit"]).orderBy("position").collect()
    assert [r.column for r in fitted][:3] == ["brand_ALVORA__1", "brand_Alvora__2", "brand_Alvora "]
    out = encoding.transform_features(rows, spark.createDataFrame(
        [(1, "brand_ALVORA", "brand_ALVORA__1", "brand", "ALVORA", True, 0.0, 1.0),
         (2, "brand_Alvora", "brand_Alvora__2", "brand", "Alvora", True, 0.0, 1.0)], encoding.STATE_SCHEMA))
    out.write.parquet(str(tmp_path / "wide"))
    assert spark.read.parquet(str(tmp_path / "wide")).columns == ["brand_ALVORA__1", "brand_Alvora__2", "avg_weekly_sales"]
