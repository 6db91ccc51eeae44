"""Scalers fitted on training rows, and the finiteness check."""

import pytest

from flowlens.operators.scaling import minmax_scale, require_finite, standard_scale, validate_features


def frame(spark, train, test):
    rows = [(f"t{i}", True, float(v)) for i, v in enumerate(train)] + [(f"q{i}", False, float(v))
                                                                       for i, v in enumerate(test)]
    return spark.createDataFrame(rows, "row_id string, is_train boolean, x double")


@pytest.mark.parametrize("scale,train,test,want", [
    (standard_scale, [1, 3], [5], [-1.0, 1.0, 3.0]),
    (minmax_scale, [1, 3], [5], [0.0, 1.0, 2.0]),
    (standard_scale, [7, 7], [9], [0.0, 0.0, 2.0]),
    (minmax_scale, [7, 7], [9], [0.0, 0.0, 2.0]),
])
def test_scalers(spark, scale, train, test, want):
    df = frame(spark, train, test)
    got = scale(df.where("is_train"), df, ["x"]).orderBy("is_train", "row_id").collect()
    values = [r.features[0] for r in got if r.is_train] + [r.features[0] for r in got if not r.is_train]
    assert values == want


def test_test_rows_never_change_statistics(spark):
    a = frame(spark, [1, 3], [5])
    b = frame(spark, [1, 3], [500])
    fa = {r.row_id: r.features for r in standard_scale(a.where("is_train"), a, ["x"]).collect() if r.is_train}
    fb = {r.row_id: r.features for r in standard_scale(b.where("is_train"), b, ["x"]).collect() if r.is_train}
    assert fa == fb


def test_validate_counts_and_require_finite(spark):
    df = spark.createDataFrame([(1.0, 1), (float("nan"), 2), (float("inf"), None), (None, 4)], "a double, b bigint")
    got = {r.feature: (r.n_null, r.n_nan, r.n_infinite) for r in validate_features(df, ["a", "b"]).collect()}
    assert got == {"a": (1, 1, 1), "b": (1, 0, 0)}
    with pytest.raises(ValueError):
        require_finite(df, ["a"])
    require_finite(df.where("a = 1.0"), ["a", "b"])
