"""Tests for feature transforms: options, persistence, and parity with MLlib's transformers."""

import numpy as np
import pytest
from pyspark.ml import feature as mllib
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from tallymill.features import buckets, jobs
from tallymill.features.categories import CategoryIndex, apply_r_formula
from tallymill.features.scaling import (
    PrincipalComponents,
    RangeScaling,
    StandardScaling,
)
from tallymill.ingest.inputs import read_complete_points
from tallymill.ingest.points import parse_sparse_points
from tallymill.plans.bounded import create_local_dataframe
from tests.support import collect_column_arrays, collect_sorted_rows

VECTORS = [[1.5, -2.0, 0.25], [0.0, 0.0, 0.0], [-3.0, 4.0, 7.0]]


@pytest.fixture
def vectors(spark):
    return create_local_dataframe(spark, zip(VECTORS), "features array<double>")


def assert_agrees_with_mllib(df, transformer) -> None:
    transformer.setInputCol("vector").setOutputCol("theirs")
    transformed_df = transformer.transform(
        df.withColumn("vector", array_to_vector("features"))
    )
    result = collect_column_arrays(
        transformed_df.select("ours", vector_to_array("theirs").alias("theirs"))
    )
    assert result["ours"] == pytest.approx(result["theirs"])


def test_bucketize_deduplicates_boundaries(spark):
    assert collect_sorted_rows(
        spark.range(3).select(buckets.bucketize(col("id"), [1.0, 1.0]))
    ) == [(0,), (1,), (1,)]


def test_sparse_point_dimension_is_configurable(spark):
    lines = create_local_dataframe(spark, [("1 3:2",), ("1 4:2",)], "line string")
    assert collect_sorted_rows(parse_sparse_points(lines, width=3)) == [
        (1.0, [0, 0, 2], 1)
    ]


def test_r_formula_supports_interactions(spark):
    df = create_local_dataframe(
        spark, [(1.0, 2.0, 3.0)], "y double, a double, b double"
    )
    assert collect_sorted_rows(
        apply_r_formula(df, "y ~ a + a:b").select("label", "features")
    ) == [(1.0, [2.0, 6.0])]


def test_r_formula_preserves_string_columns(spark):
    df = create_local_dataframe(
        spark,
        [(0, "é", "x"), (1, "", "x"), (2, "é", "x")],
        "y int, kind string, same string",
    )
    assert collect_sorted_rows(apply_r_formula(df, "y ~ kind + same")) == [
        (0, "é", "x", [1.0], 0.0),
        (1, "", "x", [0.0], 1.0),
        (2, "é", "x", [1.0], 2.0),
    ]


@pytest.mark.parametrize(
    ("job", "kind"),
    [(jobs.standard_scale, StandardScaling), (jobs.min_max_scale, RangeScaling)],
)
def test_reloaded_scaler_produces_same_values(spark, awkward_dir, tmp_path, job, kind):
    scaled_df = job(spark, awkward_dir, str(tmp_path))
    rescaled_col = posexplode(kind.load(str(tmp_path / "model")).apply(col("features")))
    assert collect_sorted_rows(
        read_complete_points(spark, awkward_dir).select("point_id", rescaled_col)
    ) == collect_sorted_rows(scaled_df)


def test_reloaded_category_index_decodes_indices(spark, awkward_dir, tmp_path):
    jobs.category_index(spark, awkward_dir, str(tmp_path))
    index = CategoryIndex.load(spark, str(tmp_path / "countries"))
    encoded_df = create_local_dataframe(spark, [(0,), (1,), (99,)], "number int")
    assert collect_sorted_rows(index.decode(encoded_df, "number", "country")) == [
        (0, "XA"),
        (1, "xa"),
        (99, None),
    ]


def test_chi_square_selection_writes_only_selected_feature(
    spark, awkward_dir, tmp_path
):
    selected_index = (
        jobs.chi_square_selection(spark, awkward_dir, str(tmp_path))
        .filter("selected")
        .first()
        .feature_no
    )
    expected_df = read_complete_points(spark, awkward_dir).filter("clicked IN (0, 1)")
    written_df = spark.read.parquet(str(tmp_path / "selected"))
    assert collect_sorted_rows(written_df) == collect_sorted_rows(
        expected_df.select(
            "point_id", "clicked", F.slice("features", selected_index + 1, 1)
        )
    )


def test_quantile_buckets_are_approximately_balanced(spark, data_dir):
    result = collect_column_arrays(jobs.quantile_buckets(spark, data_dir))
    hours = result["hour_of_day"]
    boundaries = (result["low_cut"][0], result["high_cut"][0])
    for i, boundary in enumerate(boundaries, 1):
        assert boundary in hours
        assert (hours < boundary).mean() <= i / 3 + 0.01
        assert (hours <= boundary).mean() >= i / 3 - 0.01
    assert (result["bucket_no"] == np.searchsorted(boundaries, hours, "right")).all()


def test_principal_components_match_top_singular_vectors(spark, data_dir, tmp_path):
    result = collect_column_arrays(
        jobs.principal_components(spark, data_dir, str(tmp_path)), "point_id"
    )
    features = collect_column_arrays(read_complete_points(spark, data_dir), "point_id")[
        "features"
    ]
    singular_vectors = np.linalg.svd(
        features - features.mean(axis=0), full_matrices=False
    )[2][:3]
    model = PrincipalComponents.load(str(tmp_path / "model"))
    projected = np.array([result["pc1"], result["pc2"], result["pc3"]])
    assert np.abs(singular_vectors @ np.transpose(model.components)) == pytest.approx(
        np.eye(3), abs=1e-6
    )
    assert projected == pytest.approx(model.components @ features.T)
    assert np.cov(projected) == pytest.approx(np.diag(model.variances), abs=1e-6)


def test_sample_matches_fraction_and_subtract_excludes_sampled_values(
    spark, data_dir, tmp_path
):
    points = spark.read.parquet(f"{data_dir}/labeled_points.parquet")
    relabelled_df = points.withColumns(
        {"point_id": -2 * col("point_id") - 1, "clicked": lit(7)}
    )
    other_country_df = points.withColumns(
        {"point_id": -2 * col("point_id") - 2, "country": lit("elsewhere")}
    )
    points = points.union(relabelled_df).union(other_country_df)
    points.write.parquet(str(tmp_path / "labeled_points.parquet"))
    rows = (
        jobs.sample_and_subtract(spark, str(tmp_path))
        .join(points, "point_id")
        .collect()
    )
    sampled_keys = [repr((row.clicked, row.features)) for row in rows if row.in_sample]
    distinct_sampled_keys = set(sampled_keys)
    assert len(rows) == points.count()
    assert len(sampled_keys) / len(rows) == pytest.approx(0.6, abs=3 / len(rows) ** 0.5)
    assert all(
        row.in_rest == (repr((row.clicked, row.features)) not in distinct_sampled_keys)
        for row in rows
    )


def test_r_formula_supports_string_label_and_dot_operator(spark):
    rows = [("no", "p", 2.0), ("yes", "q", 3.0), ("yes", "q", 4.0)]
    df = create_local_dataframe(spark, rows, "y string, kind string, a double")
    assert collect_sorted_rows(
        apply_r_formula(df, "y ~ .").select("y", "features", "label")
    ) == [
        ("no", [0.0, 2.0], 1.0),
        ("yes", [1.0, 3.0], 0.0),
        ("yes", [1.0, 4.0], 0.0),
    ]
