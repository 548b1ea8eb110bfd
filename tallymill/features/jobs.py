"""Feature engineering jobs for the labelled points table. Jobs that use ``features`` skip incomplete vectors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, lit, posexplode_outer

from tallymill.features import buckets, categories, selection, transforms
from tallymill.features.estimates import estimate_circle_area
from tallymill.features.scaling import (
    PrincipalComponents,
    RangeScaling,
    StandardScaling,
)
from tallymill.functions.numbers import is_finite
from tallymill.ingest.inputs import FEATURE_COUNT, read_complete_points
from tallymill.operators.moments import compute_moments
from tallymill.operators.sets import mark_sample_and_rest
from tallymill.plans.bounded import create_local_dataframe
from tallymill.plans.workspace import output_folder
from tallymill.sources.tables import read_table

FEATURE_NAMES = [f"f{feature_no}" for feature_no in range(1, FEATURE_COUNT + 1)]


def binarize_and_bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binarize the first feature (above 0.5) and bucketize it with splits at -0.5, 0 and 0.5."""
    feature_value = col("features")[0] + 0.0
    return read_complete_points(spark, data_dir).select(
        "point_id",
        feature_value.alias("feature_value"),
        buckets.binarize(feature_value, 0.5).alias("flag"),
        buckets.bucketize(feature_value, [-0.5, 0.0, 0.5]).alias("bucket_no"),
    )


def quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize the hour of day into three quantile buckets of roughly equal size."""
    hour = col("hour_of_day")
    points_df = read_table(spark, data_dir, "labeled_points").filter(is_finite(hour))
    lower_split, upper_split = buckets.compute_quantile_boundaries(
        points_df, "hour_of_day", 3
    ) or (0.0, 0.0)
    return points_df.select(
        "point_id",
        hour,
        lit(lower_split).alias("low_cut"),
        lit(upper_split).alias("high_cut"),
        buckets.bucketize(hour, [lower_split, upper_split]).alias("bucket_no"),
    )


def category_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index countries by frequency and decode them back to strings. Save the fitted index as ``countries``."""
    points_df = read_table(spark, data_dir, "labeled_points").select(
        "point_id", "country"
    )
    index = categories.CategoryIndex.fit(points_df, "country")
    index.save(str(output_folder(spark, output_dir) / "countries"))
    encoded_df = index.encode(points_df, "country", "country_no").drop("country")
    return index.decode(encoded_df, "country_no", "restored").select(
        "point_id", "country_no", "restored"
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode countries, dropping the least frequent category."""
    points_df = (
        read_table(spark, data_dir, "labeled_points")
        .select("point_id", "country")
        .dropna()
    )
    index = categories.CategoryIndex.fit(points_df, "country")
    indicators = categories.encode_one_hot(col("country_no"), len(index)).alias(
        "indicators"
    )
    return index.encode(points_df, "country", "country_no").select(
        "point_id", "country_no", indicators
    )


def formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a label and a feature vector from the R formula 'clicked ~ country + hour_of_day'."""
    points_df = read_table(spark, data_dir, "labeled_points").select(
        "point_id", "clicked", "country", "hour_of_day"
    )
    valid_df = points_df.dropna().filter(is_finite(col("hour_of_day")))
    return categories.apply_r_formula(
        valid_df, "clicked ~ country + hour_of_day"
    ).select("point_id", "label", "features")


def sql_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sum and product of the first two features using a reusable SQL statement."""
    pairs_df = read_complete_points(spark, data_dir).selectExpr(
        "point_id", "features[0] AS v1", "features[1] AS v2"
    )
    return transforms.apply_statement(
        pairs_df, "SELECT *, v1 + v2 AS v3, v1 * v2 AS v4 FROM __THIS__"
    )


def chi_square_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return chi-square tests against ``clicked``. Write the rows with only the top feature to ``selected``."""
    points_df = read_complete_points(spark, data_dir).filter(col("clicked").isin(0, 1))
    test_results = selection.chi_square_tests(points_df, "clicked")
    top_features = selection.select_top_features(test_results, 1)
    selected_df = points_df.select(
        "point_id",
        "clicked",
        transforms.pick(col("features"), top_features).alias("features"),
    )
    selected_df.write.parquet(str(output_folder(spark, output_dir) / "selected"))
    rows = [(*result, result.feature_no in top_features) for result in test_results]
    return create_local_dataframe(
        spark,
        rows,
        "feature_no int, statistic double, freedom bigint, selected boolean",
    )


def vector_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode features with at most ten distinct values as category indices."""
    indexed_df = categories.index_vector_categories(
        read_complete_points(spark, data_dir), FEATURE_COUNT, 10
    )
    return indexed_df.select("point_id", "indexed", "categorical")


def vector_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the hour of day, the mobile flag and the features into one vector."""
    points_df = read_complete_points(spark, data_dir).filter(
        is_finite(col("hour_of_day")) & col("mobile").isNotNull()
    )
    assembled = transforms.assemble(points_df, ["hour_of_day", "mobile", "features"])
    return points_df.select("point_id", assembled.alias("assembled"))


def vector_slice_and_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one feature by index and one by name, and weight the first three by 0, 1 and 2."""
    features = col("features")
    return read_complete_points(spark, data_dir).select(
        "point_id",
        transforms.pick(
            features, positions=[1], names=["f3"], feature_names=FEATURE_NAMES
        ).alias("sliced"),
        transforms.weigh(features, [0, 1, 2]).alias("weighted"),
    )


def polynomial_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the first two features into polynomial terms up to degree three, one row per term."""
    terms = transforms.expand_polynomial(col("features"), width=2, degree=3)
    return _explode_vector(
        read_complete_points(spark, data_dir), terms, "term_no", "term_value"
    )


def cosine_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discrete cosine transform of each feature vector, one row per frequency."""
    points_df = transforms.with_cosine_transform(
        read_complete_points(spark, data_dir), "features", "spectrum"
    )
    coefficients_df = _explode_vector(
        points_df, col("spectrum"), "frequency_no", "coefficient"
    )
    return coefficients_df.withColumn(
        "coefficient", transforms.without_noise(col("coefficient"))
    )


def vector_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each feature vector by its L1 norm and by its L-infinity norm, one row per feature."""
    points_df = transforms.with_normalized(
        read_complete_points(spark, data_dir), FEATURE_COUNT, 1, "by_sum"
    )
    points_df = transforms.with_normalized(
        points_df, FEATURE_COUNT, float("inf"), "by_max"
    )
    exploded_df = _explode_vector(
        points_df, arrays_zip("by_sum", "by_max"), "feature_no", "values"
    )
    return exploded_df.select("point_id", "feature_no", "values.*")


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale each feature to unit standard deviation and save the fitted scaler as ``model``."""
    points_df = read_complete_points(spark, data_dir)
    scaler = StandardScaling.fit(points_df, FEATURE_COUNT)
    scaler.save(str(output_folder(spark, output_dir) / "model"))
    return _explode_vector(
        points_df, scaler.apply(col("features")), "feature_no", "scaled"
    )


def min_max_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescale each feature to [0, 1] and save the fitted scaler as ``model``."""
    points_df = read_complete_points(spark, data_dir)
    scaler = RangeScaling.fit(points_df, FEATURE_COUNT)
    scaler.save(str(output_folder(spark, output_dir) / "model"))
    return _explode_vector(
        points_df, scaler.apply(col("features")), "feature_no", "scaled"
    )


def principal_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project feature vectors onto the top three principal components and save the fitted PCA as ``model``."""
    points_df = read_complete_points(spark, data_dir)
    moments = compute_moments(points_df, col("features"), FEATURE_COUNT)
    pca = PrincipalComponents.fit(moments, 3)
    pca.save(str(output_folder(spark, output_dir) / "model"))
    projected = pca.apply(col("features"))
    has_variance = lit(moments.count >= 2)
    return points_df.filter(has_variance).select(
        "point_id", *[projected[i].alias(f"pc{i + 1}") for i in range(3)]
    )


def sample_and_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split points into a deterministic 60% sample and a remainder that excludes duplicates of sampled points."""
    points_df = read_table(spark, data_dir, "labeled_points")
    return mark_sample_and_rest(
        points_df, "point_id", ["clicked", "features"], share=0.6
    )


def hit_ratio_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unit circle's area from the fraction of points (feature indices 5 and 6) inside it."""
    features = col("features")
    return estimate_circle_area(
        read_complete_points(spark, data_dir), features[5], features[6]
    )


def _explode_vector(
    points_df: DataFrame, vector: Column, position: str, value: str
) -> DataFrame:
    # The vectors are never empty. Plain posexplode would evaluate each one again just to check for that.
    return points_df.select("point_id", posexplode_outer(vector).alias(position, value))
