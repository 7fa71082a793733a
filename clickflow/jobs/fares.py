"""Taxi fare prediction, from file ingestion to scoring."""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.draws import DEFAULT_SEED
from clickflow.jobs.load import load_taxi_files
from clickflow.models.encoding import FEATURES_COL, assemble_features
from clickflow.models.training import choose_partition_count
from clickflow.sources.frames import create_small_dataframe
from clickflow.workspace import materialize

COORDINATES = ("pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat")
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
KM_PER_DEGREE = 111.2

FARES_SCHEMA = (
    "trip_key string, fare double, predicted_fare double, n_train bigint, rmse double"
)


def parse_trips(trips_df: DataFrame) -> DataFrame:
    """Parse raw trips into ``trip_key``, ``fare``, a ``located`` flag and a ``features`` vector.

    Only plain decimal strings are parsed as numbers. ``located`` is true when all four coordinates
    are numeric and nonzero. Missing features are imputed with -1, a sentinel that a tree can
    separate from real values.
    """
    numeric_columns = {
        name: _parse_decimal(name) for name in (*COORDINATES, "passenger_count")
    }
    typed_df = trips_df.withColumns(
        numeric_columns | {"time": F.col("pickup_time").try_cast("timestamp_ntz")}
    )
    from_lon, from_lat, to_lon, to_lat = (
        _clip(F.col(name), 180) for name in COORDINATES
    )
    east_km = (
        (to_lon - from_lon) * F.cos(F.radians(from_lat + to_lat) / 2) * KM_PER_DEGREE
    )
    north_km = (to_lat - from_lat) * KM_PER_DEGREE
    feature_exprs = {
        "straight_km": F.hypot(east_km, north_km),
        "street_km": F.abs(east_km) + F.abs(north_km),
        "lon": from_lon,
        "lat": from_lat,
        "hour": F.hour("time"),
        "weekday": F.weekday("time"),
        "passengers": _clip(F.col("passenger_count"), 100),
    }
    has_coordinates = F.forall(
        F.array(*COORDINATES), lambda value: value != 0
    ).eqNullSafe(True)
    features_df = typed_df.select(
        "trip_key",
        _parse_decimal("fare_amount").alias("fare"),
        has_coordinates.alias("located"),
        *[
            F.coalesce(value, F.lit(-1)).alias(name)
            for name, value in feature_exprs.items()
        ],
    )
    return assemble_features(features_df, list(feature_exprs), []).drop(*feature_exprs)


def predict_fares(spark: SparkSession, input_dir: str, database: str) -> DataFrame:
    """Load the taxi files, train a random forest regressor and predict test trip fares.

    Training and ``rmse`` use only trips with valid coordinates and a positive fare, from the train
    and test splits respectively. ``n_train`` is the training row count. Each test trip is returned
    with its ``fare`` and a ``predicted_fare``, which is null if its coordinates are invalid.
    The result is empty if there are no valid training trips. Existing tables are reused.
    """
    tables = load_taxi_files(spark, input_dir, database, resume=True)
    is_valid = F.col("located") & (F.col("fare") > 0)
    train_df = parse_trips(tables["train"]).filter(is_valid)
    n_train = train_df.count()
    if not n_train:
        return create_small_dataframe(spark, [], FARES_SCHEMA)

    n_partitions = choose_partition_count(
        n_train, spark.sparkContext.defaultParallelism
    )
    model = RandomForestRegressor(
        labelCol="fare",
        maxDepth=7,
        maxBins=128,
        minInstancesPerNode=3,
        featureSubsetStrategy="all",
        seed=DEFAULT_SEED,
    ).fit(materialize(train_df.select("fare", FEATURES_COL).repartition(n_partitions)))

    predicted_fare = F.when(F.col("located"), F.col("prediction")).alias(
        "predicted_fare"
    )
    scored_df = model.transform(parse_trips(tables["test"]))
    fares_df = materialize(scored_df.select("trip_key", "fare", predicted_fare))
    error = F.when(F.col("fare") > 0, F.col("predicted_fare") - F.col("fare"))
    rmse = fares_df.agg(F.sqrt(F.avg(error * error))).first()[0]
    summary_columns = {
        "n_train": F.lit(n_train).cast("bigint"),
        "rmse": F.lit(rmse).cast("double"),
    }
    return fares_df.withColumns(summary_columns)


def _parse_decimal(name: str) -> Column:
    return F.when(F.col(name).rlike(DECIMAL_PATTERN), F.col(name).try_cast("double"))


def _clip(value: Column, limit: int) -> Column:
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
