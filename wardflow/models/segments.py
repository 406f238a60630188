"""Patient segmentation using k-means on age, number of stays and length of stay."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    floor,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from wardflow.functions.measures import plausible_age, stay_hours
from wardflow.plans.events import stays_with_duration
from wardflow.scratch import checkpointed

# K-means runs on a weighted grid with this many cells per standard deviation. The grid's size
# hardly grows with the number of patients, so the iterations stay cheap.
GRID_STEPS = 8


def segment_patients(
    events: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign every patient with a known age to the nearest of ``num_segments`` centroids."""
    patients_df = checkpointed(
        stays_with_duration(events, "age")
        .groupBy("patient_id")
        .agg(
            avg(plausible_age()).alias("mean_age"),
            count("*").alias("stay_count"),
            avg(stay_hours()).alias("mean_hours"),
        )
        .filter(F.col("mean_age").isNotNull())
    )
    raw_features = [F.col("mean_age"), log("stay_count"), log1p("mean_hours")]
    stats = patients_df.agg(
        *[struct(avg(col), stddev_pop(col)) for col in raw_features]
    ).first()
    # Skip constant features: rounding error can give them a tiny, nonzero standard deviation.
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(raw_features, stats)
        if stddev and stddev > 1e-9
    ]
    if not scaled_features:
        return patients_df.withColumn("segment", lit(0))

    cell = array(*[floor(col * GRID_STEPS) for col in scaled_features])
    centroid = array_to_vector(array(*map(avg, scaled_features)))
    grid_df = checkpointed(
        patients_df.groupBy(cell.alias("cell"))
        .agg(centroid.alias("features"), count("*").alias("weight"))
        .orderBy("cell")
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="weight",
        predictionCol="segment",
        maxIter=100,
        tol=0.01,
    )
    features_df = patients_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    return kmeans.fit(grid_df).transform(features_df).drop("features")
