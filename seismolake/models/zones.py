"""Source zones: compact regions that are learnt from the epicentres by k-means on the sphere."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from seismolake.functions.geo import vector_to_lat_lon, epicentre_columns, unit_vector
from seismolake.layout import Layer
from seismolake.sinks.files import export_report
from seismolake.storage import materialize

_CENTRES_SCHEMA = "zone_id int, centre_lat double, centre_lon double"

# The seeding samples partitions, so their number must not depend on the cluster.
_FIT_PARTITIONS = 8


def fit_zones(events: DataFrame, path: str, zones: int = 32, seed: int = 0) -> Layer:
    """Learn the centres of the zones and save them.

    The fit sees one weighted point per half-degree cell, so its passes cost the same for any
    number of events, and its input does not depend on their order.
    """
    cells = events.groupBy(
        expr("rint(2 * latitude) / 2 AS latitude"),
        expr("rint(2 * longitude) / 2 AS longitude"),
    ).count()
    points = materialize(
        cells.repartition(_FIT_PARTITIONS, "latitude", "longitude")
        .sortWithinPartitions("latitude", "longitude")
        .withColumn("at", unit_vector(*epicentre_columns()))
        .select(
            array_to_vector(expr("array(at.x, at.y, at.z)")).alias("features"), "count"
        )
    )
    k_means = KMeans(k=zones, seed=seed, weightCol="count", tol=1e-3)
    centres = [] if points.isEmpty() else k_means.fit(points).clusterCenters()
    vectors = events.sparkSession.createDataFrame(
        [(zone, *centre.round(9).tolist()) for zone, centre in enumerate(centres)],
        "zone_id int, x double, y double, z double",
    )
    lat, lon = vector_to_lat_lon(*map(col, "xyz"))
    layer = Layer(path, _CENTRES_SCHEMA)
    export_report(
        vectors.withColumns({"centre_lat": lat, "centre_lon": lon}), layer, ["zone_id"]
    )
    return layer


def assign_zones(events: DataFrame, centres: DataFrame) -> DataFrame:
    """Put each event in the zone whose saved centre is nearest on the sphere.

    The few centres become constants of one expression, so events are not shuffled.
    """
    vector = unit_vector(col("centre_lat"), col("centre_lon"))
    vectors = dict(centres.select("zone_id", vector).collect())
    cosines = ", ".join(
        f"{x}D * at.x + {y}D * at.y + {z}D * at.z" for x, y, z in vectors.values()
    )
    zones = ", ".join(map(str, vectors))
    nearest = (
        f"int(array({zones})[int(array_position(cosines, array_max(cosines))) - 1])"
    )
    return (
        events.withColumn("at", unit_vector(*epicentre_columns()))
        .withColumn("cosines", expr(f"CAST(array({cosines}) AS array<double>)"))
        .withColumn("zone_id", expr(nearest))
        .join(broadcast(centres), "zone_id", "left")  # one row per zone
        .select("event_id", "longitude", "latitude", *centres.columns)
    )
