"""Proximity analytics between events and towns, using great-circle distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regexp_extract, trim

from seismolake.functions.geo import epicentre_columns, great_circle_km
from seismolake.functions.significance import HIGH_SIG
from seismolake.operators.filters import min_magnitude
from seismolake.operators.nearest import nearest_places
from seismolake.operators.place_index import GREAT_CIRCLE, build_place_index
from seismolake.operators.radius import (
    aggregate_with_bounding_circle,
    with_patch,
    join_within_radius,
)
from seismolake.operators.ranking import first_per_group
from seismolake.operators.sizing import materialize_lookup, ensure_min_partitions
from seismolake.operators.spacetime import get_shard_rows
from seismolake.operators.tiles import Tiling
from seismolake.storage import materialize

# Matches "12 km NNE of Town, Region". The town group is greedy, so the split is at the last comma.
_PLACE_PATTERN = r"(?s)\A([0-9]+) ?km ([NESW]{1,3}) of (.*), (.*)\z"

_PATCH_TILING = Tiling(4)

# Places are deduplicated on their coordinates before joining to events, to avoid join fan-out.
_PATCH_KEYS = ["plat", "plon"]


def find_nearest_towns(
    events: DataFrame, gazetteer: DataFrame, k: int = 3
) -> DataFrame:
    """Rank each event's ``k`` nearest towns, with no distance limit."""
    towns = gazetteer.select("place_id", "plat", "plon", "place_name", "country_code")
    return nearest_places(
        events, build_place_index(towns, GREAT_CIRCLE, k), "event_id"
    ).selectExpr(
        "event_id",
        "rank",
        "place_id",
        "place_name",
        "country_code",
        "distance AS distance_km",
    )


def check_place_text(events: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Parse each event's place text and compute the actual distance to the named town."""
    place_text = trim("place")
    fields = ("stated_km", "direction", "town", "region")
    parsed = events.filter(place_text.rlike(_PLACE_PATTERN)).withColumns(
        {
            name: regexp_extract(place_text, _PLACE_PATTERN, i)
            for i, name in enumerate(fields, start=1)
        }
    )
    towns = (
        gazetteer.withColumnsRenamed({"place_name": "town", "admin1": "region"})
        .groupBy("town", "region", *_PATCH_KEYS)
        .agg(F.min("place_id").alias("place_id"))
    )
    candidates = parsed.join(
        materialize_lookup(towns), ["town", "region"], "left"
    ).select(
        "event_id",
        col("stated_km").cast("double"),
        *fields[1:],
        "place_id",
        great_circle_km(*epicentre_columns(), col("plat"), col("plon")).alias(
            "actual_km"
        ),
    )
    return first_per_group(candidates, ["event_id"], ["actual_km", "place_id"])


def exposure(
    events: DataFrame, gazetteer: DataFrame, min_mag: float = 4.5
) -> DataFrame:
    """Count the places, countries and population within 100 km of each event.

    Population is also reported within 30 km. Events below ``min_mag`` are excluded.
    """
    strong_events = min_magnitude(events, min_mag).select(
        "event_id", "mag", "latitude", "longitude"
    )
    towns = gazetteer.groupBy(*_PATCH_KEYS, "country_code").agg(
        count("*").alias("places"), F.sum("population").alias("population")
    )
    return (
        join_within_radius(strong_events, materialize(towns), 100, "left")
        .groupBy("event_id", "mag")
        .agg(
            expr("nvl(sum(places), 0) AS place_count"),
            expr("count(DISTINCT country_code) AS country_count"),
            expr(
                "nvl(sum(if(distance_km <= 30, population, 0)), 0) AS population_30km"
            ),
            expr("nvl(sum(population), 0) AS population_100km"),
        )
    )


def town_histories(
    events: DataFrame, gazetteer: DataFrame, radius_km: float = 100
) -> DataFrame:
    """Aggregate the events within ``radius_km`` of each town.

    Events are pre-aggregated into patches a few kilometres wide. A patch fully inside the radius
    contributes one row, regardless of its event count. Only patches that cross the boundary are
    joined back to individual events.
    """
    # Initialize one partial aggregate per event. ``strongest`` negates the magnitude, so its
    # minimum is the strongest event.
    event_partials = materialize(
        with_patch(events, _PATCH_TILING).selectExpr(
            "patch",
            "latitude",
            "longitude",
            "1L AS event_count",
            f"if(sig >= {HIGH_SIG}, 1L, 0L) AS high_count",
            "nvl2(mag, struct(-mag AS weakness, time_ms, event_id), NULL) AS strongest",
            "time_ms AS last_ms",
        )
    )
    agg_funcs = {
        "event_count": F.sum,
        "high_count": F.sum,
        "strongest": F.min,
        "last_ms": F.max,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    patches = ensure_min_partitions(
        materialize(
            aggregate_with_bounding_circle(event_partials.groupBy("patch"), *agg_exprs)
        )
    )

    locations = materialize(gazetteer.select(*_PATCH_KEYS).distinct())
    candidates = join_within_radius(
        patches, locations, radius_km + _PATCH_TILING.side_km
    )
    min_dist = expr("distance_km - radius_km")
    max_dist = expr("distance_km + radius_km")
    interior_patches = candidates.filter(max_dist <= radius_km).select(
        *_PATCH_KEYS, *agg_funcs
    )
    boundary_patches = candidates.filter(
        (min_dist <= radius_km) & (max_dist > radius_km)
    )
    # A dense patch can join to many towns, so salt its events to reduce skew and replicate the
    # town rows across all salt values.
    num_salts = f"ceil(event_count / {get_shard_rows(events)})"
    dense_patches = patches.selectExpr("patch", f"{num_salts} AS pieces").filter(
        "pieces > 1"
    )
    salt = expr(
        "pmod(xxhash64(latitude, longitude, last_ms, strongest), nvl(pieces, 1))"
    )
    salted_events = event_partials.join(
        materialize_lookup(dense_patches), "patch", "left"
    ).withColumn("piece", salt)
    replicated_towns = boundary_patches.selectExpr(
        "patch", f"explode(sequence(0, {num_salts} - 1)) AS piece", *_PATCH_KEYS
    )
    boundary_events = (
        salted_events.join(replicated_towns.hint("merge"), ["patch", "piece"])
        .filter(
            great_circle_km(*epicentre_columns(), col("plat"), col("plon")) <= radius_km
        )
        .select(*_PATCH_KEYS, *agg_funcs)
    )
    summaries = (
        interior_patches.union(boundary_events).groupBy(*_PATCH_KEYS).agg(*agg_exprs)
    )
    return gazetteer.join(summaries, _PATCH_KEYS, "left").selectExpr(
        "place_id",
        "nvl(event_count, 0) AS event_count",
        "nvl(high_count, 0) AS high_count",
        "-strongest.weakness AS max_mag",
        "strongest.event_id AS strongest_event_id",
        "timestamp_millis(last_ms) AS last_event_ts",
    )
