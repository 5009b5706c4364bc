"""One-day-ahead forecasts of each country's event count."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    concat,
    lit,
    log1p,
    sequence,
    zeroifnull,
)

from seismolake.functions.times import event_date
from seismolake.models.linear import LinearModel, with_prediction
from seismolake.operators.filters import DateWindow
from seismolake.storage import materialize

# Window lengths for the features: rolling means of the log counts before the forecast day.
_MEMORY_DAYS = (1, 3, 7, 28)


def forecast_daily_counts(enriched_events: DataFrame, window: DateWindow) -> DataFrame:
    """Forecast daily event counts in a window for the countries that had events before it.

    A single autoregressive model of log counts, pooled across countries, is fitted on all days
    before the window. Days with no events worldwide are treated as missing data rather than zero
    counts, so an outlier date adds one day instead of centuries of zeros. Each forecast uses the
    actual counts up to the previous day.
    """
    dated = enriched_events.withColumn("day", event_date(col("time_ms")))
    counts = materialize(dated.groupBy("country_code", "day").count())
    is_training = col("day") < window.start
    forecast_days = sequence(lit(window.start), lit(window.end - timedelta(days=1)))
    # The size of this single row is bounded by the number of calendar days and countries.
    dimensions = counts.filter(is_training).agg(
        collect_set("country_code").alias("countries"),
        concat(collect_set("day"), forecast_days).alias("days"),
    )

    by_day = Window.partitionBy("country_code").orderBy("day")
    features = {
        f"level_{n}d": avg("label").over(by_day.rowsBetween(-n, -1))
        for n in _MEMORY_DAYS
    }
    series = (
        dimensions.selectExpr("countries", "explode(days) AS day")
        .selectExpr("explode(countries) AS country_code", "day")
        .join(counts, ["country_code", "day"], "left")
        .withColumn("actual_count", zeroifnull("count"))
        .withColumn("label", log1p("actual_count"))
        .withColumns(features)
    )
    model = LinearModel("gaussian", list(features), ridge=0.01).fit(
        series.filter(is_training)
    )
    return with_prediction(model, series.filter(~is_training)).selectExpr(
        "country_code",
        "day AS forecast_date",
        "actual_count",
        "greatest(expm1(prediction), 0) AS predicted_count",
    )
