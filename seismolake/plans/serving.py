"""SQL tables and views that expose the curated gold layer."""

from pyspark.sql import DataFrame, SparkSession

from seismolake.layout import CuratedLake
from seismolake.sources.external import refresh_partitions, register_layer

_RECONCILIATION_VIEW_SQL = """
CREATE OR REPLACE TEMPORARY VIEW {view} AS
SELECT run_date, country_code,
       sum(event_rows) AS event_rows, sum(kpi_events) AS kpi_events, max(max_mag) AS max_mag
FROM (
    SELECT run_date, country_code, 1 AS event_rows, 0 AS kpi_events, NULL AS max_mag FROM {events}
    UNION ALL
    SELECT run_date, country_code, 0, event_count, max_mag FROM {kpis}
)
GROUP BY run_date, country_code
"""


class GoldTables:
    """External tables for gold events and KPIs, plus a view that reconciles their counts."""

    def __init__(self, spark: SparkSession, prefix: str = "gold"):
        self.spark = spark
        self.events = f"{prefix}_events"
        self.kpis = f"{prefix}_kpis"
        self.view = f"{prefix}_agreement"

    def register(self, lake: CuratedLake) -> None:
        """Register the lake's gold layers as external tables and create the reconciliation view."""
        register_layer(self.spark, self.events, lake.gold)
        register_layer(self.spark, self.kpis, lake.kpis)
        self.spark.sql(
            _RECONCILIATION_VIEW_SQL.format(
                view=self.view, events=self.events, kpis=self.kpis
            )
        )

    def refresh(self) -> None:
        """Refresh partition metadata so that newly written runs can be queried."""
        refresh_partitions(self.spark, self.events)
        refresh_partitions(self.spark, self.kpis)

    def disagreements(self) -> DataFrame:
        """Return the runs and countries whose KPI event count differs from the event row count."""
        return self.spark.table(self.view).filter("event_rows != kpi_events")
