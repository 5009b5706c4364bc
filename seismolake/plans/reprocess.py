"""A staged, resumable version of the curated job for typed bronze records."""

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from seismolake import storage
from seismolake.layout import CuratedLake, Layer, validate_run_dates
from seismolake.operators.place_index import PlaceIndex
from seismolake.plans.curated import GoldRuns, build_gold, build_silver
from seismolake.sinks.runs import WrittenRuns, run_summary, write_runs


def land_records(
    records: DataFrame, lake: CuratedLake, run_dates: Iterable[date]
) -> WrittenRuns:
    """Overwrite the bronze records for the given run dates."""
    return write_runs(records, lake.records, run_dates)


class ResumableJob:
    """A bronze, silver and gold pipeline that skips completed stages on restart.

    A stage is complete once a marker with its output paths and row counts is stored under the
    job's ``name``. An incomplete stage is rerun and overwrites any partial output.
    """

    def __init__(
        self,
        records: DataFrame,
        countries: PlaceIndex,
        root: str,
        run_dates: Iterable[date],
        name: str,
    ):
        self._spark = records.sparkSession
        self._records = records
        self._countries = countries
        self._lake = CuratedLake(root)
        self._runs = validate_run_dates(run_dates)
        self._progress = f"{root}/_stages/{name}"

    def bronze(self) -> WrittenRuns:
        """Run the bronze stage unless it is already complete."""

        def run_stage() -> Sequence[WrittenRuns]:
            return [land_records(self._records, self._lake, self._runs)]

        return self._once("bronze", [self._lake.records], run_stage)[0]

    def silver(self) -> WrittenRuns:
        """Run any incomplete stages through silver."""

        def run_stage() -> Sequence[WrittenRuns]:
            return [
                build_silver(self.bronze().read(self._spark), self._lake, self._runs)
            ]

        return self._once("silver", [self._lake.silver], run_stage)[0]

    def gold(self) -> GoldRuns:
        """Run any incomplete stages through gold."""

        def run_stage() -> Sequence[WrittenRuns]:
            gold = build_gold(self._spark, self.silver(), self._countries, self._lake)
            return [gold.events, gold.kpis]

        return GoldRuns(
            *self._once("gold", [self._lake.gold, self._lake.kpis], run_stage)
        )

    def run(self) -> DataFrame:
        """Start or resume the job, and return each run's row count per layer."""
        gold = self.gold()
        return run_summary(
            self._spark,
            bronze_count=self.bronze(),
            silver_count=self.silver(),
            gold_event_count=gold.events,
            kpi_row_count=gold.kpis,
        )

    def _once(
        self,
        stage: str,
        layers: Sequence[Layer],
        run_stage: Callable[[], Sequence[WrittenRuns]],
    ) -> Sequence[WrittenRuns]:
        marker_path = f"{self._progress}/{stage}.json"
        marker_json = storage.read_marker(self._spark, marker_path)
        if marker_json is None:
            marker_json = json.dumps(
                [written.report() for written in run_stage()], indent=1
            )
            storage.write_marker(self._spark, marker_path, marker_json)
        outputs = list(map(WrittenRuns.from_report, layers, json.loads(marker_json)))
        if outputs[0].run_dates != self._runs:
            raise ValueError(
                f"{marker_path} belongs to other runs; give this job another name"
            )
        return outputs
