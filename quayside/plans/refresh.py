"""Refresh the lake end to end in a single Spark application."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.lake import Lake
from quayside.operators.cleaning import MONEY_RULES, CleaningRules
from quayside.plans import exports, layers, warehouse
from quayside.runtime.filesystem import qualify_path, read_json_metadata, write_record
from quayside.runtime.session import create_local_df
from quayside.sources.parquet import count_parquet_rows

log = logging.getLogger(__name__)

# Maps each stage name to a callable that runs the stage and returns the number of rows written.
Stages = Mapping[str, Callable[[], int]]

_SUMMARY_SCHEMA = "stage_no int, stage_name string, row_count bigint, stage_seconds double, total_minutes double"


@dataclass(frozen=True)
class StageReport:
    """A stage's outcome (`finished` or `failed`), attempt number, duration and row count."""

    stage_no: int
    stage: str
    outcome: str
    attempt_no: int
    seconds: float
    rows: int | None = None


@dataclass(frozen=True)
class RefreshSummary:
    """Stage reports and total duration of a run, including stages completed in previous attempts."""

    stages: list[StageReport]
    seconds: float

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per stage, each including the total run duration in minutes."""
        minutes = round(self.seconds / 60, 2)
        rows = [
            (report.stage_no, report.stage, report.rows, report.seconds, minutes)
            for report in self.stages
        ]
        return create_local_df(spark, rows, _SUMMARY_SCHEMA)

    def __str__(self) -> str:
        lines = (
            f"{report.stage}: {report.rows} rows in {report.seconds:.2f} s"
            for report in self.stages
        )
        return "\n".join([*lines, f"Refreshed in {self.seconds / 60:.2f} minutes"])


class RefreshFailed(RuntimeError):
    """Raised when a stage failure aborts the run. `reports` covers all stages up to and including the failed one."""

    def __init__(self, reports: list[StageReport]):
        super().__init__(f"Stage {reports[-1].stage_no} ({reports[-1].stage}) failed")
        self.reports = reports


@dataclass(frozen=True)
class RefreshPlan:
    """Named `stages` that populate a `lake`, plus the additional `settings` that affect their results."""

    spark: SparkSession
    lake: Lake
    stages: Stages
    settings: tuple

    def run(self, run_id: str | None = None) -> RefreshSummary:
        """Run the stages in order and stop at the first failure.

        With a `run_id`, completed stages are checkpointed in a journal and skipped on retry. The journal
        is the only source of truth: files left by a failed stage do not mark it complete. An incomplete
        run can resume only with its original settings. Reusing a completed run's ID starts a new run.
        """
        journal_path = f"{self.lake.journal}/{run_id}.json"
        plan_signature = repr((list(self.stages), self.lake, self.settings))
        checkpoint = read_json_metadata(self.spark, journal_path) if run_id else None
        if not checkpoint or not checkpoint.get("open"):
            checkpoint = {"plan": plan_signature, "attempts": 0, "finished": []}
        if checkpoint["plan"] != plan_signature:
            raise ValueError(
                f"The stopped run {run_id} had other stages or settings: {checkpoint['plan']}"
            )
        attempt_no = checkpoint["attempts"] + 1
        reports = [StageReport(**entry) for entry in checkpoint["finished"]]
        run_start = time.monotonic() - sum(report.seconds for report in reports)

        def save_checkpoint() -> None:
            if run_id:
                progress = {
                    "finished": list(map(asdict, reports)),
                    "open": len(reports) < len(self.stages),
                }
                write_record(
                    self.spark,
                    journal_path,
                    {"plan": plan_signature, "attempts": attempt_no, **progress},
                )

        def record_outcome(
            name: str, outcome: str, stage_start: float, row_count: int | None = None
        ) -> None:
            seconds = round(time.monotonic() - stage_start, 2)
            reports.append(
                StageReport(
                    len(reports) + 1, name, outcome, attempt_no, seconds, row_count
                )
            )
            log.info(
                "Stage %d (%s) %s after %.2f s", len(reports), name, outcome, seconds
            )

        save_checkpoint()
        for name, stage in list(self.stages.items())[len(reports) :]:
            stage_start = time.monotonic()
            try:
                row_count = stage()
            except Exception as error:
                record_outcome(name, "failed", stage_start)
                raise RefreshFailed(reports) from error
            record_outcome(name, "finished", stage_start, row_count)
            save_checkpoint()
        return RefreshSummary(reports, time.monotonic() - run_start)


def _build_downstream_stages(
    spark: SparkSession, lake: Lake, rules: CleaningRules, schema: StructType | None
) -> Stages:
    def build_kpi_marts() -> int:
        layers.build_kpi_marts(spark, lake)
        return count_parquet_rows(spark, lake.country_mart, lake.category_mart)

    def publish_catalog() -> int:
        warehouse.publish_catalog(spark, lake)
        return spark.table(warehouse.country_table_name(lake.database)).count()

    return {
        "build_silver": lambda: layers.build_silver(spark, lake, rules, schema).rows,
        "build_kpi_marts": build_kpi_marts,
        "build_average_mart": lambda: layers.build_average_mart(spark, lake).count(),
        "export_country_csv": lambda: exports.export_country_csv(spark, lake).rows,
        "export_trend_csv": lambda: exports.export_trend_csv(spark, lake).rows,
        "publish_documents": lambda: exports.publish_documents(spark, lake).rows,
        "publish_catalog": publish_catalog,
    }


def plan_from_bronze(
    spark: SparkSession,
    lake: Lake,
    rules: CleaningRules = MONEY_RULES,
    schema: StructType | None = None,
) -> RefreshPlan:
    """Return a plan that rebuilds the main marts and their exports from bronze."""
    stages = _build_downstream_stages(spark, lake, rules, schema)
    main_stages = {
        name: stage
        for name, stage in stages.items()
        if name not in ("build_average_mart", "publish_catalog")
    }
    return RefreshPlan(spark, lake, main_stages, (rules, schema))


def refresh_from_bronze(
    spark: SparkSession,
    lake: Lake,
    rules: CleaningRules = MONEY_RULES,
    schema: StructType | None = None,
    run_id: str | None = None,
) -> RefreshSummary:
    """Rebuild silver, the main marts, both CSV exports and the documents from the existing bronze layer.

    After a failure, retrying with the same `run_id` resumes after the last completed stage.
    """
    return plan_from_bronze(spark, lake, rules, schema).run(run_id)


def refresh_lake(
    spark: SparkSession,
    source: str,
    lake: Lake,
    rules: CleaningRules = MONEY_RULES,
    schema: StructType | None = None,
    encoding: str = "utf-8",
    run_id: str | None = None,
    compression: str = layers.BRONZE_COMPRESSION,
) -> RefreshSummary:
    """Run a full refresh, from the raw CSV to the marts, exports, documents and catalog table.

    After a failure, retrying with the same `run_id` resumes after the last completed stage.
    `compression` applies only to bronze; exports are always plain text.
    """
    stages = {
        "ingest_bronze": lambda: layers.ingest_bronze(
            spark, source, lake, schema, encoding, compression
        ).rows,
        **_build_downstream_stages(spark, lake, rules, schema),
    }
    return RefreshPlan(
        spark, lake, stages, (qualify_path(spark, source), rules, schema, encoding)
    ).run(run_id)
