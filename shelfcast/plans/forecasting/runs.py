"""End-to-end pipelines from raw deliveries to a forecast report. All can be restarted after an interruption."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import OptionError, StorageError
from shelfcast.models.boosting import BoostingParams
from shelfcast.models.tuning import Grid
from shelfcast.operators.features import build_features
from shelfcast.operators.revisions import weeks_as_history
from shelfcast.operators.splits import split_by_time
from shelfcast.plans.forecasting.reports import publish_report
from shelfcast.plans.ingest.feeds import master_build
from shelfcast.plans.ingest.workbooks import master_build_from_workbooks
from shelfcast.plans.inputs import (
    get_feed_paths,
    read_calendar,
    read_master,
    read_model,
    get_registry_paths,
)
from shelfcast.plans.master.store import MasterStore
from shelfcast.plans.master.upkeep import master_upsert
from shelfcast.plans.training.fitting import train_and_evaluate
from shelfcast.schemas import FEED_WORKBOOKS, HORIZON, PROMO_CALENDAR
from shelfcast.sources.storage import new_scratch_dir
from shelfcast.sources.tables import fingerprint_files, resolve_table_path, write_table
from shelfcast.sources.versioned import CommitLog

logger = logging.getLogger(__name__)

# Pipeline stages in execution order, mapped to the main table each writes in the directory named after it.
STAGE_TABLES = {"clean": "master", "train": "candidates", "forecast": "report_rows"}

DEFAULT_PARAMS_GRID = Grid.only(BoostingParams())


@dataclass(frozen=True)
class StagedPipeline:
    """A resumable clean, train and forecast pipeline whose stages share data only through persisted outputs.

    A stage is marked complete in its commit log after its last write. It is invalidated when its inputs,
    its settings or an upstream stage change.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    grid: Grid
    horizon: int
    build_master: Callable[[str], DataFrame]
    delivery_paths: Sequence[str]

    def run(self, target_stage: str | None = None) -> DataFrame:
        """Run all incomplete or stale stages, or only `target_stage`, and return the last stage's main table."""
        if target_stage not in (None, *STAGE_TABLES):
            raise OptionError(f"the stage must be one of {', '.join(STAGE_TABLES)}")
        calendar_fingerprint = fingerprint_files(
            self.spark, resolve_table_path(self.spark, self.data_dir, PROMO_CALENDAR)
        )
        stages = {
            "clean": (
                self.build_master,
                fingerprint_files(self.spark, *self.delivery_paths),
            ),
            "train": (self._train, f"{calendar_fingerprint} {self.grid.candidates()}"),
            "forecast": (self._forecast, f"horizon {self.horizon}"),
        }
        upstream_version = 0
        for name, (run_stage, input_fingerprint) in stages.items():
            commit_log = CommitLog(self.spark, f"{self.output_dir}/_progress/{name}")
            latest_commit = commit_log.latest()
            cache_key = [input_fingerprint, upstream_version]
            if name == target_stage or latest_commit.get("finished_on") != cache_key:
                if target_stage not in (None, name):
                    raise StorageError(
                        f"stage {target_stage} needs stage {name}, which is unfinished or out of date"
                    )
                logger.info("running stage %s", name)
                start_commit = commit_log.commit(latest_commit, finished_on=None)
                run_stage(f"{self.output_dir}/{name}")
                latest_commit = commit_log.commit(start_commit, finished_on=cache_key)
            if name == target_stage:
                break
            upstream_version = latest_commit["version"]
        return self._output_of(target_stage or "forecast")

    def _output_of(self, stage: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{self.output_dir}/{stage}/{STAGE_TABLES[stage]}"
        )

    def _history(self) -> tuple[DataFrame, DataFrame]:
        return read_master(self.spark, f"{self.output_dir}/clean"), read_calendar(
            self.spark, self.data_dir
        )

    def _train(self, stage_dir: str) -> None:
        train_and_evaluate(
            split_by_time(build_features(*self._history())), self.grid, stage_dir
        )

    def _forecast(self, stage_dir: str) -> None:
        model = read_model(self.spark, f"{self.output_dir}/train")
        report = publish_report(
            *self._history(), model, f"{stage_dir}/report", self.horizon
        )
        write_table(report, f"{stage_dir}/{STAGE_TABLES['forecast']}")


def feeds_to_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    grid: Grid = DEFAULT_PARAMS_GRID,
    horizon: int = HORIZON,
) -> DataFrame:
    """Clean the raw feeds, train a model on the result and publish its forecast report.

    The "clean", "train" and "forecast" stages each write a directory under `output_dir`. A rerun resumes
    from the first incomplete stage. Passing `stage` runs only that stage, even if it is complete, and returns its
    main table instead of the report.
    """
    output_dir = output_dir or new_scratch_dir(spark, "full-run")
    build_master = partial(master_build, spark, data_dir)
    input_paths = [
        *get_registry_paths(spark, data_dir),
        *get_feed_paths(spark, data_dir),
    ]
    return StagedPipeline(
        spark, data_dir, output_dir, grid, horizon, build_master, input_paths
    ).run(stage)


def workbooks_to_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    grid: Grid = DEFAULT_PARAMS_GRID,
    horizon: int = HORIZON,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Run the same pipeline as `feeds_to_report_run` with retailers' xlsx workbooks as the source.

    This gives newly onboarded retailers a forecast from their historical data before their feeds are set up.
    """
    output_dir = output_dir or new_scratch_dir(spark, "workbook-run")
    build_master = partial(
        master_build_from_workbooks, spark, data_dir, workbook_dir=workbook_dir
    )
    input_paths = [
        *get_registry_paths(spark, data_dir),
        workbook_dir or resolve_table_path(spark, data_dir, FEED_WORKBOOKS),
    ]
    return StagedPipeline(
        spark, data_dir, output_dir, grid, horizon, build_master, input_paths
    ).run(stage)


def workbooks_forecast_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
    senders_path: str | None = None,
    date_formats_path: str | None = None,
    calendar_path: str | None = None,
    model_path: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Rebuild the master from the retailers' workbooks and publish a forecast report using the existing model.

    This is the weekly full refresh for retailers that resend their entire history. The model is not retrained.
    Overwrites the outputs of `master_build_from_workbooks` and the CSV directory `report`. Each optional input
    path overrides the corresponding table in `data_dir`.
    """
    output_dir = output_dir or new_scratch_dir(spark, "workbook-forecast")
    model = read_model(spark, data_dir, model_path)
    calendar = read_calendar(spark, data_dir, calendar_path)
    master_build_from_workbooks(
        spark, data_dir, output_dir, workbook_dir, senders_path, date_formats_path
    )
    return publish_report(
        read_master(spark, output_dir), calendar, model, f"{output_dir}/report", horizon
    )


def weekly_refresh_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Upsert the week's deliveries into the master and republish the report using the existing model.

    Writes the outputs of `master_upsert` and the CSV directory `report`. The master tracks processed deliveries,
    so a run interrupted after the upsert resumes at the report. It also stores each series' most recent weeks
    separately, so after the first run only the quarters affected by the deliveries are read.
    """
    output_dir = output_dir or new_scratch_dir(spark, "weekly-refresh")
    model = read_model(spark, data_dir, model_path)
    master_upsert(spark, data_dir, output_dir)
    master = weeks_as_history(MasterStore(spark, f"{output_dir}/master").recent())
    return publish_report(
        master, read_calendar(spark, data_dir), model, f"{output_dir}/report", horizon
    )
