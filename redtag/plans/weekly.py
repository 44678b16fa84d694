"""Orchestration of the weekly pipeline, which updates the state and writes audits and feeds."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.config import PlannerConfig
from redtag.errors import StateError, StepFailed
from redtag.keys import PLAN_KEYS
from redtag.operators.joins import lookup
from redtag.plans import audit, export, planning, upkeep
from redtag.plans.run import Run
from redtag.session import run_in_parallel
from redtag.sources.calendars import SuppliedCalendars
from redtag.sources.store import Version, WriteListener

log = logging.getLogger(__name__)

_FIRST_JOB = "maintain_plans"
_LAST_JOB = "mark_sent"

# These jobs are never rerun once finished, since that could create the week's plans twice.
_WEEKLY_JOBS = (_FIRST_JOB, planning.CLASSIFY, planning.FIND, planning.CREATE)

Job = Callable[[Run], object]


def _build_stages(config: PlannerConfig) -> list[dict[str, Job]]:
    """Return the pipeline stages in execution order, each mapping step names to jobs.

    No job in a stage reads another's output, so they run in parallel and share one commit marker.
    """

    def build_export_stage(*feeds: str) -> dict[str, Job]:
        return {
            f"export/{feed}": partial(export.export_feed, feed=feed) for feed in feeds
        }

    return [
        {_FIRST_JOB: upkeep.maintain_plans, planning.CLASSIFY: planning.classify_items},
        {planning.FIND: planning.find_eligible, "prepare_creation": _prepare_creation},
        {planning.CREATE: planning.create_plans},
        {
            "move_plans": upkeep.move_plans,
            "audit_missing_parameters": audit.audit_missing_parameters,
            "audit_missing_overrides": audit.audit_missing_overrides,
        },
        {"refresh_periods": upkeep.refresh_periods},
        build_export_stage(export.PLAN_FEED, export.MEMBER_FEED),
        *map(build_export_stage, config.extra_feeds),
        {_LAST_JOB: upkeep.mark_sent},
    ]


def _prepare_creation(run: Run) -> None:
    if run.step(planning.CREATE) not in run.state.current().steps:
        planning.prepare_creation(run)


def _run_job(run: Run, name: str, job: Job) -> None:
    try:
        job(run)
    except Exception as error:
        raise StepFailed(run.step(name), error) from error
    log.info("%s finished", run.step(name))


def weekly_run(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    output_dir: str,
    run_date: date,
    config: PlannerConfig = PlannerConfig(),
    on_write: WriteListener | None = None,
    calendars: SuppliedCalendars = SuppliedCalendars(),
) -> Run:
    """Run the pipeline jobs that haven't finished for the run date, and return the run.

    Schemas and settings are validated before anything is written. Each stage commits its tables
    atomically, so after a failure, raised as `StepFailed`, the same call resumes from the failed
    stage. Once the week is finished, the call is a no-op.
    """
    run = Run(
        spark, input_dir, state_dir, output_dir, run_date, config, on_write, calendars
    )
    state = run.state.current()
    if (
        _get_job_version(run, state, _LAST_JOB)
        > _get_job_version(run, state, planning.CREATE)
        > 0
    ):
        log.info("the week of %s is already finished", run_date)
        return run
    _validate_week_order(state, run_date)
    run.inputs.check()
    settings = run.checked_settings()
    log.info("planning %s with %s", run_date, settings)

    upstream_jobs: list[str] = []
    for stage in _build_stages(config):
        state = run.state.current()
        pending_jobs = [
            name for name in stage if not _is_done(run, state, name, upstream_jobs)
        ]
        with run.state.together():
            run_in_parallel(
                spark,
                *(partial(_run_job, run, name, stage[name]) for name in pending_jobs),
            )
        upstream_jobs += stage
    return run


def _get_job_version(run: Run, state: Version, job: str) -> int:
    """Return the state version number that a job last published for the run date, or 0 if none."""
    return state.steps.get(run.step(job), 0)


def _is_done(run: Run, state: Version, job: str, upstream_jobs: Sequence[str]) -> bool:
    """Return whether a job has run and is up to date with its upstream jobs.

    A feed exported manually before the plans were created is stale, so it doesn't count as done.
    Audits don't change the state, so they are always rerun.
    """
    dependencies = () if job in _WEEKLY_JOBS else upstream_jobs
    latest_upstream_version = max(
        (_get_job_version(run, state, name) for name in dependencies), default=0
    )
    return _get_job_version(run, state, job) > latest_upstream_version


def _validate_week_order(state: Version, run_date: date) -> None:
    """Raise `StateError` if a later week has already started, since state only moves forward."""
    started_dates = [
        step.partition("/")[0]
        for step in state.steps
        if step.endswith(f"/{_FIRST_JOB}")
    ]
    if started_dates and max(started_dates) > str(run_date):
        raise StateError(
            f"the state has already advanced to {max(started_dates)}, past {run_date}"
        )


def backfill(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    output_dir: str,
    first_date: date,
    last_date: date,
    config: PlannerConfig = PlannerConfig(),
    on_write: WriteListener | None = None,
    calendars: SuppliedCalendars = SuppliedCalendars(),
) -> list[Run]:
    """Run the pipeline for every week from `first_date` to `last_date`, inclusive.

    Each week builds on the previous week's state. Finished weeks are skipped, so the same call
    resumes after an interruption.
    """
    num_weeks, extra_days = divmod((last_date - first_date).days, 7)
    if num_weeks < 0 or extra_days:
        raise ValueError(
            f"{last_date} isn't a whole number of weeks after {first_date}"
        )
    run_dates = (first_date + timedelta(weeks=week) for week in range(num_weeks + 1))
    return [
        weekly_run(
            spark,
            input_dir,
            state_dir,
            output_dir,
            run_date,
            config,
            on_write,
            calendars,
        )
        for run_date in run_dates
    ]


def rehearse_recovery(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    output_dir: str,
    run_date: date,
    config: PlannerConfig = PlannerConfig(),
    calendars: SuppliedCalendars = SuppliedCalendars(),
) -> Run:
    """Run a week with an injected failure to verify recovery on a cluster and its file system.

    The pipeline is interrupted between writing the new headers and writing their members. It is
    then resumed from persisted state alone, and run a third time to check that it is idempotent.
    """
    dirs = (input_dir, state_dir, output_dir)
    run_week = partial(weekly_run, spark, *dirs, run_date, config, calendars=calendars)

    def fail_after_header_write(step: str, table: str) -> None:
        if step.endswith(f"/{planning.CREATE}") and table == "headers":
            raise InterruptedError("stopped on purpose")

    try:
        run_week(on_write=fail_after_header_write)
    except StepFailed as error:
        if not isinstance(error.__cause__, InterruptedError):
            raise
        log.info("%s; resuming", error)
    recovered_state = run_week().state.current()
    run = run_week()
    if run.state.current().manifest != recovered_state.manifest:
        raise StateError(
            f"starting the finished week of {run_date} again changed the state"
        )
    return run


def read_final_table(run: Run, table: str) -> DataFrame:
    """Read the headers or members as of the end of the run, with `exported` true for rows it sent."""
    return upkeep.read_with_export_flag(run.state.after(run.step(_LAST_JOB)), table)


def summarize_week(run: Run) -> DataFrame:
    """Return every live header at the end of the week, with total and exported member counts."""
    member_counts = (
        read_final_table(run, "members")
        .groupBy(*PLAN_KEYS)
        .agg(
            F.count("*").alias("member_cnt"),
            F.count_if("exported").alias("members_exported"),
        )
    )
    return lookup(
        read_final_table(run, "headers"), member_counts, PLAN_KEYS
    ).selectExpr(
        *PLAN_KEYS,
        "merch_type",
        "start_dt",
        "end_dt",
        "action_cd",
        "status",
        "source",
        "allowed_markdn_periods",
        "exported",
        "coalesce(member_cnt, 0) AS member_cnt",
        "coalesce(members_exported, 0) AS members_exported",
    )
