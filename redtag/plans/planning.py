"""The three planning jobs: classify the items, find the eligible stock, create the plans."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from contextlib import suppress
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.config import RunSettings
from redtag.errors import StateError
from redtag.keys import PAIR_KEYS, SLICE_KEYS
from redtag.operators import classification, timing
from redtag.operators.layout import (
    ProductPartitioning,
    partition_by_slice,
    part_of_slice,
    slice_partition_name,
)
from redtag.plans.run import Run, is_within_step
from redtag.plans.week import PlanningWeek
from redtag.session import run_in_parallel
from redtag.sources.schemas import CANDIDATE_LOG
from redtag.sources.scratch import work_table
from redtag.sources.store import PART, Draft, SliceDraft, Version

CLASSIFY = "classify_items"
FIND = "find_eligible"
CREATE = "create_plans"

# Tables to which plan creation writes one partition per call, retained for the current week only.
_CREATION_LOGS = ("candidate_log", "passing_matches", "kept_products")


def load_stored_week(
    run: Run, version: Version, after: Collection[str] = ()
) -> PlanningWeek:
    """Build the week's dataflow from the stored state, reusing the outputs of the ``after`` jobs.

    Rows appended by this date's planning are excluded, so that a rerun reads the same input as the
    first attempt.
    """
    week = PlanningWeek(run.inputs, run.date, run.config, run.calendars)
    for table in ("headers", "members", "holds"):
        prior_partitions = [
            part
            for part in version.parts(table)
            if not any(is_within_step(part, run.step(job)) for job in (FIND, CREATE))
        ]
        setattr(week, table, run.plan_table(table, version, prior_partitions))
    if CLASSIFY in after:
        product_classes = classification.aggregate_product_classes(
            run.handed_over("classified_skus", CLASSIFY, version)
        )
        products = classification.with_style_hierarchy(
            product_classes, run.inputs.styles
        )
        week.continue_from("products", products)
        week.active_parameters = run.handed_over("active_parameters", CLASSIFY, version)
    if FIND in after:
        for table in ("priced_pairs", "receipts"):
            week.continue_from(table, run.handed_over(table, FIND, version))
        if run.step(FIND) in version.parts("products"):
            week.continue_from("products", run.handed_over("products", FIND, version))
        skewed_products = (
            version.read("crowded_products")
            if version.parts("crowded_products")
            else None
        )
        week.layout = ProductPartitioning(
            version.bucketing("receipts", run.step(FIND)).buckets, skewed_products
        )
    return week


def load_latest_week(run: Run, version: Version) -> PlanningWeek:
    """Build the week's dataflow, reusing the outputs of any upstream jobs completed for this date."""
    completed_jobs = [job for job in (CLASSIFY, FIND) if run.step(job) in version.steps]
    return load_stored_week(run, version, after=completed_jobs)


def prepare_creation(run: Run) -> None:
    """Precompute the style supply, which depends on no other job, for this run's `create_plans`."""
    week = PlanningWeek(run.inputs, run.date, run.config, run.calendars)
    week.settings = run.checked_settings()
    run.prepared["style_supply"] = week.keep("style_supply").style_supply


def classify_items(run: Run) -> None:
    """Write the active timing rules and the classified SKUs, and clear the creation logs.

    Invalidates the products that `find_eligible` stored under an earlier classification.
    """
    step = run.step(CLASSIFY)
    with run.state.publish(step) as draft:
        week = PlanningWeek(run.inputs, run.date, run.config, run.calendars)
        run_in_parallel(
            run.spark,
            partial(draft.replace, "active_parameters", week.active_parameters, step),
            lambda: draft.replace("classified_skus", week.classified_skus, step),
        )
        for table in ("products", *_CREATION_LOGS):
            draft.forget(table, draft.parts(table))
        draft.clear("candidate_log", CANDIDATE_LOG)


def find_eligible(run: Run) -> None:
    """Write the eligible pairs and their receipt dates, and add late stores to running plans.

    Both tables are bucketed by product. Pairs are partitioned by type and season, and receipts are
    sorted by them. The classified products are stored in the same buckets, so plan creation never
    has to recompute them. A rerun overwrites these tables and the late members, so no duplicates
    are appended.
    """
    step = run.step(FIND)
    with run.state.publish(step) as draft:
        week = load_stored_week(run, draft, after=[CLASSIFY])
        init_tasks = (
            partial(run.take_over, draft, table) for table in ("headers", "members")
        )
        run_in_parallel(run.spark, partial(_write_pairs, week, draft), *init_tasks)
        receipts = week.layout.by_product(week.receipts)
        bucketing = week.layout.product_bucketing(partitions=["planned"], order=[PART])
        week.receipts = draft.replace("receipts", receipts, step, bucketing)
        unplanned_schema = receipts.drop("planned", PART).schema
        draft.name_folder(
            "unplanned_receipts", unplanned_schema, "receipts", "planned=false"
        )
        run.append(draft, "members", week.late_members, step)


def _write_pairs(week: PlanningWeek, draft: Draft) -> None:
    """Write the products, then the eligible pairs and kill-price stock in one partitioned write."""
    products = week.layout.by_product(week.products)
    product_bucketing = week.layout.product_bucketing()
    week.continue_from(
        "products", draft.replace("products", products, draft.step, product_bucketing)
    )
    partition_col = F.expr(f"if(at_kill_price OR {PART} IS NULL, 'none', {PART})")
    pairs = week.priced_pairs.filter("leads_store OR NOT at_kill_price").withColumn(
        PART, partition_col
    )
    bucketing = week.layout.bucketing("at_kill_price", PART)
    week.priced_pairs = draft.replace("priced_pairs", pairs, draft.step, bucketing)
    for table, df, folder in [
        ("eligible_pairs", pairs.select(*PAIR_KEYS), "at_kill_price=false"),
        ("kill_price_items", week.kill_price_items, "at_kill_price=true"),
    ]:
        draft.name_folder(table, df.schema, "priced_pairs", folder)
    draft.forget("crowded_products", draft.parts("crowded_products"))
    if week.layout.crowded is not None:
        draft.put("crowded_products", week.layout.crowded, draft.step)


def create_plans(run: Run, only: timing.Slice | None = None) -> None:
    """Create this week's plans: all of them, or ``only`` those of one type and season.

    Headers, members, move queue and logs are committed atomically. A rerun replaces its earlier
    output, and an interrupted call leaves no visible changes. Each slice reads only its own pairs
    and receipts and has its own commit marker, so different slices can run concurrently.
    """
    run.checked_settings()
    if only:
        _initialize_move_queue(run)
        _create_slice(run, only, run.prepared)
        return
    with run.state.publish(run.step(CREATE)) as draft:
        for attempt in _check_previous_attempts(draft):
            del draft.steps[attempt]
            for table in ("headers", "members", *_CREATION_LOGS):
                draft.forget(table, [attempt])

        def write_queue(df: DataFrame) -> None:
            draft.replace_parts("move_queue", partition_by_slice(df))

        _write_new_plans(
            _load_creation_week(run, draft, run.prepared), draft, write_queue
        )


def _create_slice(
    run: Run, only: timing.Slice, prepared: Mapping[str, DataFrame]
) -> None:
    with run.state.publish_slice(run.step(CREATE, *only)) as draft:
        _check_previous_attempts(draft)
        week = _load_creation_week(run, draft, prepared)
        week.narrow_to([only])
        _write_new_plans(
            week, draft, lambda df: draft.put("move_queue", df, part_of_slice(only))
        )


def _load_creation_week(
    run: Run, version: Version, prepared: Mapping[str, DataFrame]
) -> PlanningWeek:
    week = load_stored_week(run, version, after=[CLASSIFY, FIND])
    week.settings = run.checked_settings()
    for table, df in prepared.items():
        week.continue_from(table, df)
    return week


def _write_new_plans(
    week: PlanningWeek, draft: SliceDraft, write_queue: Callable[[DataFrame], Any]
) -> None:
    step = draft.step
    bucketing = week.layout.product_bucketing()
    week.passing_matches = week.passing_matches.drop(PART).distinct()
    for table in ("passing_matches", "kept_products"):
        week.continue_from(
            table, draft.put(table, getattr(week, table), step, bucketing)
        )

    def write_headers_and_members() -> None:
        week.keep("plans", "policies")
        _, members = run_in_parallel(
            draft.spark,
            lambda: draft.put("headers", week.new_headers, step),
            lambda: week.new_members,
        )
        draft.put("members", members, step)

    run_in_parallel(
        draft.spark,
        write_headers_and_members,
        lambda: draft.put("candidate_log", week.candidate_log, step),
        lambda: write_queue(timing.moving_products(week.kept_products)),
    )


def _initialize_move_queue(run: Run) -> None:
    """Copy the input move queue into the state, where each slice will overwrite one partition.

    If concurrent calls race to do this, one commits and the others use its result.
    """
    state = run.state.current()
    if not state.has("move_queue") and run.step(FIND) in state.steps:
        with suppress(StateError), run.state.publish(
            run.step("open_for_slices"), state
        ) as draft:
            run.take_over(draft, "move_queue")
        if not run.state.current().has("move_queue"):
            raise StateError(
                "another job published before the slices could begin; run them again"
            )


def _check_previous_attempts(draft: SliceDraft) -> list[str]:
    """Return the completed steps whose plans this attempt replaces.

    Raises `StateError` if their rows can no longer be isolated, because they were created
    together with all other slices or a later job has rewritten the tables.
    """
    previous_attempts = [
        step for step in draft.steps if is_within_step(step, draft.step)
    ]
    replaceable = (
        draft.parts("headers").keys()
        & draft.parts("members").keys()
        & set(previous_attempts)
    )
    for step in draft.steps:
        if (
            step in previous_attempts or is_within_step(draft.step, step)
        ) and step not in replaceable:
            raise StateError(f"{draft.step} would repeat the plans of {step}")
    return previous_attempts


def create_slices(run: Run, at_once: int = 4) -> DataFrame:
    """Create this week's plans per slice, running up to ``at_once`` slices concurrently.

    The slices are the distinct types and seasons of the candidates and the move queue. Candidates
    are matched to their rules once and partitioned by slice, so each call avoids a full table scan.
    Returns the committed row counts per slice for the headers, members, move queue and candidate
    log.
    """
    run.checked_settings()
    _initialize_move_queue(run)
    week = _load_creation_week(run, run.state.current(), run.prepared)
    matches = week.passing_matches.withColumn(PART, slice_partition_name())
    bucketing = week.layout.product_bucketing(partitions=[PART])
    prepared = {
        "passing_matches": work_table(matches, "matches", bucketing),
        "candidate_log": week.keep("candidate_log").candidate_log,
    }
    slices_df = week.candidate_log.select(*SLICE_KEYS).union(
        run.plan_table("move_queue").select(*SLICE_KEYS)
    )
    slices = sorted(map(tuple, slices_df.dropna().distinct().collect()))
    tasks = (partial(_create_slice, run, slice_key, prepared) for slice_key in slices)
    run_in_parallel(run.spark, *tasks, at_once=at_once)
    return _count_by_slice(run, slices)


def _count_by_slice(run: Run, slices: Collection[timing.Slice]) -> DataFrame:
    """Count rows per slice with one scan per table, deriving each row's slice from its file path."""
    state = run.state.current()
    count_columns = {
        "headers": "header_cnt",
        "members": "member_cnt",
        "move_queue": "queue_cnt",
        "candidate_log": "log_cnt",
    }
    folder_expr = "split_part(_metadata.file_path, '/', -2)" if slices else "''"
    slice_folders, scans = [], []
    for table in count_columns:
        slice_by_partition = {
            (
                part_of_slice(slice_key)
                if table == "move_queue"
                else run.step(CREATE, *slice_key)
            ): slice_key
            for slice_key in slices
        }
        paths = state.parts(table)
        slice_folders += [
            (*slice_key, table, paths[part].rpartition("/")[2])
            for part, slice_key in slice_by_partition.items()
        ]
        scans.append(
            state.read(table, slice_by_partition).selectExpr(f"{folder_expr} AS folder")
        )
    folder_counts = reduce(DataFrame.union, scans).groupBy("folder").count()
    agg_exprs = (
        f"sum(if(source = '{table}', nvl(count, 0), 0)) {alias}"
        for table, alias in count_columns.items()
    )
    schema = ", ".join(f"{name} string" for name in (*SLICE_KEYS, "source", "folder"))
    slice_counts = run.spark.createDataFrame(slice_folders, schema).join(
        folder_counts, "folder", "left"
    )
    return slice_counts.groupBy(*SLICE_KEYS).agg(*map(F.expr, agg_exprs))


def plan_week(
    run: Run, only: timing.Slice | None = None
) -> tuple[DataFrame, DataFrame]:
    """Run the three jobs in order, and return the headers and members of the plans they created."""
    run.checked_settings()

    def prepare_stock() -> None:
        classify_items(run)
        find_eligible(run)

    run_in_parallel(run.spark, prepare_stock, partial(prepare_creation, run))
    create_plans(run, only)
    state = run.state.current()
    new_partitions = [run.step(CREATE, *(only or ()))]
    return state.read("headers", new_partitions), state.read("members", new_partitions)


def refresh_move_queue(
    run: Run, slices: Collection[timing.Slice], settings: RunSettings | None = None
) -> None:
    """Overwrite the given move queue slices with this week's moving products, creating no plans.

    The queue has one partition per slice, and the other partitions aren't rewritten. A processed
    slice without moving products ends up empty.
    """
    settings = settings or run.checked_settings()
    with run.state.publish(run.step("refresh_move_queue")) as draft:
        week = load_latest_week(run, draft)
        week.settings = settings
        week.narrow_to(slices)
        run.take_over(draft, "move_queue")
        draft.forget("move_queue", map(part_of_slice, slices))
        draft.put_parts(
            "move_queue", partition_by_slice(timing.moving_products(week.kept_products))
        )
