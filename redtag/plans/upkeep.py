"""Maintenance jobs for existing plans."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.functions.conditions import IS_OPEN, IS_WAITING, NOT_COMPLETE
from redtag.functions.text import to_fab_name
from redtag.keys import GEO_PROD, PLAN_KEYS
from redtag.operators import (
    holds,
    locations,
    moves,
    repair,
    retention,
    updates,
    withdrawal,
)
from redtag.operators.changes import build_member_changes, concerned
from redtag.operators.copies import explode_copies
from redtag.operators.joins import (
    filter_by_keys,
    can_broadcast_keys,
    select_join_keys,
    anti_join,
    split_by_keys,
)
from redtag.operators.retention import ARCHIVED, LIVE, select_by_destination
from redtag.plans.members import (
    SETTLED,
    has_logged_changes,
    read_logged_changes,
    rewrite_members,
    store_changes,
)
from redtag.plans.run import MEMBER_LOG, Run
from redtag.session import run_in_parallel
from redtag.sources.schemas import (
    HEADER_ARCHIVE_COLUMNS,
    HEADER_COLUMNS,
    MEMBER_ARCHIVE_COLUMNS,
    MEMBER_COLUMNS,
)
from redtag.sources.scratch import work_table
from redtag.sources.store import PART, Draft, Version

SENDABLE_TABLES = ("headers", "members")
QUARANTINE_TABLES = {"headers": "header_quarantine", "members": "member_quarantine"}

# The partition where mark_sent writes the rows that were pending export.
_JUST_SENT = "just_sent"


def _rewrite(run: Run, draft: Draft, table: str, rows: DataFrame) -> None:
    if table == "members":
        rewrite_members(run, draft, rows)
    else:
        draft.replace(table, rows)


def _get_retention_actions(run: Run, version: Version | None) -> DataFrame:
    return retention.get_retention_actions(
        retention.complete_plans(run.plan_table("headers", version), run.date),
        run.plan_table("header_archive", version),
        run.date,
        run.config.archive_after_days,
        run.config.erase_after_days,
    )


def _route_headers(
    run: Run, version: Version | None, retention_actions: DataFrame
) -> DataFrame:
    headers = retention.complete_plans(run.plan_table("headers", version), run.date)
    return retention.route_headers(
        headers, run.plan_table("header_archive", version), retention_actions
    )


def route_plan_rows(
    run: Run, version: Version | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return all headers and members with their retention destination, marked complete where due."""
    read_table = partial(run.plan_table, version=version)
    retention_actions = _get_retention_actions(run, version)
    members = retention.route_members(
        read_table("members"), read_table("member_archive"), retention_actions
    )
    return _route_headers(run, version, retention_actions), members


def _build_archives(headers: DataFrame, members: DataFrame) -> dict[str, DataFrame]:
    """Build the header and member archives from routed rows."""
    return {
        "header_archive": select_by_destination(
            headers, ARCHIVED, HEADER_ARCHIVE_COLUMNS
        ),
        "member_archive": select_by_destination(
            members, ARCHIVED, MEMBER_ARCHIVE_COLUMNS
        ),
    }


def _withdraw_clearance_members(run: Run, members: DataFrame) -> DataFrame:
    stores = locations.filter_clearance_stores(run.inputs.stores)
    return withdrawal.withdraw_clearance_members(members, stores)


def _find_ineligible_members(
    run: Run, members: DataFrame, excluded: DataFrame
) -> list[DataFrame]:
    """Return the members of excluded styles and the open members in clearance stores."""
    stores = locations.filter_clearance_stores(run.inputs.stores)
    return [
        filter_by_keys(members, select_join_keys(excluded, ["style"])),
        filter_by_keys(members.filter(IS_OPEN), stores),
    ]


def _find_exclusions(run: Run, members: DataFrame, excluded: DataFrame) -> DataFrame:
    exclusions = withdrawal.planned_exclusions(
        members, excluded, run.inputs.snapshot(run.date)
    )
    return work_table(exclusions, "exclusions")


def archive_plans(run: Run) -> DataFrame:
    """Complete, archive and purge old plans.

    Returns the row counts per plan and destination.
    """
    with run.state.publish(run.step("archive_plans")) as draft:
        materialize_tasks = (
            partial(work_table, df, "placed") for df in route_plan_rows(run, draft)
        )
        headers, members = run_in_parallel(run.spark, *materialize_tasks)
        live_tables = {
            "headers": select_by_destination(headers, LIVE, HEADER_COLUMNS),
            "members": select_by_destination(members, LIVE, MEMBER_COLUMNS),
        }
        tables = (live_tables | _build_archives(headers, members)).items()
        run_in_parallel(
            run.spark, *(partial(_rewrite, run, draft, *table) for table in tables)
        )
    return retention.count_by_destination(headers, members)


def withdraw_excluded_members(run: Run) -> None:
    """Withdraw the members whose style was excluded or whose store became a clearance store.

    Only the affected members are processed, and only their changes are written.
    """
    with run.state.publish(run.step("withdraw_excluded_members")) as draft:
        members = run.plan_table("members", draft)
        headers = run.plan_table("headers", draft)
        excluded = withdrawal.excluded_styles(run.inputs.styles)
        affected_members, exclusions = run_in_parallel(
            run.spark,
            lambda: work_table(
                concerned(*_find_ineligible_members(run, members, excluded)),
                "concerned",
            ),
            partial(_find_exclusions, run, members, excluded),
        )
        affected_members = withdrawal.withdraw_exclusions(
            affected_members, headers, exclusions
        )
        store_changes(
            run,
            draft,
            build_member_changes(_withdraw_clearance_members(run, affected_members)),
        )


def maintain_plans(run: Run) -> None:
    """Run the weekly maintenance: apply plan retention, update the holds, and withdraw members.

    Few members are affected by retention, holds, exclusions or clearance stores, so only those are
    processed and only their changes are written. All five tables are committed atomically, so a
    retry after a failure does not archive any row twice.
    """
    with run.state.publish(run.step("maintain_plans")) as draft:
        all_members = run.plan_table("members", draft)
        excluded = work_table(
            withdrawal.excluded_styles(run.inputs.styles), "excluded_styles"
        )
        find_exclusions = partial(_find_exclusions, run, all_members, excluded)
        write_headers_and_holds = partial(
            _retire_and_hold, run, draft, all_members, excluded
        )
        (routed_members, retention_actions), exclusions = run_in_parallel(
            run.spark, write_headers_and_holds, find_exclusions
        )

        def withdraw_members() -> None:
            # An archived member has no live header, so it triggers no hold or exclusion withdrawal.
            headers = draft.read("headers")
            members = withdrawal.withdraw_held_members(
                routed_members, headers, draft.read("holds")
            )
            members = withdrawal.withdraw_exclusions(members, headers, exclusions)
            members = _withdraw_clearance_members(run, members)
            store_changes(
                run, draft, build_member_changes(members, stays=f"place = '{LIVE}'")
            )

        def archive_members() -> None:
            existing_archive = run.plan_table("member_archive", draft)
            existing_archive = anti_join(
                existing_archive, retention_actions.filter("erase"), PLAN_KEYS
            )
            newly_archived = select_by_destination(
                routed_members, ARCHIVED, (*MEMBER_ARCHIVE_COLUMNS, "copies")
            )
            draft.replace(
                "member_archive",
                existing_archive.unionByName(explode_copies(newly_archived)),
            )

        run_in_parallel(run.spark, withdraw_members, archive_members)


def _retire_and_hold(
    run: Run, draft: Draft, members: DataFrame, excluded: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write the headers, the header archive and the holds.

    Returns the members that maintenance may change, with their destinations, and the retention
    actions per plan.
    """
    existing_holds = run.plan_table("holds", draft)
    regressions = holds.status_regressions(run.inputs.snapshots, run.date)
    hold_candidates, retention_actions = run_in_parallel(
        run.spark,
        partial(
            work_table,
            holds.get_hold_candidates(existing_holds, regressions),
            "watched_stock",
        ),
        lambda: work_table(_get_retention_actions(run, draft), "fates"),
    )

    def route_affected_members() -> DataFrame:
        affected_members = concerned(
            filter_by_keys(
                members,
                retention_actions.filter("complete"),
                f"archive OR {NOT_COMPLETE}",
            ),
            filter_by_keys(members, hold_candidates),
            *_find_ineligible_members(run, members, excluded),
        )
        return work_table(
            retention.route_members(affected_members, None, retention_actions),
            "concerned",
        )

    routed_headers = _route_headers(run, draft, retention_actions)
    routed_members, headers, _ = run_in_parallel(
        run.spark,
        route_affected_members,
        partial(
            draft.replace,
            "headers",
            select_by_destination(routed_headers, LIVE, HEADER_COLUMNS),
        ),
        partial(
            draft.replace,
            "header_archive",
            select_by_destination(routed_headers, ARCHIVED, HEADER_ARCHIVE_COLUMNS),
        ),
    )
    is_live = F.col("place") == LIVE
    existing_archive = run.plan_table("member_archive", draft)
    retired_members = existing_archive.unionByName(
        routed_members.filter(~is_live).select(*MEMBER_ARCHIVE_COLUMNS)
    )
    remaining_holds = holds.release_holds(existing_holds, retired_members)
    regressed_stock = hold_candidates.filter("regressed")
    new_holds = holds.record_holds(
        remaining_holds,
        regressed_stock,
        routed_members.filter(is_live),
        headers,
        run.date,
    )
    draft.replace("holds", remaining_holds.unionByName(new_holds))
    return routed_members, retention_actions


def repair_plan_state(run: Run) -> DataFrame:
    """Relink members to headers with truncated names, and quarantine orphans and duplicates.

    Both tables and their quarantine tables are committed atomically. The job is idempotent: a rerun
    finds nothing to quarantine, so no rows are lost or duplicated. Returns the counts per table and
    plan name.
    """
    step = run.step("repair_plan_state")
    with run.state.publish(step) as draft:
        headers = run.plan_table("headers", draft)
        members = run.plan_table("members", draft)

        def repair_table(table: str, row_counts: DataFrame) -> DataFrame:
            row_counts = work_table(row_counts, "tallies")
            _rewrite(run, draft, table, repair.get_valid_rows(row_counts))
            draft.put(
                QUARANTINE_TABLES[table],
                repair.get_quarantined_rows(row_counts),
                f"{step}/{uuid4().hex}",
            )
            table_name_col = F.lit(f"plan_{table}").alias("table_name")
            return repair.count_repairs(row_counts).select(table_name_col, "*")

        repair_counts = run_in_parallel(
            run.spark,
            partial(repair_table, "headers", repair.count_header_copies(headers)),
            partial(
                repair_table,
                "members",
                repair.relink_and_count_members(members, headers),
            ),
        )
    return DataFrame.unionByName(*repair_counts)


def move_plans(run: Run) -> None:
    """Move the queued products into FAB copies of their plans, and delete the emptied plans.

    Only the buckets containing moved members are rewritten. If no member is queued, no table is
    rewritten.
    """
    with run.state.publish(run.step("move_plans")) as draft:
        members = run.plan_table("members", draft)
        queue = run.plan_table("move_queue", draft)
        members_to_move = work_table(
            moves.find_members_to_move(members, queue), "moving"
        )
        if all(map(draft.has, SENDABLE_TABLES)) and members_to_move.isEmpty():
            return

        def move_members() -> None:
            product_members, _ = split_by_keys(members, members_to_move, ["prod_id"])
            affected_members = concerned(
                filter_by_keys(product_members, members_to_move.select(*GEO_PROD))
            )
            renamed_members = affected_members.withColumn(
                "mdo_plan_nm", to_fab_name("mdo_plan_nm")
            )
            store_changes(run, draft, build_member_changes(renamed_members))

        def move_headers() -> None:
            headers = moves.clone_plans_as_fab(
                run.plan_table("headers", draft), members_to_move
            )
            updated_members = moves.reassign_members_to_fab(
                filter_by_keys(members, select_join_keys(members_to_move, PLAN_KEYS)),
                members_to_move,
            )
            draft.replace(
                "headers",
                moves.drop_emptied_plans(headers, members_to_move, updated_members),
            )

        run_in_parallel(run.spark, move_members, move_headers)


def refresh_periods(run: Run, business_date: date | None = None) -> DataFrame:
    """Sync the periods of running forced plans with the calendar, and queue the plans for resending.

    The business date defaults to the run date. Returns the changed plans with their new periods.
    In most weeks there are none, and no table is rewritten.
    """
    with run.state.publish(run.step("refresh_periods")) as draft:
        headers = run.plan_table("headers", draft)
        members = run.plan_table("members", draft)
        changed_plans = updates.changed_periods(
            headers,
            run.inputs.calendar,
            business_date or run.date,
            run.calendars.fixed_periods(),
        )
        changed_plans = work_table(changed_plans, "changed_periods")
        if not changed_plans.isEmpty():
            plan_lookup = (
                F.broadcast(changed_plans)
                if can_broadcast_keys(changed_plans)
                else changed_plans
            )
            members_to_resend = updates.resend_members(
                concerned(filter_by_keys(members, plan_lookup)), plan_lookup
            )
            run_in_parallel(
                run.spark,
                lambda: store_changes(
                    run, draft, build_member_changes(members_to_resend)
                ),
                lambda: draft.replace(
                    "headers", updates.resend_headers(headers, plan_lookup)
                ),
            )
    return changed_plans


def log_member_changes(run: Run) -> DataFrame:
    """Run the maintenance, move and period refresh jobs, writing member changes only to a log.

    Headers, archives and holds are written as usual. A job that has already logged its changes for
    the run date is skipped. Returns the change log, with the row count delta per job and distinct
    member row. Use `members.read_members_before` and `members.read_members_after` to read the table
    as it was before or after a job.
    """
    log_only_run = copy(run)
    log_only_run.config = replace(run.config, log_member_changes=True)
    jobs = {job.__name__: job for job in (maintain_plans, move_plans, refresh_periods)}
    for name, job in jobs.items():
        if not has_logged_changes(run, name):
            job(log_only_run)
    change_logs = (
        read_logged_changes(run, name).select(F.lit(name).alias("job"), "*")
        for name in jobs
    )
    return reduce(DataFrame.unionByName, change_logs)


def mark_sent(run: Run, tables: Sequence[str] = SENDABLE_TABLES) -> None:
    """Mark the pending headers, members or both as sent, once the feeds have been consumed."""
    if not set(tables) <= set(SENDABLE_TABLES):
        raise ValueError(
            f"only {SENDABLE_TABLES} can be marked as sent, not {tables!r}"
        )
    step_details = () if set(tables) == set(SENDABLE_TABLES) else tables
    with run.state.publish(run.step("mark_sent", *step_details)) as draft:

        def mark_table_sent(table: str) -> None:
            log_partitions = draft.parts(MEMBER_LOG) if table == "members" else {}
            unchanged_partitions = {
                p
                for p in draft.parts(table)
                if p.startswith(SETTLED) and not log_partitions
            }
            partitions_to_rewrite = draft.parts(table).keys() - unchanged_partitions
            df = (
                draft.read(table, partitions_to_rewrite)
                if unchanged_partitions
                else run.plan_table(table, draft)
            )
            partition_col = F.when(F.expr(IS_WAITING), _JUST_SENT).otherwise(
                f"{SETTLED}_{uuid4().hex}"
            )
            draft.replace_parts(
                table,
                updates.mark_sent(df.withColumn(PART, partition_col)),
                unchanged_partitions,
            )
            draft.forget(MEMBER_LOG, log_partitions)

        run_in_parallel(
            run.spark, *(partial(mark_table_sent, table) for table in set(tables))
        )


def read_with_export_flag(version: Version, table: str) -> DataFrame:
    """Read a table written by `mark_sent`, with `exported` true for the rows that were pending."""
    exported_df = version.read(table, [_JUST_SENT]).withColumn("exported", F.lit(True))
    remaining_df = version.read(table, version.parts(table).keys() - {_JUST_SENT})
    return exported_df.unionByName(remaining_df.withColumn("exported", F.lit(False)))
