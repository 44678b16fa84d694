"""Write member changes incrementally, without rewriting the whole table.

Settled members are hash-bucketed by product, and members waiting to be sent are stored separately.
A job rewrites the buckets in which it changes a row. Rows that were just sent or copied from the
input are not bucketed until the next change. Once all rows are bucketed, the members of unchanged
products are rewritten without a shuffle.

With ``log_member_changes``, a job appends its deltas to a change log instead of rewriting anything.
The log is merged on read until a job that does write the table, such as `mark_sent`, compacts it
into the table.
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.functions.conditions import IS_WAITING
from redtag.keys import PRODUCT_KEYS
from redtag.operators.changes import apply_changes, changes_to_deltas, revert_deltas
from redtag.operators.joins import split_by_keys
from redtag.plans.run import MEMBER_LOG, Run, is_within_step
from redtag.sources.scratch import work_table
from redtag.sources.store import PART, Draft, Version

_WAITING, SETTLED = "waiting", "settled"


def store_changes(run: Run, draft: Draft, changes: DataFrame) -> None:
    """Log a job's changes, or rewrite the member table partitions that contain changed rows."""
    if run.config.log_member_changes:
        draft.put(
            MEMBER_LOG, changes_to_deltas(changes), f"{draft.step}/{draft.number}"
        )
    elif draft.parts(MEMBER_LOG) or not draft.has("members"):
        rewrite_members(
            run, draft, apply_changes(run.plan_table("members", draft), changes)
        )
    else:
        changes = work_table(changes, "member_changes")
        num_buckets = _get_bucket_count(run, draft)
        partitions = draft.parts("members").keys()
        old_rows = changes.select("before.*")
        if targets := {
            target
            for (target,) in old_rows.select(_target_partition(num_buckets))
            .distinct()
            .collect()
        }:
            affected_partitions = {
                part
                for part in partitions
                if _parse_target_partition(part, num_buckets) in {*targets, None}
            }
            affected_rows, unchanged_rows = split_by_keys(
                draft.read("members", affected_partitions), old_rows, PRODUCT_KEYS
            )
            affected_rows = apply_changes(affected_rows, changes)
            if all(
                _parse_target_partition(part, num_buckets)
                for part in affected_partitions
            ):
                partitioned = _partition_members(
                    affected_rows, num_buckets, at_home=unchanged_rows
                )
            else:
                partitioned = _partition_members(
                    affected_rows.unionByName(unchanged_rows), num_buckets
                )
            draft.replace_parts(
                "members", partitioned, keep=partitions - affected_partitions
            )


def rewrite_members(run: Run, draft: Draft, members: DataFrame) -> None:
    """Overwrite the member table and clear its log. ``members`` must include the logged changes."""
    draft.replace_parts(
        "members", _partition_members(members, _get_bucket_count(run, draft))
    )
    draft.forget(MEMBER_LOG, draft.parts(MEMBER_LOG))


def has_logged_changes(run: Run, job: str) -> bool:
    """Return whether the job has run for this date and logged its changes."""
    step = run.step(job)
    return step in run.state.current().steps and bool(
        _list_log_partitions(run.state.after(step), step)
    )


def read_logged_changes(run: Run, job: str) -> DataFrame:
    """Read the deltas a job logged for the run date, even if they have since been compacted."""
    version = run.state.after(run.step(job))
    return version.read(MEMBER_LOG, _list_log_partitions(version, run.step(job)))


def read_members_after(run: Run, job: str) -> DataFrame:
    """Read the live members as of the version that a job published for the run date."""
    return run.plan_table("members", run.state.after(run.step(job)))


def read_members_before(run: Run, job: str) -> DataFrame:
    """Reconstruct the live members as they were before a job by reverting its logged changes."""
    return revert_deltas(read_members_after(run, job), read_logged_changes(run, job))


def _list_log_partitions(version: Version, step: str) -> list[str]:
    return [part for part in version.parts(MEMBER_LOG) if is_within_step(part, step)]


def _get_bucket_count(run: Run, version: Version) -> int:
    """Return the configured bucket count, else the stored one, else one based on shuffle partitions."""
    stored_counts = map(
        int, re.findall(r"_of_(\d+)-", " ".join(version.parts("members")))
    )
    shuffle_partitions = int(run.spark.conf.get("spark.sql.shuffle.partitions"))
    return run.config.member_buckets or max(
        stored_counts, default=max(shuffle_partitions // 16, 4)
    )


def _target_partition(num_buckets: int) -> Column:
    bucket_expr = f"pmod(hash({', '.join(PRODUCT_KEYS)}), {num_buckets})"
    return F.expr(
        f"if({IS_WAITING}, '{_WAITING}', '{SETTLED}_' || {bucket_expr} || '_of_{num_buckets}')"
    )


def _partition_members(
    members: DataFrame, num_buckets: int, at_home: DataFrame | None = None
) -> DataFrame:
    """Assign each member to a partition whose name is unique to this write.

    Unique names let a row move to a target partition that isn't being rewritten. Rows are
    rebalanced by partition first; otherwise each task would write a small file to each bucket.
    ``at_home`` holds additional rows read from their target buckets, which skip the shuffle.
    """
    partition_col = F.concat(_target_partition(num_buckets), F.lit(f"-{uuid4().hex}"))
    rebalanced = members.withColumn(PART, partition_col).hint("rebalance", PART)
    return (
        rebalanced
        if at_home is None
        else rebalanced.unionByName(at_home.withColumn(PART, partition_col))
    )


def _parse_target_partition(partition_name: str, num_buckets: int) -> str | None:
    """Return the target shared by all rows of a partition, or None if its name doesn't encode one.

    Partitions appended by planning are named after its steps and contain only waiting rows.
    """
    target = _WAITING if "/" in partition_name else partition_name.partition("-")[0]
    return (
        target
        if re.fullmatch(rf"{_WAITING}|{SETTLED}_\d+_of_{num_buckets}", target)
        else None
    )
