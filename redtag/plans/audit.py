"""Audit jobs that report missing rules to planners."""

from __future__ import annotations

from pyspark.sql import DataFrame

from redtag.operators import audits
from redtag.plans.planning import CREATE, load_latest_week
from redtag.plans.run import Run, is_within_step
from redtag.plans.week import PlanningWeek


def _load_audit_week(run: Run) -> PlanningWeek:
    """Load the week with the candidates logged by plan creation, or derive them if it hasn't run."""
    version = run.state.current()
    week = load_latest_week(run, version)
    log_partitions = [
        part
        for part in version.parts("candidate_log")
        if is_within_step(part, run.step(CREATE))
    ]
    if log_partitions:
        week.candidate_log = version.read("candidate_log", log_partitions)
    return week


def audit_missing_parameters(run: Run) -> DataFrame:
    """Report the merchandise that is ready for planning but has no timing rule.

    Overwrites the missing_parameters and missing_parameter_report tables and returns the former.
    """
    week = _load_audit_week(run)
    with run.outputs.publish_slice(run.step("audit_missing_parameters")) as draft:
        gaps = audits.find_rule_gaps(week.candidate_log, week.active_parameters)
        gaps = draft.put("missing_parameters", gaps, "all")
        draft.put(
            "missing_parameter_report", audits.missing_parameter_report(gaps), "all"
        )
    return gaps


def audit_missing_overrides(run: Run) -> DataFrame:
    """Report the merchandise that has no pricing policy, and alert its departments.

    Overwrites the missing_overrides and alerts tables and returns the former.
    """
    week = _load_audit_week(run)
    with run.outputs.publish_slice(run.step("audit_missing_overrides")) as draft:
        gaps = audits.find_rule_gaps(week.candidate_log, week.overrides)
        gaps = draft.put("missing_overrides", gaps, "all")
        draft.put("alerts", audits.build_missing_override_alerts(gaps), "all")
    return gaps
