"""Dry-run rule changes against this week's planning, without modifying the state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.keys import PLAN_KEYS, PRODUCT_STORE_KEYS
from redtag.plans.planning import load_stored_week
from redtag.plans.run import Run
from redtag.plans.week import PlanningWeek
from redtag.session import run_in_parallel
from redtag.sources.scratch import work_table


def preview_rule_change(run: Run, proposed_setup: DataFrame) -> DataFrame:
    """Return the product-store pairs whose new plans differ with ``proposed_setup`` as plan_setup.

    Each row has sorted plan names in current_plans and proposed_plans, and an effect: 'added' if it
    has only proposed plans, 'dropped' if only current ones, else 'changed'. Policy changes under the
    same plan name and late additions to running plans aren't reported. The state is not modified.

    The snapshot's pairs and prices don't depend on the rules, so both scenarios share one copy. The
    proposed setup is also materialized, since every step would otherwise recompute its lineage.
    """
    state = run.state.current()
    current = load_stored_week(run, state)
    proposed = load_stored_week(run, state)
    proposed.inputs = run.inputs.with_table(
        "plan_setup", work_table(proposed_setup, "proposal")
    )
    proposed.continue_from("store_pairs", current.keep("store_pairs").store_pairs)
    proposed.layout = current.layout

    def compute_new_members(week: PlanningWeek) -> DataFrame:
        members = week.keep("priced_pairs").new_members
        return members.select(
            *PRODUCT_STORE_KEYS, *PLAN_KEYS, F.lit(week is proposed).alias("proposed")
        )

    def build_plan_names_expr(condition: str) -> str:
        return f"sort_array(collect_set(if({condition}, mdo_plan_nm, NULL)))"

    member_dfs = run_in_parallel(
        run.spark,
        partial(compute_new_members, current),
        partial(compute_new_members, proposed),
    )
    return (
        DataFrame.unionByName(*member_dfs)
        .groupBy(*PRODUCT_STORE_KEYS)
        .agg(
            F.expr(f"{build_plan_names_expr('NOT proposed')} AS current_plans"),
            F.expr(f"{build_plan_names_expr('proposed')} AS proposed_plans"),
        )
        .filter("current_plans <> proposed_plans")
        .selectExpr(
            *PRODUCT_STORE_KEYS,
            """CASE 0 WHEN size(current_plans) THEN 'added'
                      WHEN size(proposed_plans) THEN 'dropped'
                      ELSE 'changed'
               END AS effect""",
            "current_plans",
            "proposed_plans",
        )
    )
