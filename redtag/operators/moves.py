"""Move queued seasonal products into FAB clones of their plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.functions.text import to_fab_name
from redtag.keys import GEO_PROD, PLAN_KEYS, PRODUCT_KEYS
from redtag.operators.joins import (
    filter_by_keys,
    flag_matches,
    select_join_keys,
    anti_join,
)
from redtag.operators.updates import update_where

# Policy columns that are set to null in a FAB clone instead of being inherited.
_CLONE_EXCLUDED_COLUMNS = ("inv_pool_geo_lvl", "max_disc_pct_for_next_markdn")


def find_members_to_move(members: DataFrame, queue: DataFrame) -> DataFrame:
    """Return the plan name and IDs of members whose product is queued, regardless of status."""
    return filter_by_keys(members, select_join_keys(queue, PRODUCT_KEYS)).select(
        *PLAN_KEYS, *GEO_PROD
    )


def reassign_members_to_fab(
    members: DataFrame, members_to_move: DataFrame
) -> DataFrame:
    """Reassign each member whose IDs match ``members_to_move`` to the FAB clone of its plan."""
    flagged = flag_matches(members, members_to_move, GEO_PROD, "_moving")
    renamed = update_where(
        flagged, F.col("_moving"), mdo_plan_nm=to_fab_name("mdo_plan_nm")
    )
    return renamed.drop("_moving")


def clone_plans_as_fab(headers: DataFrame, members_to_move: DataFrame) -> DataFrame:
    """Append a FAB clone of each header with members to move, unless that plan already exists."""
    dtypes = dict(headers.dtypes)
    clones = filter_by_keys(
        headers, select_join_keys(members_to_move, PLAN_KEYS)
    ).withColumns(
        {
            "mdo_plan_nm": to_fab_name("mdo_plan_nm"),
            "merch_type": F.lit("FAB"),
            "source": F.concat_ws("", "source", F.lit("_FAB")),
            **{
                name: F.lit(None).cast(dtypes[name]) for name in _CLONE_EXCLUDED_COLUMNS
            },
        }
    )
    return headers.unionByName(anti_join(clones, headers, PLAN_KEYS))


def drop_emptied_plans(
    headers: DataFrame, members_to_move: DataFrame, updated_members: DataFrame
) -> DataFrame:
    """Drop the headers of plans that the move left with no members."""
    empty_plans = anti_join(
        members_to_move.select(*PLAN_KEYS).distinct(), updated_members, PLAN_KEYS
    )
    return anti_join(headers, empty_plans, PLAN_KEYS)
