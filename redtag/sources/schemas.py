"""Declared schemas of the input tables and of the stored plan state."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_CODE = IntegerType()
_TEXT = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()
_AMOUNT = DecimalType(12, 4)
_FLAG = BooleanType()


def _struct(*specs: tuple[str, DataType]) -> StructType:
    """Build a StructType from (space-separated column names, data type) pairs."""
    return StructType(
        [StructField(name, dtype) for names, dtype in specs for name in names.split()]
    )


# The pricing policy that an override rule applies to a plan. Names follow the price optimizer's.
_POLICY = (
    (
        """auto_eval_opt_flg objective_cd decision_geo_lvl decision_prod_lvl target_inv_value_type
        inv_pool_lvl_cd salvage_value_type max_markdn_num min_periods_between_markdn
        price_value_type final_disc_value_type plan_status_cd force_markdn_week geo_hier_assoc_cd
        prod_hier_assoc_cd inv_pool_prod_lvl inv_pool_geo_lvl max_future_markdn_num
        uniform_timing_num_markdn uniform_timing_prod_lvl uniform_timing_geo_lvl
        allow_markdn_during_promo_cd allow_markdn_below_cost_cd allow_markdn_below_cost_prds""",
        _CODE,
    ),
    (
        """target_inv_value salvage_value max_disc_pct_off_reg_price min_disc_pct_for_init_markdn
        min_disc_pct_for_next_markdn max_disc_pct_for_single_markdn markdn_cost_amt
        markdn_unit_cost_amt final_disc_value max_disc_pct_for_init_markdn
        max_disc_pct_for_next_markdn force_markdn_min_depth_value low_baseline_demand_disc_value
        multi_obj_inv_weight""",
        _AMOUNT,
    ),
    (
        "allowed_markdn_periods price_value_list price_ending_list active_plan_nm scheduling_tag",
        _TEXT,
    ),
)
_ARCHIVED_HEADER = (
    ("mdo_plan_nm mdo_plan_desc merch_type season_code", _TEXT),
    ("dept class group_no mdo_uda mdo_value", _CODE),
    ("start_dt end_dt", _DATE),
    ("action_cd", _CODE),
    ("status source", _TEXT),
    ("update_dt", _DATE),
)
_HEADER = (*_ARCHIVED_HEADER, ("sell_through_type", _CODE), *_POLICY)
_ARCHIVED_MEMBER = (
    ("mdo_plan_nm", _TEXT),
    ("geo_id prod_id style colour store", _ID),
    ("action_cd", _CODE),
    ("status", _TEXT),
)
_MEMBER = (*_ARCHIVED_MEMBER, ("cluster_group_id", _CODE))
_HOLD = (("geo_id prod_id style colour store", _ID), ("end_dt update_dt", _DATE))

POLICY_COLUMNS = tuple(_struct(*_POLICY).names)
HEADER_COLUMNS = tuple(_struct(*_HEADER).names)
HEADER_ARCHIVE_COLUMNS = tuple(_struct(*_ARCHIVED_HEADER).names)
MEMBER_COLUMNS = tuple(_struct(*_MEMBER).names)
MEMBER_ARCHIVE_COLUMNS = tuple(_struct(*_ARCHIVED_MEMBER).names)
HOLD_COLUMNS = tuple(_struct(*_HOLD).names)

CANDIDATE_LOG = _struct(
    ("merch_type season_code", _TEXT),
    ("chain_id group_no dept class mdo_uda mdo_value cluster_group_id", _CODE),
)

STATUS_REGRESSIONS = _struct(
    ("snapshot_dt", _DATE),
    ("geo_id prod_id style colour store old_status new_status", _ID),
)

# The member feed schema expected by the downstream consumer.
MEMBER_FEED = _struct(
    ("mdo_plan_nm", _TEXT), ("geo_id prod_id", _ID), ("action_cd", _CODE)
)

# Optional lookup tables that let a deployment supply its own outdates and period strings.
_PERIODS = (("group_no", _CODE), ("start_dt end_dt", _DATE), ("periods", _TEXT))
SUPPLIED_CALENDARS = {
    "outdates": _struct(
        ("fiscal_month_outdate fiscal_week_outdate", _CODE), ("run_date outdate", _DATE)
    ),
    "forced_periods": _struct(*_PERIODS, ("force_markdn_week", _CODE)),
    "delayed_periods": _struct(*_PERIODS, ("delay_weeks", _CODE)),
}

_SETUP_RECORDS = {
    "parameter_rule": _struct(
        ("season_code", _TEXT),
        ("chain_id group_no cluster_group_id dept class mdo_uda mdo_value rank", _CODE),
        (
            "min_selling_week plan_duration_week fiscal_month_outdate fiscal_week_outdate",
            _CODE,
        ),
    ),
    "override_rule": _struct(
        ("season_code", _TEXT),
        ("chain_id group_no dept class mdo_uda mdo_value rank", _CODE),
        *_POLICY,
    ),
    "hier_exception": _struct(("group_no dept class subclass", _CODE)),
    "uda_exclude": _struct(
        ("uda_id uda_lov_value", _CODE),
        ("uda_ff_value", _TEXT),
        ("uda_date_value", _DATE),
        ("process_id exclude_ind", _TEXT),
    ),
    "code_detail": _struct(("code_type code code_desc", _TEXT)),
    "uda_lookup": _struct(("uda_id uda_value", _CODE), ("uda_value_desc", _TEXT)),
    "cluster_group": _struct(
        ("cluster_group_id", _CODE),
        ("cluster_group_name", _TEXT),
        ("cluster_values", ArrayType(_CODE)),
    ),
    "setting": _struct(("variable_name", _TEXT), ("numeric_value", _CODE)),
    "layout": _struct(
        ("tab_name", _TEXT),
        ("seq_num", _CODE),
        ("col_name header file_name file_ext order_by v_where", _TEXT),
    ),
}

TABLES = {
    "geo_prod": _struct(
        ("geo_id prod_id style colour loc", _ID),
        ("snapshot_dt", _DATE),
        ("status", _TEXT),
        ("unit_retail original_retail", _AMOUNT),
        ("first_received last_received", _TIMESTAMP),
        ("insert_dt", _DATE),
    ),
    "item_master": _struct(
        ("item", _ID),
        ("item_level", _TEXT),
        ("style colour", _ID),
        ("dept class subclass chain_id", _CODE),
        ("repl_ind mdo_exclude", _TEXT),
    ),
    "item_udas": _struct(
        ("item", _ID),
        ("uda_id", _CODE),
        ("uda_type", _TEXT),
        ("uda_value", _CODE),
        ("uda_text", _TEXT),
        ("uda_date", _DATE),
    ),
    "price_changes": _struct(
        ("price_change", _ID),
        ("status", _TEXT),
        ("active_date", _DATE),
        ("price_susp_detail_id sku store", _ID),
        ("ticket_color", _TEXT),
        ("entered_at", _TIMESTAMP),
    ),
    "supply_lines": _struct(
        ("kind", _TEXT),
        ("style colour sku pack_no loc", _ID),
        ("cluster_group_id", _CODE),
        ("min_otb_eow_date max_otb_eow_date", _DATE),
        ("stock_on_hand", _AMOUNT),
    ),
    "plan_headers": _struct(*_HEADER, ("archived", _FLAG)),
    "plan_members": _struct(*_MEMBER, ("archived", _FLAG)),
    "plan_marks": _struct(("kind", _TEXT), *_HOLD, ("merch_type season_code", _TEXT)),
    "store_master": _struct(
        ("store", _ID),
        ("loc_type", _TEXT),
        ("store_open_date store_close_date", _DATE),
        ("attributes", _struct(("clearance_store", _TEXT))),
        ("cluster_value", _CODE),
    ),
    "merch_classes": _struct(
        ("dept class", _CODE),
        ("class_name dept_name send_to_mdo", _TEXT),
        ("group_no", _CODE),
        ("group_name", _TEXT),
        ("chain_id", _CODE),
        ("chain_name", _TEXT),
    ),
    "fiscal_weeks": _struct(
        ("bow_date eow_date eom_date", _DATE),
        ("year_no half_no month_no week_no week_in_year", _CODE),
        ("approvals", ArrayType(_struct(("group_no app_flg", _CODE)))),
    ),
    "plan_setup": _struct(("setup_id", _ID), *_SETUP_RECORDS.items()),
}


def find_schema_mismatches(
    expected: DataType, actual: DataType, path: str
) -> Iterator[str]:
    """Yield a message for each expected column, at any depth, that is missing or of the wrong type.

    Extra columns, column order and nullability are ignored.
    """
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {field.name.lower(): field.dataType for field in actual}
        for field in expected:
            column = f"{path}.{field.name}"
            if field.name in actual_types:
                yield from find_schema_mismatches(
                    field.dataType, actual_types[field.name], column
                )
            else:
                yield f"{column} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from find_schema_mismatches(
            expected.elementType, actual.elementType, path
        )
    elif expected != actual:
        yield f"{path} is {actual.simpleString()}, expected {expected.simpleString()}"
