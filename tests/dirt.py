"""Generate a copy of the sample tables with synthetic data quality issues for testing.

Only the constraints the planner relies on are preserved: non-null columns and unique master IDs.
"""

from __future__ import annotations

import copy
import random
from pathlib import Path

import pyarrow.parquet as pq

from redtag.sources.schemas import TABLES
from tests.support import write_table

# Columns that are never corrupted.
_PROTECTED_COLUMNS = {
    "geo_prod": {"snapshot_dt"},
    "item_master": {"item", "item_level", "style"},
    "item_udas": {"item", "uda_id", "uda_type"},
    "price_changes": {"price_change", "price_susp_detail_id"},
    "supply_lines": {"kind"},
    "plan_headers": {"archived", "mdo_plan_nm"},
    "plan_members": {"archived"},
    "plan_marks": {"kind"},
    "store_master": {"store", "loc_type"},
    "merch_classes": {"dept", "class"},
    "fiscal_weeks": set(TABLES["fiscal_weeks"].names) - {"approvals"},
}
_UNIQUE_KEY_TABLES = {"item_master", "store_master", "merch_classes", "fiscal_weeks"}
_RULE_COLUMNS = (
    "parameter_rule",
    "override_rule",
    "hier_exception",
    "uda_exclude",
    "uda_lookup",
)

_EXTRA_SETUP_RULES = [
    ("cluster_group", (1, "A", [9])),
    ("cluster_group", (10, "SOUTH", [6])),
    ("cluster_group", (11, None, [None, 20, 20, 99])),
    ("cluster_group", (12, "L" * 90, [14])),
    ("cluster_group", (7, None, [None, 99])),
    ("cluster_group", (None, "NO ID", [1, 2])),
    ("code_detail", ("10", "2", "SP")),
    ("code_detail", ("10", "6", "XM")),
    ("code_detail", ("20", "12", "SU")),
    ("code_detail", ("20", "12", "FA")),
    ("uda_exclude", (31, None, "", None, "MDPL", "Y")),
]


def _corrupt_values(
    rows: list[dict], protected_columns: set[str], rate: float, rng: random.Random
) -> None:
    """Replace values in place with null or a random row's value, each with probability ``rate``."""
    columns = [column for column in rows[0] if column not in protected_columns]
    for row in rows:
        for column in columns:
            random_value = rng.random()
            if random_value < 2 * rate:
                row[column] = None if random_value < rate else rng.choice(rows)[column]


def _add_dirty_setup_rules(rows: list[dict], rng: random.Random) -> list[dict]:
    extra_rules = [
        (rule_type, dict(zip(TABLES["plan_setup"][rule_type].dataType.names, values)))
        for rule_type, values in _EXTRA_SETUP_RULES
    ]
    for rule_type in _RULE_COLUMNS:
        variants = [
            copy.copy(row[rule_type])
            for row in rows
            if row[rule_type] and rng.random() < 0.5
        ]
        _corrupt_values(variants, set(), 0.04, rng)
        extra_rules += [(rule_type, variant) for variant in variants]
    first_id = max(row["setup_id"] for row in rows) + 1
    return rows + [
        {"setup_id": setup_id, rule_type: rule}
        for setup_id, (rule_type, rule) in enumerate(extra_rules, first_id)
    ]


def write_dirty_copy(source_dir: str, target_dir: Path, seed: int = 7) -> str:
    """Copy the tables, injecting nulls, resampled values, duplicate rows and near-duplicate rules."""
    rng = random.Random(seed)
    for table_name in TABLES:
        rows = pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()
        if table_name == "plan_setup":
            rows = _add_dirty_setup_rules(rows, rng)
        else:
            if table_name not in _UNIQUE_KEY_TABLES:
                rows += [dict(row) for row in rng.sample(rows, len(rows) // 8)]
            _corrupt_values(rows, _PROTECTED_COLUMNS[table_name], 0.025, rng)
        rng.shuffle(rows)
        write_table(target_dir / f"{table_name}.parquet", table_name, rows)
    return str(target_dir)
