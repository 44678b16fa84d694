"""A synthetic retail dataset small enough to calculate the expected plans by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from redtag.config import PlannerConfig
from redtag.operators.rules import SETTING_FIELDS
from redtag.plans.run import Run
from redtag.sources.schemas import TABLES
from redtag.sources.store import TableStore
from tests.support import RUN_DATE, fiscal_weeks, write_table

SEASON_VALUES = {"SL": 1, "SP": 2}
FAB_PLAN = "SL-1-1-CL-NORTH-FAB-01062-01064"
SEA_PLAN = "SP-1-1-CL-NORTH-SEA-01062-01064"


def _make_layout_rows(feed: str, file_stem: str, *fields: str) -> list[dict]:
    base_row = {
        "tab_name": feed,
        "file_name": file_stem,
        "file_ext": "txt",
        "v_where": "status = 'N'",
    }
    return [
        base_row
        | {
            "seq_num": i,
            "col_name": field,
            "header": field.upper(),
            "order_by": fields[0],
        }
        for i, field in enumerate(fields)
    ]


class RetailScenario:
    """Test data builder with one class, three stores in one cluster group, and four-week plans."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.tables = {name: [] for name in TABLES}
        self.tables["fiscal_weeks"] = fiscal_weeks()
        self.tables["merch_classes"] = [
            (1, 1, "Socks", "Hosiery", "Y", 2, "Apparel", 1, "Main")
        ]
        self.tables["store_master"] = [
            (store, "S", date(1999, 1, 1), None, {"clearance_store": "N"}, 1)
            for store in (1, 2, 3)
        ]
        timing = {"rank": 9, "min_selling_week": 4, "plan_duration_week": 4}
        outdate = {"fiscal_month_outdate": 9, "fiscal_week_outdate": 1}
        self.setup = {
            "setting": [
                {"variable_name": name, "numeric_value": 2} for name in SETTING_FIELDS
            ],
            "cluster_group": [
                {
                    "cluster_group_id": 1,
                    "cluster_group_name": "NORTH",
                    "cluster_values": [1],
                }
            ],
            "code_detail": [
                {"code_type": "10", "code": str(value), "code_desc": season}
                for season, value in SEASON_VALUES.items()
            ],
            "parameter_rule": [
                {"season_code": code} | timing | outdate for code in SEASON_VALUES
            ],
            "override_rule": [{"rank": 9, "objective_cd": 1}],
            "layout": _make_layout_rows(
                "MD_IMPORT_PLAN", "plans", "mdo_plan_nm", "action_cd"
            )
            + _make_layout_rows(
                "MD_IMPORT_PLAN_MEMBER",
                "members",
                "mdo_plan_nm",
                "geo_id",
                "prod_id",
                "action_cd",
            ),
        }

    def add_style(self, style: int, season: str, class_no: int = 1) -> RetailScenario:
        """Add a style with one SKU in colour 1."""
        self.tables["item_master"] += [
            (style, "STYLE", style, None, 1, class_no, 1, 1, "N"),
            (100 + style, "SKU", style, 1, 1, class_no, 1, 1),
        ]
        self.tables["item_udas"].append((100 + style, 10, "LOV", SEASON_VALUES[season]))
        return self

    def add_stock(
        self, style: int, stores, snapshot_dates, status: str = "ACTIVE"
    ) -> RetailScenario:
        """Add stock snapshot rows, using the store as geo_id and the style as prod_id."""
        prices = (Decimal(40), Decimal(40))
        dates = (datetime(2001, 3, 1), datetime(2001, 4, 30), date(2001, 3, 1))
        self.tables["geo_prod"] += [
            (store, style, style, 1, store, snapshot_dt, status, *prices, *dates)
            for store in stores
            for snapshot_dt in snapshot_dates
        ]
        return self

    def folders(self) -> tuple[str, str, str]:
        """Write the current input tables and return the input, state and output directories."""
        records = (
            (record_type, record)
            for record_type in self.setup
            for record in self.setup[record_type]
        )
        self.tables["plan_setup"] = [
            {"setup_id": i, record_type: record}
            for i, (record_type, record) in enumerate(records)
        ]
        for name, rows in self.tables.items():
            write_table(self.folder / "input" / f"{name}.parquet", name, rows)
        return tuple(str(self.folder / name) for name in ("input", "state", "output"))

    def run(self, spark, config: PlannerConfig = PlannerConfig(), on_write=None) -> Run:
        """Write the current input tables and return a Run that reads them."""
        return Run(spark, *self.folders(), RUN_DATE, config, on_write)

    def feed(self, file_name: str) -> list[str]:
        """Read the lines of a feed file, skipping the header."""
        output_store = TableStore(SparkSession.active(), self.folder / "output")
        paths = (
            Path(folder, file_name) for folder in output_store.current().feeds.values()
        )
        (path,) = filter(Path.exists, paths)
        return path.read_text(encoding="utf-8").splitlines()[1:]
