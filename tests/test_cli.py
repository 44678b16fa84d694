import pytest

from redtag.cli import main
from redtag.config import PlannerConfig, SplitLimits, read_config
from redtag.errors import SettingsError
from redtag.sources.store import TableStore
from redtag.streaming.price_changes import latest_markdowns
from tests.shop import RetailScenario
from tests.support import RUN_DATE, bag, write_table


def test_config_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "planner.toml"
    path.write_text("max_plan_days = 70\n[split]\nbucket_size = 5\n")
    assert read_config(path) == PlannerConfig(
        max_plan_days=70, split=SplitLimits(bucket_size=5)
    )


@pytest.mark.parametrize(
    "text", ["max_days = 1", "lines_per_file = 0", "prefer_variant = 1", "="]
)
def test_invalid_config_raises_settings_error(tmp_path, text):
    path = tmp_path / "planner.toml"
    path.write_text(text)
    with pytest.raises(SettingsError):
        read_config(path)


def test_cli_runs_batch_jobs(spark, tmp_path, capsys):
    scenario = RetailScenario(tmp_path)
    scenario.tables["plan_members"] = [
        ("A", geo_id, 1, 1, 1, 1, 1, "N", 1, False) for geo_id in (1, 2)
    ]
    (tmp_path / "planner.toml").write_text("lines_per_file = 1")
    flags = ("--input", "--state", "--output", "--run-date", "--config")
    flag_values = (*scenario.folders(), RUN_DATE, tmp_path / "planner.toml")
    options = [f"{flag}={value}" for flag, value in zip(flags, flag_values)]

    assert main(["export", "--feed", "MD_IMPORT_PLAN_MEMBER", *options]) == 0
    assert scenario.feed("members_20010604_1.txt") == ["A|2|1|1"]

    assert (
        main(["mark-sent", "--tables", "members", "--special-chain", "Main", *options])
        == 0
    )
    assert main(["tables", str(tmp_path / "state")]) == 0
    assert capsys.readouterr().out.startswith("members\tjust_sent\t")

    assert main(["create", "--only", "SEA", "SP", *options]) == 1
    assert "run classify_items first" in capsys.readouterr().err

    assert main(["query", "run_settings", options[0], options[3]]) == 0
    assert "MDO_PLAN_ON_ORDER_WEEKS" in capsys.readouterr().out


def test_cli_stream_processes_available_data_and_exits(spark, tmp_path):
    folders = RetailScenario(tmp_path).add_style(1, "SL").folders()
    write_table(
        tmp_path / "inbox" / "0.parquet",
        "price_changes",
        [(1, "D", RUN_DATE, 1, 1, 1, "K")],
    )
    flags = ("--input", "--state", "--output", "--run-date", "--arrivals")
    options = [
        f"{flag}={value}"
        for flag, value in zip(flags, (*folders, RUN_DATE, tmp_path / "inbox"))
    ]
    assert main(["stream", "latest-markdowns", *options]) == 0
    markdowns_df = latest_markdowns(
        TableStore(spark, f"{folders[2]}/latest-markdowns"), RUN_DATE
    )
    assert bag(markdowns_df) == bag([(1, 1, 1, RUN_DATE, "Y")])
