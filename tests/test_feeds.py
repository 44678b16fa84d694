import hashlib
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from redtag.config import PlannerConfig
from redtag.errors import FeedError
from redtag.operators.export import FeedLayout, format_records, read_layout
from redtag.plans import export, upkeep
from redtag.sources.feeds import read_feed, write_feed
from tests.shop import RetailScenario
from tests.support import RUN_DATE, bag, create_df, setup, values, with_options

ID_LAYOUT = FeedLayout(("id",), ("ID",), "my feed+", "dat", order_by=("id",))


def export_rows(df, layout, folder, lines_per_file):
    write_feed(
        format_records(df, layout),
        layout.feed_format(RUN_DATE, lines_per_file),
        str(folder),
    )
    return str(folder)


@pytest.fixture
def tmp_path(tmp_path):
    """Return a temporary directory path that doesn't exist yet."""
    return tmp_path / "new"


def read_output_files(folder):
    visible_files = (path for path in folder.iterdir() if not path.name.startswith("."))
    return {path.name: path.read_bytes().decode("utf-8") for path in visible_files}


def test_last_layout_record_sets_filter_sort_order_and_file_name(spark):
    layouts = setup(
        spark,
        "layout",
        ("F", 20, "b", "B", "late", "txt", "b, a", "a > 0"),
        *[("F", 5, "a", None, "early", "csv", "a", "true")] * 2,
        ("G", 1, "c", "C", "../outside", "txt"),
    )
    expected = FeedLayout(("a", "b"), ("", "B"), "late", "txt", "a > 0", ("b", "a"))
    assert read_layout(layouts, "F") == expected
    for feed in ("G", "unknown"):
        with pytest.raises(FeedError):
            read_layout(layouts, feed)


def test_values_are_written_unescaped_with_nulls_last(spark, tmp_path):
    df = create_df(
        spark,
        "key int, text string, price decimal(12,4)",
        (None, "first?", Decimal(0)),
        (10, ' "é|😀"\r', None),
        (9, None, Decimal("1.5")),
        (9, "b", None),
        (9, "B", None),
        (1, "skipped", None),
    )
    fields = ("text", "price", "price * 0.5")
    layout = FeedLayout(fields, ("T", "P", "H"), "f", "txt", "NOT key <=> 1", ("key",))
    folder = export_rows(df, layout, tmp_path, 9)
    lines = [
        "T|P|H",
        "B||",
        "b||",
        "|1.5000|0.7500",
        ' "é|😀"\r||',
        "first?|0.0000|0.0000",
    ]
    assert read_output_files(tmp_path) == {"f_20010604.txt": "\n".join(lines) + "\n"}
    assert bag(read_feed(spark, folder), "line_no", "line") == bag(enumerate(lines))


def test_records_are_split_across_files_in_order(spark, tmp_path):
    file_names = [f"my feed+_20010604{suffix}.dat" for suffix in ("", "_1", "_2")]
    folder = tmp_path / "a földer"
    export_rows(spark.range(6, 13, numPartitions=3), ID_LAYOUT, folder, 3)
    assert read_output_files(folder) == dict(
        zip(file_names, ["ID\n6\n7\n8\n", "ID\n9\n10\n11\n", "ID\n12\n"])
    )
    last_file_lines = read_feed(spark, str(folder)).filter(
        f"file_name = '{file_names[2]}'"
    )
    assert bag(last_file_lines) == bag(
        [(file_names[2], 0, "ID"), (file_names[2], 1, "12")]
    )
    with pytest.raises(FileExistsError):
        export_rows(spark.range(2), ID_LAYOUT, folder, 3)


def test_files_spanning_multiple_partitions_are_merged(spark, tmp_path):
    numbers = spark.range(1, 101, numPartitions=7)
    records = numbers.selectExpr("id AS row_no", "if(id = 9, '', string(id)) AS line")
    feed = ID_LAYOUT.feed_format(RUN_DATE, 9)
    write_feed(records, feed, str(tmp_path))
    data_lines = [
        (feed.file_name(n // 9), n % 9 + 1, "" if n == 8 else str(n + 1))
        for n in range(100)
    ]
    header_lines = [(feed.file_name(file_no), 0, "ID") for file_no in range(12)]
    assert bag(read_feed(spark, str(tmp_path))) == bag(data_lines + header_lines)


def test_large_files_preserve_sort_order(spark, tmp_path):
    shuffled = spark.range(70_000, numPartitions=5).selectExpr(
        "id * 7919 % 70000 AS id"
    )
    export_rows(shuffled, ID_LAYOUT, tmp_path, 40_000)
    ids_by_suffix = {"": range(40_000), "_1": range(40_000, 70_000)}
    assert read_output_files(tmp_path) == {
        f"my feed+_20010604{suffix}.dat": "".join(f"{line}\n" for line in ("ID", *ids))
        for suffix, ids in ids_by_suffix.items()
    }


def test_record_with_embedded_newline_counts_once_but_spans_two_lines(spark, tmp_path):
    folder = export_rows(
        create_df(spark, "id string", ("a\nb",), ("c",)), ID_LAYOUT, tmp_path, 2
    )
    assert bag(read_feed(spark, folder), "line_no", "line") == bag(
        enumerate(["ID", *"abc"])
    )


def test_reexport_appends_control_totals_and_supersedes_previous_files(spark, tmp_path):
    shop = RetailScenario(tmp_path)
    unsent_fields = {"status": "N", "action_cd": 1, "archived": False}
    shop.tables["plan_headers"] = [
        {"mdo_plan_nm": name} | unsent_fields for name in "ABC"
    ]
    run = shop.run(spark, PlannerConfig(lines_per_file=1))
    first_ts = datetime(2001, 6, 4, 1)
    second_ts = datetime(2001, 6, 4, 9)
    first_folder = export.export_feed(run, export.PLAN_FEED, first_ts)
    upkeep.mark_sent(run)
    export.export_feed(run, export.PLAN_FEED, second_ts)

    current_folder = Path(export.get_feed_folder(run, export.PLAN_FEED))
    assert read_output_files(current_folder) == {
        "plans_20010604.txt": "MDO_PLAN_NM|ACTION_CD\n"
    }
    assert len(
        read_output_files(Path(first_folder))
    ) == 3 and run.outputs.unused_folders() == [first_folder]
    control_totals = bag(
        run.state.read("interface_counts"), "interface_date", "total_count"
    )
    assert control_totals == bag(
        [(first_ts, 3), (first_ts, 0), (second_ts, 0), (second_ts, 0)]
    )


def test_descending_sort_puts_nulls_first(spark):
    df = create_df(spark, "a int, b int", (1, 2), (1, 1), (2, 3), (None, 4))
    layout = FeedLayout(("b",), ("B",), "f", "txt", order_by=("a DESC", "b asc"))
    assert bag(format_records(df, layout)) == bag(enumerate("4312", start=1))


def test_empty_input_writes_single_header_only_file(spark, tmp_path):
    export_rows(spark.range(0), ID_LAYOUT, tmp_path, 3)
    assert read_output_files(tmp_path) == {"my feed+_20010604.dat": "ID\n"}


def test_reconciliation_detects_malformed_lines_count_mismatches_and_invalid_headers(
    spark, tmp_path
):
    shop = RetailScenario(tmp_path)
    plan_names = ["A", "A|B", None]
    shop.tables["plan_members"] = [
        (name, 1, 1, 1, 1, 1, 1, "N", 1, False) for name in plan_names
    ]
    run = shop.run(spark, PlannerConfig(lines_per_file=2))
    with pytest.raises(FeedError, match="has no export of MD_IMPORT_PLAN_MEMBER"):
        export.reconcile_member_feed(run)

    def run_reconciliation():
        export.reconcile_member_feed(run)
        reconciliation = run.outputs.read("feed_reconciliation")
        return bag(reconciliation, "total_count", "line_total", "reconciled")

    folder = export.export_feed(run, export.MEMBER_FEED)
    assert run_reconciliation() == bag([(3, 3, True)])
    quarantined = run.outputs.read("feed_quarantine")
    assert bag(quarantined) == bag([("members_20010604.txt", 2, "A|B|1|1|1")])

    # Simulate an unexpected third file left by a faulty transfer.
    extra_file = Path(folder, "members_20010604_2.txt")
    extra_file.write_text("MDO_PLAN_NM|GEO_ID|PROD_ID|ACTION_CD\nA|1|1|1\n")
    assert run_reconciliation() == bag([(3, 4, False)])
    extra_file.write_text("A|1|1|1\n")
    with pytest.raises(FeedError, match="1 of the files"):
        export.reconcile_member_feed(run)


def test_delivers_feeds_to_filesystem_configured_only_in_session(spark, tmp_path):
    shop = RetailScenario(tmp_path)
    wide_feed = {"tab_name": export.WIDE_PLAN_FEED, "file_name": "wide_1"}
    shop.setup["layout"] += [
        f | wide_feed for f in shop.setup["layout"] if f["file_name"] == "plans"
    ]
    shop.tables["plan_headers"] = [
        {"mdo_plan_nm": "dead", "status": "S", "action_cd": 1, "archived": False}
    ]
    plan_names = ["dead", "é\n😀", "twice", "twice", None]
    shop.tables["plan_members"] = [
        (name, 1, 1, 1, 1, 1, 4, "N", 1, False) for name in plan_names
    ]
    shop.tables["plan_marks"] = [("HOLD", 1, 1, 1, 1, 1)]
    config = PlannerConfig(lines_per_file=2)
    mount_target = tmp_path / "optimizer"
    mount_target.mkdir(parents=True)
    mount_key = "fs.viewfs.mounttable.remote.link./in"
    destination = "viewfs://remote/in"

    def fail_on_manifest_write(step, table):
        if table == "manifest":
            raise ConnectionError

    with with_options(spark, {mount_key: mount_target.as_uri()}):
        with pytest.raises(ConnectionError):
            export.deliver_feeds(
                shop.run(spark, config, fail_on_manifest_write), destination
            )
        run = shop.run(spark, config)
        with pytest.raises(FeedError, match="no delivery"):
            export.get_delivery_folder(run, destination)
        manifest = sorted(export.deliver_feeds(run, destination).collect())
        folder = Path(
            export.get_delivery_folder(run, destination).replace(
                destination, str(mount_target)
            )
        )

        assert values(run.state.read("interface_counts"), "total_count") == [0, 0, 5]
        assert bag(run.state.read("headers"), "status", "action_cd") == bag([("N", 4)])
        upkeep.mark_sent(run)
        assert values(export.deliver_feeds(run, destination), "line_cnt") == [0, 0, 0]
        assert not export.get_delivery_folder(run, destination).endswith(folder.name)

    assert [(*row[1:4], row.control_cnt) for row in manifest] == [
        (0, "plans_20010604.txt", 1, 0),
        (0, "wide_1_20010604.txt", 1, 0),
        (0, "members_20010604.txt", 2, 5),
        (1, "members_20010604_1.txt", 3, 5),
        (2, "members_20010604_2.txt", 1, 5),
    ]
    for row in manifest:
        data = (folder / row.tab_name / row.file_name).read_bytes()
        assert (row.byte_cnt, row.sha256) == (
            len(data),
            hashlib.sha256(data).hexdigest(),
        )
    manifest_lines = read_output_files(folder / "manifest")[
        "manifest_20010604.txt"
    ].splitlines()
    assert manifest_lines == [
        "|".join(map(str, row)) for row in (manifest[0].asDict(), *manifest)
    ]
