"""Reference implementation of the weekly cycle, using sequential SQL on mutable DuckDB tables."""

from __future__ import annotations

from datetime import date

import pyarrow as pa

from redtag.queries.plain_sql import load_plain_sql
from tests.support import create_input_database


class ReferenceCycle:
    """Runs the weekly cycle on a DuckDB copy of the input tables, updating them in place."""

    def __init__(self, folder: str, run_date: date):
        self.db = create_input_database(folder)
        self.run_date = run_date

    def rows(self, sql: str) -> pa.Table:
        return self.db.sql(sql).to_arrow_table()

    def _compute(self, **queries_by_table: str) -> None:
        for table, query_name in queries_by_table.items():
            self.db.execute(
                f"CREATE OR REPLACE TABLE {table} AS {load_plain_sql(query_name, self.run_date)}"
            )

    def _replace_live(self, table: str, source_sql: str) -> None:
        self.db.execute(f"DELETE FROM {table} WHERE NOT archived")
        self._append(table, source_sql)

    def _append(self, table: str, source_sql: str) -> None:
        self.db.execute(
            f"INSERT INTO {table} BY NAME SELECT *, false AS archived FROM ({source_sql})"
        )

    def _replace_marks(self, kind: str, source_sql: str) -> None:
        self.db.execute(f"DELETE FROM plan_marks WHERE kind = '{kind}'")
        self.db.execute(
            f"INSERT INTO plan_marks BY NAME SELECT *, '{kind}' AS kind FROM ({source_sql})"
        )

    def maintain(self) -> None:
        self._compute(
            h="placed_headers",
            m="placed_members",
            left_over="release_holds",
            added="record_holds",
        )
        for table, staging_table in (("plan_headers", "h"), ("plan_members", "m")):
            self.db.execute(f"""CREATE OR REPLACE TABLE {table} AS
                    SELECT * EXCLUDE (place) REPLACE (place = 'archived' AS archived)
                    FROM {staging_table} WHERE place <> 'erased'""")
        self._replace_marks("HOLD", "FROM left_over UNION ALL FROM added")
        for query_name in ("withdraw_held_members", "withdraw_excluded_members"):
            self._compute(m=query_name)
            self._replace_live("plan_members", "FROM m")

    def plan(self) -> None:
        self._compute(
            late="late_join_members",
            h="create_plans",
            m="publish_members",
            q="moving_products",
        )
        self._append("plan_headers", "SELECT * EXCLUDE (member_cnt) FROM h")
        self._append("plan_members", "FROM late UNION ALL FROM m")
        self._replace_marks("MOVE", "FROM q")

    def move(self) -> None:
        self._compute(h="moved_headers", m="move_members")
        self._replace_live("plan_headers", "FROM h")
        self._replace_live("plan_members", "SELECT * EXCLUDE (old_plan_nm) FROM m")

    def refresh_periods(self) -> None:
        self._compute(changed="refresh_periods")
        self.db.execute("""UPDATE plan_headers h
               SET allowed_markdn_periods = c.allowed_markdn_periods, status = 'N', action_cd = 6
               FROM changed c WHERE c.mdo_plan_nm = h.mdo_plan_nm AND NOT archived;
               UPDATE plan_members SET status = 'N', action_cd = 6
               WHERE mdo_plan_nm IN (SELECT c.mdo_plan_nm FROM changed c)
                 AND NOT archived AND action_cd <> 4 AND status IN ('N', 'S')""")

    def withdraw_dead_plans(self) -> None:
        self._compute(dead="withdraw_dead_plans")
        self.db.execute("""UPDATE plan_headers SET status = 'N', action_cd = 4
               WHERE mdo_plan_nm IN (SELECT d.mdo_plan_nm FROM dead d)
                 AND NOT archived AND action_cd <> 4 AND status <> 'C'""")

    def feed(
        self, feed_name: str, source_sql: str, lines_per_file: int = 500_000
    ) -> list[tuple]:
        """Render the rows of `source_sql` as a feed of (file name, line number, line) tuples."""
        layout = self.rows(f"""SELECT DISTINCT * FROM (SELECT layout.* FROM plan_setup)
                WHERE tab_name = '{feed_name}' ORDER BY seq_num""").to_pylist()
        last_field = layout[-1]
        line_expr = " || '|' || ".join(
            f"coalesce(({f['col_name']})::VARCHAR, '')" for f in layout
        )
        lines = self.rows(
            f"""SELECT {line_expr} AS line FROM ({source_sql}) WHERE {last_field["v_where"]}
                ORDER BY {last_field["order_by"]}, line"""
        )["line"].to_pylist()
        header = "|".join(field["header"] for field in layout)
        feed_rows = []
        for file_index, start in enumerate(
            range(0, max(len(lines), 1), lines_per_file)
        ):
            suffix = f"_{file_index}" if file_index else ""
            file_name = f"{last_field['file_name']}_{self.run_date:%Y%m%d}{suffix}.{last_field['file_ext']}"
            content = [header, *lines[start : start + lines_per_file]]
            feed_rows += [
                (file_name, line_no, text) for line_no, text in enumerate(content)
            ]
        return feed_rows

    def plan_feed(self, feed_name: str = "MD_IMPORT_PLAN") -> list[tuple]:
        return self.feed(feed_name, "FROM plan_headers WHERE NOT archived")

    def member_feed(self) -> list[tuple]:
        return self.feed(
            "MD_IMPORT_PLAN_MEMBER", "FROM plan_members WHERE NOT archived"
        )

    def mark_sent(self) -> None:
        for table in ("headers", "members"):
            self.db.execute(
                f"""CREATE OR REPLACE TABLE final_{table} AS
                    SELECT * EXCLUDE (archived)
                             REPLACE (if(t.status = 'N', 'S', t.status) AS status),
                           t.status IS NOT DISTINCT FROM 'N' AS exported
                    FROM plan_{table} t WHERE NOT archived;
                    UPDATE plan_{table} SET status = 'S' WHERE status = 'N' AND NOT archived"""
            )

    def week(self, run_date: date) -> dict:
        """Run one cycle, and return its feed lines, final members, holds and summary."""
        self.run_date = run_date
        self.maintain()
        self.plan()
        self.move()
        self.refresh_periods()
        self.withdraw_dead_plans()
        feeds = self.plan_feed() + self.member_feed()
        self.mark_sent()
        member_count_sql = (
            "SELECT count(*) FROM final_members m WHERE m.mdo_plan_nm = h.mdo_plan_nm"
        )
        summary_sql = f"""SELECT mdo_plan_nm, merch_type, start_dt, end_dt, action_cd, status, source,
                             allowed_markdn_periods, exported, ({member_count_sql}) AS member_cnt,
                             ({member_count_sql} AND m.exported) AS members_exported
                      FROM final_headers h"""
        return {
            "feeds": feeds,
            "members": self.rows("FROM final_members"),
            "holds": self.rows(load_plain_sql("stored_holds")),
            "summary": self.rows(summary_sql),
        }
