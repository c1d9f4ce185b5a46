"""DuckDB reference SQL for the jobs in `versions`."""

from tankledger.plans.common_sql import AS_OF
from tankledger.plans.refresh_sql import build_cycle_ctes, written_tables


def _rows_after_cycles_sql(*days: int) -> str:
    """Build SQL returning every table's rows as JSON, with the table's control total, after one or two daily cycles."""
    tables = written_tables(days)
    return build_cycle_ctes(
        len(days), every=(days[-1] - days[0]) // 86400
    ) + " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, to_json(whole)::VARCHAR AS cells, {total_expr} OVER () AS total FROM {relation} whole"
        for name, (relation, _, total_expr) in tables.items()
    )


def _version_summary_sql(
    version: int, current_relation: str, previous_relation: str
) -> str:
    return f"""
        SELECT {version} AS version, table_name, count(new.cells) AS row_count,
            coalesce(max(new.total), 0)::BIGINT AS control_total,
            count(new.cells) FILTER (old.cells IS NULL) AS rows_added,
            count(old.cells) FILTER (new.cells IS NULL) AS rows_removed
        FROM {current_relation} new FULL JOIN {previous_relation} old USING (table_name, cells)
        RIGHT JOIN (SELECT unnest({list(written_tables([AS_OF]))}) AS table_name) USING (table_name)
        GROUP BY ALL"""


PUBLISH_AND_ROLL_BACK = f"""
    WITH first_run AS MATERIALIZED ({_rows_after_cycles_sql(AS_OF)}),
    withdrawn AS MATERIALIZED ({_rows_after_cycles_sql(AS_OF, AS_OF + 86400)}),
    last_run AS MATERIALIZED ({_rows_after_cycles_sql(AS_OF, AS_OF + 2 * 86400)})
    {_version_summary_sql(2, "withdrawn", "first_run")}
    UNION ALL {_version_summary_sql(3, "first_run", "withdrawn")}
    UNION ALL {_version_summary_sql(4, "last_run", "first_run")}"""
