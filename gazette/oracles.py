"""Reference SQL (DuckDB dialect) for the queries whose result SQL states exactly.

Each file sits beside the code it checks and reads the tables as views under their
own names. Queries with open values (new ids), JSON-valued output or parsing rules
that DuckDB's JSON reader does not share have no entry here; their tests use
hand-built inputs and laws instead.
"""

from __future__ import annotations

from pathlib import Path

ROOT = Path(__file__).resolve().parent

# query name -> SQL file, relative to the repository root
ORACLE_FILES = {
    "load_table": "gazette/sources/column_profiles.sql",
    "check_unique": "gazette/operators/repeated_forecast_keys.sql",
    "check_primary_keys": "gazette/operators/primary_key_violations.sql",
    "check_references": "gazette/operators/orphan_zone_references.sql",
    "check_values": "gazette/operators/overlong_text_values.sql",
    "constraint_audit": "gazette/plans/constraint_violations.sql",
    "capture_changes": "gazette/operators/snapshot_diff.sql",
    "change_events": "gazette/operators/snapshot_change_events.sql",
    "latest_per_key": "gazette/operators/latest_forecast_per_zone.sql",
    "latest_per_zone_date": "gazette/operators/forecast_per_zone_date.sql",
    "forecasts_on": "gazette/operators/forecasts_on_editions.sql",
    "bulletin_rows": "gazette/operators/edition_section_fields.sql",
    "order_sections": "gazette/operators/section_order.sql",
    "render_sections": "gazette/operators/section_fragments.sql",
    "zones_left_out": "gazette/operators/zones_without_sections.sql",
    "null_sections_report": "gazette/operators/null_field_sections.sql",
    "build_requests": "gazette/operators/weather_requests.sql",
    "morning_bulletin_raw": "gazette/plans/day_bulletin_unescaped.sql",
    "bulletin_editions": "gazette/plans/december_bulletins.sql",
}


def sql_for(name: str) -> str:
    """The reference SQL text of a query."""
    return (ROOT.parent / ORACLE_FILES[name]).read_text()
