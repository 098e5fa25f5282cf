"""SQL statements of what some jobs return, for cross-checking in another engine.

Each ``.sql`` file in ``sql/`` states one result in plain SQL (DuckDB dialect)
over the raw tables, registered as views under their own names. Files whose
name starts with ``_`` are shared common table expressions, spliced in where a
statement names them in braces. Tests run the statements in DuckDB and compare
the rows with the Spark job of the same name.
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

# Query name -> SQL file named for what it computes.
SQL_FILES: dict[str, str] = {
    "latest_launch_plans": "latest_plans.sql",
    "current_description_vectors": "current_vectors.sql",
    "quarantined_pos_lines": "quarantined_lines.sql",
    "item_launch_weeks": "launch_weeks.sql",
    "build_monthly_actuals": "monthly_actuals.sql",
    "horizon_totals": "horizon_totals.sql",
    "item_door_counts": "door_counts.sql",
    "align_by_first_observed": "first_observed_alignment.sql",
    "fiscal_week_calendar": "week_calendar.sql",
    "fiscal_period_by_anchor": "anchored_periods.sql",
    "apply_catalog_feed": "applied_catalog.sql",
    "build_blend_ratios": "blend_ratios.sql",
    "build_shape_signatures": "shape_signatures.sql",
    "weekly_item_sales": "weekly_series.sql",
    "align_by_launch_week": "week_rule_alignment.sql",
    "check_contiguous_offsets": "contiguity.sql",
    "parse_constraints": "hints.sql",
    "excluded_analogs": "excluded_pairs.sql",
    "predict_scale_fallback": "fallback_scale.sql",
    "analog_category_checks": "category_checks.sql",
    "aligned_analog_history": "aligned_history.sql",
    "subcategory_launch_curves": "subcategory_curves.sql",
    "build_fiscal_actuals": "fiscal_actuals.sql",
    "text_top_k_analogs": "text_top_k.sql",
    "global_blend_weights": "global_weights.sql",
    "catalog_changes": "catalog_changes.sql",
    "catalog_history": "catalog_versions.sql",
}

_PARTS = {"clean_lines": "_clean_lines.sql", "blend_ratios": "_blend_ratios.sql",
          "analog_status": "_analog_status.sql"}


def _read(file_name: str) -> str:
    with open(os.path.join(_DIR, file_name), encoding="utf-8") as f:
        return f.read()


def read_sql(file_name: str) -> str:
    """The statement in ``file_name`` with its shared parts spliced in."""
    text = _read(file_name)
    for name, part in _PARTS.items():
        body = "\n".join(line for line in _read(part).splitlines() if not line.startswith("--"))
        text = text.replace("{" + name + "}", body.strip())
    return text


def all_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    return {name: read_sql(f) for name, f in SQL_FILES.items()}
