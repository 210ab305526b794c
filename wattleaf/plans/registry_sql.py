"""Plain SQL (DuckDB dialect) stating the result of the registry cleanup, over the raw tables."""

METER_REGISTRY_CLEAN_SQL = """
select meter_id, site_id, trim(site_name) as site_name, replace(upper(trim(meter_code)), '-', '') as board,
  trim(kind) as kind, unit, installed_at, removed_at
from meters
"""
