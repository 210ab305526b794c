"""Reusable multi-step operators built from DataFrame primitives."""

from wattleaf.operators.intervals import overlapping_spans
from wattleaf.operators.latest import latest_by
from wattleaf.operators.quantiles import exact_median
from wattleaf.operators.running import global_running_sum, running_sum
from wattleaf.operators.sequences import consecutive_gaps, counter_increments, gap_sessions, next_event
from wattleaf.operators.tables import path_exists, replace_table

__all__ = ["consecutive_gaps", "counter_increments", "exact_median", "gap_sessions", "global_running_sum", "latest_by",
           "next_event", "overlapping_spans", "path_exists", "replace_table", "running_sum"]
