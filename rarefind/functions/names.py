"""Escape input column names to avoid collisions with internal columns."""

from __future__ import annotations

# Internal columns added by the jobs.
RESERVED_NAMES = frozenset(
    "row_id label copies missing_cells split fold features hot_indexes mean_path anomaly_score "
    "anomaly_flag model true_label predicted_label predicted_probability outcome amount_log "
    "amount_to_median hour amount_hour_mean amount_to_hour_mean".split()
)

_ESCAPE_PREFIX = "given:"


def to_internal_name(name: str) -> str:
    """Return a feature's internal column name, adding a prefix only if it could collide."""
    needs_escaping = name.lower() in RESERVED_NAMES or name.lower().startswith(
        ("_", _ESCAPE_PREFIX)
    )
    return _ESCAPE_PREFIX + name if needs_escaping else name


def to_original_name(name: str) -> str:
    """Return a feature's original column name, as shown in reports."""
    return name.removeprefix(_ESCAPE_PREFIX)
