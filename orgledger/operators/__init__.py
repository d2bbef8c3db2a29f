"""Reusable DataFrame operators."""

from orgledger.operators.members import member_entries
from orgledger.operators.matching import explode_ids_outer, match_id_list, team_names_by_list
from orgledger.operators.scd2 import apply_run, initial_load, valid_at

__all__ = [
    "apply_run",
    "explode_ids_outer",
    "initial_load",
    "match_id_list",
    "member_entries",
    "team_names_by_list",
    "valid_at",
]
