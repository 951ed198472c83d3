"""Row checks on request parameters, applied to whole tables before anything is fetched."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"\A[0-9]+\z"


def _entries_with(params: Column, fragment: str) -> Column:
    return F.filter(F.map_entries(params), lambda e: e["key"].contains(fragment))


def _bad_id(entries: Column, min_length: int | None = None, zero_ok: bool = True) -> Column:
    def bad(e):
        v = e["value"]
        cond = (v == F.lit("")) | ~v.rlike(DIGITS)
        if min_length is not None:
            cond = cond | (F.length(v) < min_length)
        if not zero_ok:
            cond = cond | v.rlike(r"\A0+\z")
        return F.coalesce(cond, F.lit(False))
    return F.exists(entries, bad)


def request_rejection(params, min_game_id_length: int = 8) -> Column:
    """First failing rule for a request's parameter map, NULL when it is valid.

    Keys are matched by substring, so ``vs_player_id`` is checked like ``player_id``.
    Only ASCII digits count as numeric: spaces, signs and decimal points do not.
    """
    p = F.col(params) if isinstance(params, str) else params
    return (F.when(F.size(p) == 0, F.lit("no parameters"))
            .when(F.exists(F.map_values(p), lambda v: v.isNull()), F.lit("null value"))
            .when(_bad_id(_entries_with(p, "game_id"), min_length=min_game_id_length),
                  F.lit("malformed game id"))
            .when(_bad_id(_entries_with(p, "player_id"), zero_ok=False), F.lit("invalid player id"))
            .when(_bad_id(_entries_with(p, "team_id"), zero_ok=False), F.lit("invalid team id")))
