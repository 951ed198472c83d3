"""Keys and labels derived from requests, result-set positions and job arguments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def param(params, key: str) -> Column:
    """Value of ``key`` in a parameter map, NULL when absent."""
    return F.try_element_at(_col(params), F.lit(key))


def has_param(params, key: str) -> Column:
    return F.map_contains_key(_col(params), F.lit(key))


def request_season(params) -> Column:
    """The request's season: ``season`` if that key is present, else ``season_nullable``."""
    p = _col(params)
    return F.when(has_param(p, "season"), param(p, "season")).otherwise(param(p, "season_nullable"))


def request_key(params) -> Column:
    """Text key of a request, as the collector stores it.

    The first that applies: the game id; ``{player}_{season}``; the player id;
    ``{team}_{season}``; the season; otherwise ``''``. NULL when a value it uses is
    NULL, so a NULL never turns into a plausible key.
    """
    p = _col(params)
    season_known = has_param(p, "season") | has_param(p, "season_nullable")
    season = request_season(p)
    # concat returns NULL when any input is NULL, which is the rule we want here.
    return (F.when(has_param(p, "game_id"), param(p, "game_id"))
            .when(has_param(p, "player_id") & season_known,
                  F.concat(param(p, "player_id"), F.lit("_"), season))
            .when(has_param(p, "player_id"), param(p, "player_id"))
            .when(has_param(p, "team_id") & season_known,
                  F.concat(param(p, "team_id"), F.lit("_"), season))
            .when(season_known, season)
            .otherwise(F.lit("")))


def request_shape(required_params, master, combination_type):
    """Shape of the requests an endpoint needs; the first matching rule wins."""
    rp = F.col(required_params) if isinstance(required_params, str) else required_params

    def has(p):
        return F.coalesce(F.array_contains(rp, F.lit(p)), F.lit(False))
    return (F.when(F.col(master).isNotNull(), F.lit("master"))
            .when(F.coalesce(F.size(rp), F.lit(0)) == 0, F.lit("single_call"))
            .when(F.col(combination_type) == "player_team_season", F.lit("player_team_season"))
            .when(has("game_id"), F.lit("game"))
            .when(has("player_id") & has("season"), F.lit("player_season"))
            .when(has("player_id"), F.lit("player"))
            .when(has("team_id") & has("season"), F.lit("team_season"))
            .when(has("team_id"), F.lit("team"))
            .when(has("season"), F.lit("season"))
            .otherwise(F.lit("none")))


def result_set_suffix(pos, max_letters: int = 7) -> Column:
    """0-based result-set position in bijective base 26: 0 -> ``A``, 25 -> ``Z``, 26 -> ``AA``.

    Folds over a fixed number of letter slots; seven letters cover every int position.
    """
    start = F.struct((_col(pos).cast("long") + F.lit(1)).alias("n"), F.lit("").alias("s"))
    folded = F.aggregate(
        F.sequence(F.lit(1), F.lit(max_letters)), start,
        lambda acc, _: F.when(
            acc["n"] > 0,
            F.struct(F.floor((acc["n"] - 1) / 26).cast("long").alias("n"),
                     F.concat(F.char(F.lit(65) + F.pmod(acc["n"] - 1, F.lit(26))), acc["s"]).alias("s")))
        .otherwise(acc))
    return folded["s"]


def suffix_letters(pos: int) -> str:
    """Python form of :func:`result_set_suffix`, for naming tables on the driver."""
    n, out = pos + 1, ""
    while n > 0:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


def run_arg(extra_args, flag: str, missing: str = "...") -> Column:
    """The token after ``flag `` in a job's argument text, ``missing`` when absent."""
    token = F.regexp_extract(_col(extra_args), "(?:^|\\s)" + flag + " (\\S+)", 1)
    return F.coalesce(F.nullif(token, F.lit("")), F.lit(missing))
