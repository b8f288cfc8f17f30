"""Declared schemas of the landing tables.

Readers conform whatever is on disk to these: columns are selected by name and cast, NaN becomes
NULL, a missing optional column becomes a typed NULL and a missing required column is an error.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

GAMES = (
    "game_id string, league_id bigint, season bigint, game_type string, week bigint, gameday string, "
    "weekday string, gametime string, away_team string, away_score double, home_team string, "
    "home_score double, location string, result double, total double, overtime double, away_rest bigint, "
    "home_rest bigint, away_moneyline double, home_moneyline double, spread_line double, "
    "away_spread_odds double, home_spread_odds double, total_line double, under_odds double, "
    "over_odds double, div_game bigint, roof string, surface string, temp double, wind double, "
    "referee string, stadium string, ingested_at timestamp, _source_file string"
)

PLAYER_ROLES = ("passer", "rusher", "receiver", "kicker", "punter", "fantasy")

PLAYS = (
    "game_id string, play_id double, league_id bigint, season int, week int, season_type string, "
    "gameday string, home_team string, away_team string, posteam string, defteam string, play_type string, "
    "epa double, total_home_score double, total_away_score double, interception double, fumble_lost double, "
    + ", ".join(f"{r}_player_id string, {r}_player_name string" for r in PLAYER_ROLES)
    + ", desc string, qtr bigint, game_seconds_remaining bigint, down bigint, ydstogo bigint, "
    "yardline_100 bigint, yards_gained bigint, wp double, wpa double, air_yards double, "
    "ingested_at timestamp, _source_file string"
)

ROSTERS = (
    "season bigint, league_id bigint, team string, position string, depth_chart_position string, "
    "jersey_number double, status string, full_name string, first_name string, last_name string, "
    "birth_date string, height double, weight bigint, college string, gsis_id string, years_exp bigint, "
    "week bigint, game_type string, ingested_at timestamp, _source_file string"
)

TEAMS = (
    "season bigint, team string, league_id bigint, team_id bigint, full string, location string, "
    "nickname string, conference string, division string, ingested_at timestamp, _source_file string"
)

RATING_WEEKS = (
    "idx bigint, team string, league_id bigint, season bigint, week bigint, nfelo string, "
    "nfelo_base string, qb_adj string, pts_vs_avg string"
)

RATING_GAMES = (
    "game_id string, league_id bigint, nfelo_home_line_close string, starting_nfelo_home string, "
    "starting_nfelo_away string, nfelo_home_probability_close string"
)

ODDS_FEED = (
    "id string, sport_key string, league_id bigint, commence_time string, home_team string, "
    "away_team string, bookmakers array<struct<key: string, title: string, markets: array<struct<key: string, "
    "outcomes: array<struct<name: string, price: double, point: double>>>>>>, fetched_at timestamp"
)

PICK_LOG = (
    "prediction_id string, prediction_run_id string, model_id string, league_id bigint, game_id string, "
    "season bigint, week bigint, game_type string, gameday string, kickoff_et string, away_abbr string, "
    "home_abbr string, away_spread double, home_spread double, total_line double, bookmaker string, "
    "proj_away_score double, proj_home_score double, proj_total double, away_cover_pct double, "
    "home_cover_pct double, over_pct double, under_pct double, spread_pick string, spread_side string, "
    "spread_confidence double, total_pick string, total_confidence double, n_simulations bigint, "
    "pbp_season bigint, predicted_at string, market_blend double, pick_threshold double, "
    "home_field_advantage double, random_seed bigint, pbp_proj_home double, pbp_proj_away double, "
    "nfelo_proj_home double, nfelo_proj_away double, market_proj_home double, market_proj_away double, "
    "home_profile_games bigint, home_profile_pf_mean double, home_profile_pa_mean double, "
    "away_profile_games bigint, away_profile_pf_mean double, away_profile_pa_mean double, "
    "ingested_at timestamp, _source_file string"
)

COLUMN_NOTES = "table_name string, column_name string, comment string"

LANDING = {
    "games": (GAMES, ("game_id", "season", "week", "home_team", "away_team")),
    "plays": (PLAYS, ("game_id", "play_id", "season", "week")),
    "rosters": (ROSTERS, ("season", "team", "week")),
    "teams": (TEAMS, ("season", "team")),
    "rating_weeks": (RATING_WEEKS, ("team", "season", "week")),
    "rating_games": (RATING_GAMES, ("game_id",)),
    "odds_feed": (ODDS_FEED, ("id", "home_team", "away_team")),
    "pick_log": (PICK_LOG, ("prediction_id", "game_id")),
    "column_notes": (COLUMN_NOTES, ("table_name",)),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(LANDING[name][0])
