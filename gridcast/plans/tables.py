"""The standard derived tables of one landing folder, built lazily and shared between queries.

A `Lake` reads each landing table once with its declared schema and derives the typed tables the
operators use (schedule, plays, odds, profiles, ...). Nothing is collected; every attribute is a
lazy DataFrame, so a query only pays for the tables its plan touches.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import COUNTED_GAME_TYPES, ModelConfig
from gridcast.operators import calendar as cal
from gridcast.operators import features as feat
from gridcast.operators import odds as od
from gridcast.operators.models import ModelInputs
from gridcast.session import stored
from gridcast.sources import ingest
from gridcast.sources.landing import read_landing

# Fixed run time stamped on ingested rows by the standard runs, so that reruns give equal tables.
RUN_TIME = datetime(2026, 11, 25, 13, 0, tzinfo=timezone.utc)


class Lake:
    """Lazy landing and derived tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str, config: ModelConfig | None = None):
        self.spark = spark
        self.folder = folder
        self.config = config or ModelConfig()

    def raw(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.folder, name)

    # --- ingested tables -----------------------------------------------------------------------
    @cached_property
    def games_raw(self) -> DataFrame:
        return self.raw("games")

    @cached_property
    def schedule(self) -> DataFrame:
        """Counted games, one row per game_id (the schedule every model and grade reads).

        One row per game is a small fraction of the play table, and nearly every run reads it, so
        it is kept once computed.
        """
        return stored(ingest.ingest_schedule(self.games_raw, None, COUNTED_GAME_TYPES, RUN_TIME))

    @cached_property
    def schedule_all_types(self) -> DataFrame:
        return ingest.ingest_schedule(self.games_raw, None, (), RUN_TIME)

    @cached_property
    def plays(self) -> DataFrame:
        """Loaded plays with every stored column; the scan reads those that a query uses."""
        return ingest.load_plays(self.raw("plays"), self.schedule, None, False, RUN_TIME)

    @cached_property
    def ratings(self) -> DataFrame:
        """Normalized weekly ratings with file order kept (for "last in input order")."""
        return ingest.ingest_ratings(self.raw("rating_weeks"), keep_file_order=True)

    @cached_property
    def rating_games(self) -> DataFrame:
        return ingest.ingest_rating_games(self.raw("rating_games"), None)

    @cached_property
    def teams_clean(self) -> DataFrame:
        from gridcast.operators.layers import silver_teams

        return silver_teams(self.raw("teams"))

    @cached_property
    def games_clean(self) -> DataFrame:
        from gridcast.operators.layers import silver_games

        return silver_games(self.games_raw)

    @cached_property
    def feed(self) -> DataFrame:
        return self.raw("odds_feed")

    @cached_property
    def pick_log(self) -> DataFrame:
        return self.raw("pick_log").drop("_file_path", "_row_index")

    # --- odds ----------------------------------------------------------------------------------
    @cached_property
    def odds(self) -> DataFrame:
        return od.closing_odds(self.schedule)

    @cached_property
    def name_map(self) -> DataFrame:
        return od.team_name_map(self.teams_clean)

    @cached_property
    def matched_feed(self) -> DataFrame:
        return od.match_feed_games(self.feed, self.schedule, self.name_map)

    @cached_property
    def feed_odds(self) -> DataFrame:
        """Latest feed odds, one row per game; kept because gates, gaps and upserts all read it."""
        return stored(od.flatten_feed_odds(self.matched_feed, self.schedule))

    # --- features ------------------------------------------------------------------------------
    # The feature tables below are aggregates (one row per game, or per team and season), orders of
    # magnitude smaller than the play table they summarise. They are materialized once so that the
    # model families, the ensemble and the reports that share them do not rescan the plays.
    @cached_property
    def season_results(self) -> DataFrame:
        """Per game and season of its plays: teams and maximum running scores (NULLs kept)."""
        return stored(feat.game_results(self.plays, ("game_id", "season"), drop_unscored=False))

    @cached_property
    def results(self) -> DataFrame:
        return stored(feat.roll_up_results(self.season_results))

    @cached_property
    def profiles(self) -> DataFrame:
        return stored(feat.scoring_profiles(self.results))

    @cached_property
    def epa(self) -> DataFrame:
        return stored(feat.epa_profiles(self.plays))

    @cached_property
    def elo(self) -> DataFrame:
        return stored(feat.elo_ratings(self.games_clean, self.config.elo))

    @cached_property
    def weights(self) -> DataFrame:
        return stored(feat.logistic_fit(feat.line_training_set(self.results, self.odds), self.config.logistic))

    @cached_property
    def situational(self) -> DataFrame:
        return feat.situational_adjustment(self.schedule)

    @cached_property
    def slate(self) -> DataFrame:
        """Each league's upcoming week of its current season, with `profile_season` = prior season."""
        s = cal.week_slate(self.odds, self.schedule)
        return stored(s.withColumn("profile_season", F.col("season") - 1))

    def snapshot_for(self, slate: DataFrame) -> DataFrame:
        return feat.ratings_snapshot(self.ratings, slate.select("league_id", "season", "week").distinct())

    @cached_property
    def slate_snapshot(self) -> DataFrame:
        return stored(self.snapshot_for(self.slate))

    def model_inputs(self, slate: DataFrame | None = None) -> ModelInputs:
        return LakeInputs(self, self.slate if slate is None else slate, slate is None)



class LakeInputs(ModelInputs):
    """Model inputs that build a feature of the lake when a model first asks for it."""

    def __init__(self, lake: Lake, slate: DataFrame, upcoming: bool) -> None:
        self.lake, self.slate, self.upcoming, self.config = lake, slate, upcoming, lake.config

    profiles = cached_property(lambda self: self.lake.profiles)
    epa = cached_property(lambda self: self.lake.epa)
    elo = cached_property(lambda self: self.lake.elo)
    weights = cached_property(lambda self: self.lake.weights)
    rating_games = cached_property(lambda self: self.lake.rating_games)
    situational = cached_property(lambda self: self.lake.situational)

    @cached_property
    def snapshot(self) -> DataFrame:
        return self.lake.slate_snapshot if self.upcoming else self.lake.snapshot_for(self.slate)
