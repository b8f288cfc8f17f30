"""Reports over the prediction, grade and root-cause logs, and team rating tables.

Top-k reports rank within each league with `row_number` and a full tie-break, so Spark can use a
per-partition group limit instead of sorting whole logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridcast.config import COUNTED_GAME_TYPES
from gridcast.functions.columns import round_to, wall_clock
from gridcast.operators import features as feat
from gridcast.operators import grading as gr
from gridcast.operators.rca import MISS_CAUSES


def latest_picks(predictions: DataFrame, model_id: str = gr.DEFAULT_MODEL) -> DataFrame:
    """The pick board: newest row per game of one model (`predicted_at`, then `ingested_at`)."""
    return gr.latest_per_game(predictions, model_id)


def period_counts(predictions: DataFrame) -> DataFrame:
    """Prediction rows per `(league_id, season, week)`, newest first, flagging each league's latest week."""
    counts = predictions.groupBy("league_id", "season", "week").agg(F.count(F.lit(1)).alias("rows"))
    latest = F.max(F.struct("season", "week")).over(Window.partitionBy("league_id"))
    return counts.withColumn("is_latest", F.struct("season", "week") == latest).orderBy(
        "league_id", F.desc("season"), F.desc("week")
    )


def high_confidence_picks(board: DataFrame, threshold: float = 0.55, top: int = 8) -> DataFrame:
    """Board rows with either confidence at or above `threshold`, the `top` best per league."""
    hc = board.where((F.col("spread_confidence") >= threshold) | (F.col("total_confidence") >= threshold))
    w = Window.partitionBy("league_id").orderBy(
        F.desc_nulls_last("spread_confidence"), F.desc_nulls_last("total_confidence"), "game_id"
    )
    return hc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)


def pick_board_summary(board: DataFrame, default_threshold: float = 0.55) -> DataFrame:
    """Board games and picks at or above the stored threshold, per league."""
    t = F.coalesce(F.col("pick_threshold"), F.lit(default_threshold))
    sp = F.coalesce(F.col("spread_confidence") >= t, F.lit(False))
    tp = F.coalesce(F.col("total_confidence") >= t, F.lit(False))
    return board.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(sp).alias("spread_picks"),
        F.count_if(tp).alias("total_picks"),
        F.count_if(sp | tp).alias("highlighted"),
    )


def model_leaderboard(grades: DataFrame, threshold: float = 0.55) -> DataFrame:
    """Per model, without spread pushes: games, accuracies (3 dp), high-confidence hits and rate."""
    g = grades.where(~F.coalesce(F.col("spread_push"), F.lit(False)))
    hc = F.col("spread_confidence") >= threshold
    agg = g.groupBy(gr.model_of().alias("model_id")).agg(
        F.count(F.lit(1)).alias("games"),
        round_to(F.try_divide(F.count_if("spread_correct"), F.count("spread_correct")), 3).alias("spread_accuracy"),
        round_to(F.try_divide(F.count_if("total_correct"), F.count("total_correct")), 3).alias("total_accuracy"),
        F.count_if(hc & F.col("spread_correct")).alias("hc_hits"),
        F.count_if(hc & F.col("spread_correct").isNotNull()).alias("hc_games"),
    ).withColumn("hc_rate", round_to(F.try_divide(F.col("hc_hits"), F.col("hc_games")), 3))
    # One row per model, so this unpartitioned window sorts a handful of rows.
    w = Window.orderBy(F.desc_nulls_last("spread_accuracy"), F.desc("games"), "model_id")
    return agg.withColumn("rank", F.row_number().over(w))


PICK_DIMENSIONS = (
    "game_id", "season", "week", "gameday", "away_abbr", "home_abbr", "spread_pick", "total_pick",
    "actual_winner", "game_type",
)


def pick_metrics(grades: DataFrame, dims: Sequence[str] = ("season", "week"), where: Column | None = None) -> DataFrame:
    """Five pick measures of graded counted games grouped by any of `PICK_DIMENSIONS`."""
    bad = [d for d in dims if d not in PICK_DIMENSIONS]
    if bad:
        raise ValueError(f"unknown dimensions: {', '.join(bad)}")
    g = grades.where(F.col("game_type").isin(list(COUNTED_GAME_TYPES)))
    if where is not None:
        g = g.where(where)
    return g.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("spread_correct").alias("ats_wins"),
        (F.lit(100.0) * F.try_divide(F.count_if("spread_correct"), F.count("spread_correct"))).alias("ats_pct"),
        F.count_if("total_correct").alias("ou_wins"),
        (F.lit(100.0) * F.try_divide(F.count_if("total_correct"), F.count("total_correct"))).alias("ou_pct"),
    )


def best_weeks(grades: DataFrame, top: int = 10) -> DataFrame:
    """The best regular-season weeks by over/under accuracy, ties by ATS accuracy then newest."""
    m = pick_metrics(grades, ("season", "week"), F.col("game_type") == "REG")
    w = Window.orderBy(F.desc_nulls_last("ou_pct"), F.desc_nulls_last("ats_pct"), F.desc("season"), F.desc("week"))
    return m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "rank", "season", "week", "ou_pct", "ats_pct"
    )


def cause_summary(rca: DataFrame, regular_only: bool = False) -> DataFrame:
    """Missed predictions per primary cause, most first."""
    r = rca.where(F.col("game_type") == "REG") if regular_only else rca
    return r.groupBy("primary_cause").agg(F.count(F.lit(1)).alias("misses")).orderBy(F.desc("misses"), "primary_cause")


def cause_by_week(rca: DataFrame) -> DataFrame:
    """Misses per `(season, week)` with one column per primary cause (zeros filled)."""
    p = rca.groupBy("season", "week").pivot("primary_cause", list(MISS_CAUSES)).agg(F.count(F.lit(1)))
    return p.fillna(0, subset=list(MISS_CAUSES)).orderBy("season", "week")


def missed_picks(missed: DataFrame, seasons: DataFrame, week: int | None = None, team: str | None = None) -> DataFrame:
    """Missed spread picks of the chosen `(league_id, season)` rows, highest confidence first."""
    m = missed.where(F.col("miss_types").contains("spread")).join(seasons, ["league_id", "season"], "left_semi")
    if week is not None:
        m = m.where(F.col("week") == week)
    if team is not None:
        m = m.where((F.col("away_abbr") == team) | (F.col("home_abbr") == team))
    return m.orderBy(F.desc_nulls_last("spread_confidence"), "grade_id")


def game_detail(rca: DataFrame, game_ids: DataFrame | None = None) -> DataFrame:
    """Newest root-cause row per game (of the chosen games)."""
    r = rca if game_ids is None else rca.join(game_ids.select("game_id"), "game_id", "left_semi")
    w = Window.partitionBy("game_id").orderBy(F.desc("analyzed_at"), F.desc("rca_id"))
    return r.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def turnover_misses(missed: DataFrame, signals: DataFrame, minimum: int = 3) -> DataFrame:
    """Missed picks of games in which a side committed `minimum` or more turnovers."""
    j = missed.join(signals.select("game_id", "game_home_turnovers", "game_away_turnovers"), "game_id")
    return j.where((F.col("game_home_turnovers") >= minimum) | (F.col("game_away_turnovers") >= minimum))


def miss_type_counts(missed: DataFrame) -> DataFrame:
    return missed.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("misses"),
        F.count_if(F.col("miss_types").contains("spread")).alias("spread_misses"),
        F.count_if(F.col("miss_types").contains("total")).alias("total_misses"),
    )


def stage_comparison(missed_with_stages: DataFrame) -> DataFrame:
    """Five `(stage, away, home)` rows per miss whose prediction stored its stages."""

    def stage(name: str, away: str, home: str) -> Column:
        return F.struct(F.lit(name).alias("stage"), F.col(away).alias("away"), F.col(home).alias("home"))

    stored = missed_with_stages.where(F.col("pbp_proj_home").isNotNull() | F.col("pbp_proj_away").isNotNull())
    return stored.select(
        "grade_id",
        F.inline(F.array(
            stage("PBP", "pbp_proj_away", "pbp_proj_home"),
            stage("nfelo", "nfelo_proj_away", "nfelo_proj_home"),
            stage("Market", "market_proj_away", "market_proj_home"),
            stage("Sim", "proj_away_score", "proj_home_score"),
            stage("Actual", "actual_away_score", "actual_home_score"),
        )),
    )


def team_scoring(results: DataFrame, weeks: DataFrame | Sequence[int], season: int | None = None) -> DataFrame:
    """Games and mean points for and against per team over the chosen weeks.

    `weeks` is either a list of week numbers of `season` (it must not be empty) or a DataFrame of
    `(league_id, season, week)` rows.
    """
    if not isinstance(weeks, DataFrame):
        if not weeks:
            raise ValueError("team_scoring needs at least one week")
        r = results.where((F.col("season") == season) & F.col("week").isin(list(weeks)))
    else:
        r = results.join(weeks.select("league_id", "season", "week"), ["league_id", "season", "week"], "left_semi")
    tg = feat.team_games(r)
    return tg.groupBy("league_id", "team").agg(
        F.count(F.lit(1)).alias("games"), F.avg("points_for").alias("pf"), F.avg("points_against").alias("pa")
    )


def net_ratings(scoring: DataFrame) -> DataFrame:
    """Points relative to the unweighted league mean: offence up is good, defence allowed less is good."""
    league = Window.partitionBy("league_id")
    return scoring.select(
        "league_id", "team",
        # Nine places first: the last digits of a mean depend on the order of summation and would decide ties.
        round_to(round_to(F.col("pf") - F.avg("pf").over(league), 9), 2).alias("net_offensive"),
        round_to(round_to(F.avg("pa").over(league) - F.col("pa"), 9), 2).alias("net_defensive"),
    )


def recent_loaded_weeks(loaded: DataFrame, count: int = 4) -> DataFrame:
    """The `count` greatest loaded weeks of each league's latest season."""
    latest = loaded.groupBy("league_id").agg(F.max("season").alias("season"))
    w = Window.partitionBy("league_id").orderBy(F.desc("week"))
    return (
        loaded.join(latest, ["league_id", "season"], "left_semi")
        .withColumn("_r", F.dense_rank().over(w))
        .where(F.col("_r") <= count)
        .select("league_id", "season", "week")
    )


def top_teams(ratings: DataFrame, top: int = 5) -> DataFrame:
    """Top offences and defences per league by net rating, ties by team code."""

    def best(kind: str, col: str) -> DataFrame:
        w = Window.partitionBy("league_id").orderBy(F.desc_nulls_last(col), "team")
        return ratings.select(
            "league_id", F.lit(kind).alias("kind"), F.row_number().over(w).alias("rank"), "team", F.col(col).alias("value")
        ).where(F.col("rank") <= top)

    return best("offense", "net_offensive").unionByName(best("defense", "net_defensive"))


EM_DASH = "—"


def localize_timestamp(text: Column, zone: str = "America/Los_Angeles", eastern: str = "America/New_York") -> Column:
    """Mixed-format time text as local `yyyy-MM-dd_HH_mm` in `zone`.

    A bare date is local midnight; `yyyy-MM-dd HH:mm` is Eastern time; a `Z` or offset is honoured;
    any other value without a zone is already local. Blank or NULL gives an em dash; text that is
    not a time is returned unchanged.
    """
    s = F.trim(text)
    fmt = "yyyy-MM-dd_HH_mm"
    written = s.try_cast("timestamp_ntz")
    is_date = s.rlike(r"^\d{4}-\d{2}-\d{2}$")
    is_eastern = s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$")
    has_zone = s.rlike(r"(Z|[+-]\d{2}:?\d{2})$") & s.rlike(r"^\d{4}-\d{2}-\d{2}[T ]")
    local = (
        F.when(is_date, written)
        .when(is_eastern, F.convert_timezone(F.lit(eastern), F.lit(zone), written))
        .when(has_zone, wall_clock(s.try_cast("timestamp"), zone))
        .otherwise(written)
    )
    return F.when(s.isNull() | (s == ""), F.lit(EM_DASH)).otherwise(F.coalesce(F.date_format(local, fmt), text))


def confidence_calibration(grades: DataFrame, width: float = 0.05) -> DataFrame:
    """Hit rate of graded picks per model, market and confidence bucket of `width`.

    A well-calibrated model hits about as often as its confidence says; buckets are labelled by
    their lower edge. Pushes and missing picks are left out.
    """
    step = round(width * 10000)

    def market(name: str, correct: str, conf: str) -> DataFrame:
        g = grades.where(F.col(correct).isNotNull() & F.col(conf).isNotNull())
        return g.select(
            gr.model_of().alias("model_id"),
            F.lit(name).alias("market"),
            (F.floor(F.rint(F.col(conf) * 10000) / step) * step / 10000).alias("bucket"),
            F.col(conf).alias("confidence"),
            F.col(correct).alias("correct"),
        )

    both = market("spread", "spread_correct", "spread_confidence").unionByName(
        market("total", "total_correct", "total_confidence")
    )
    return both.groupBy("model_id", "market", "bucket").agg(
        F.count(F.lit(1)).alias("picks"),
        F.count_if("correct").alias("hits"),
        (F.count_if("correct") / F.count(F.lit(1))).alias("hit_rate"),
        F.avg("confidence").alias("mean_confidence"),
    )


def pick_returns(grades: DataFrame, schedule: DataFrame, threshold: float = 0.55) -> DataFrame:
    """What one unit on every graded pick earned at the schedule's closing prices.

    Per league, season, model, market and whether the pick was confident. American odds: +150 earns 1.5 and
    -200 earns 0.5 for a unit. A push returns the stake. Picks without a result or a valid price are no bets.
    """
    prices = ["home_spread_odds", "away_spread_odds", "over_odds", "under_odds"]
    g = grades.drop("season").join(schedule.select("game_id", "season", *prices), "game_id")

    def bet(market: str, side: Column, sides: dict[str, str]) -> Column:
        price = F.coalesce(*[F.when(side == name, F.col(odds)) for name, odds in sides.items()])
        return F.struct(
            F.lit(market).alias("market"),
            F.coalesce(F.col(f"{market}_confidence") >= threshold, F.lit(False)).alias("confident"),
            F.when(F.col(f"{market}_push"), "push").when(F.col(f"{market}_correct"), "win").when(~F.col(f"{market}_correct"), "loss").alias("result"),
            F.when(F.abs(price) >= 100, price).alias("price"),
        )

    spread = bet("spread", F.col("spread_side"), {"home": "home_spread_odds", "away": "away_spread_odds"})
    total = bet("total", F.lower("total_pick"), {"over": "over_odds", "under": "under_odds"})
    bets = g.select("league_id", "season", gr.model_of().alias("model_id"), F.inline(F.array(spread, total)))
    bets = bets.where("result is not null and price is not null and not isnan(price)")
    won = F.when(F.col("price") > 0, F.col("price") / 100).otherwise(-100 / F.col("price"))
    earned = F.when(F.col("result") == "win", won).when(F.col("result") == "loss", -1.0).otherwise(0.0)
    return bets.groupBy("league_id", "season", "model_id", "market", "confident").agg(
        F.count("*").alias("bets"),
        *[F.count_if(F.col("result") == r).alias(name) for r, name in (("win", "wins"), ("loss", "losses"), ("push", "pushes"))],
        F.sum(earned).alias("profit"),
        F.avg(earned).alias("roi"),
    )
