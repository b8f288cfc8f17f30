"""Model and pipeline parameters with their standard values."""

from __future__ import annotations

from dataclasses import dataclass, field

# Game types that count as real games: regular season and the four playoff rounds.
COUNTED_GAME_TYPES = ("REG", "WC", "DIV", "CON", "SB")

# Relocated franchises: old code -> current code.
RELOCATED_CODES = {"OAK": "LV", "STL": "LA", "SD": "LAC"}

# Bookmakers tried in this order after the preferred one (compared case-insensitively).
BOOKMAKER_PRIORITY = ("draftkings", "fanduel", "betmgm", "caesars", "pointsbetus")

# Ensemble weight of each model family.
ENSEMBLE_WEIGHTS = {
    "monte_carlo": 0.30,
    "epa_margin": 0.15,
    "line_relative": 0.15,
    "poisson": 0.10,
    "elo": 0.10,
    "shrinkage_profile": 0.10,
    "situational_total": 0.10,
}

MODEL_IDS = (
    "monte_carlo",
    "poisson",
    "elo",
    "epa_margin",
    "line_relative",
    "shrinkage_profile",
    "situational_total",
    "ensemble",
)

SEASON_RANGE = (1999, 2030)


@dataclass(frozen=True)
class SimulationConfig:
    """Parameters of the scoring-profile models and of the Monte Carlo draws."""

    home_field_advantage: float = 2.5
    market_blend: float = 0.35
    nfelo_blend: float = 0.30
    pick_threshold: float = 0.55
    n_simulations: int = 10_000
    random_seed: int = 42
    unknown_mean: float = 22.5
    unknown_std: float = 10.0
    std_floor: float = 6.0
    default_total: float = 45.0
    rating_points_per_margin: float = 18.5


@dataclass(frozen=True)
class EloConfig:
    initial_rating: float = 1500.0
    k_factor: float = 20.0
    home_advantage: float = 48.0
    points_per_margin: float = 25.0
    base_total: float = 44.0


@dataclass(frozen=True)
class LogisticConfig:
    learning_rate: float = 0.1
    epochs: int = 400
    l2: float = 0.01
    min_rows: int = 20
    logit_clip: float = 30.0


@dataclass(frozen=True)
class ModelConfig:
    simulation: SimulationConfig = field(default_factory=SimulationConfig)
    elo: EloConfig = field(default_factory=EloConfig)
    logistic: LogisticConfig = field(default_factory=LogisticConfig)
    margin_std: float = 10.0
    total_std: float = 10.0
    epa_points_per_play: float = 7.0
    shrinkage_prior_games: int = 4
