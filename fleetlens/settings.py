"""Parameters of the trip analytics jobs.

Every literal a job depends on lives here, so callers can change the study
period, the service area or a pricing rule without touching job code.  The
defaults describe the January 2019 study: one borough as the service area, the
last January week held out for validation and 1 February forecast.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime


@dataclass(frozen=True)
class Settings:
    # Service area: zones whose borough, lower-cased, equals this name.
    area: str = "kingsbay"

    # Study period of the trip feeds, [start, end).
    period_start: datetime = datetime(2019, 1, 1)
    period_end: datetime = datetime(2019, 2, 1)
    # Validation is [cutoff, period_end); training is before the cutoff.
    validation_cutoff: datetime = datetime(2019, 1, 25)
    # The day that is forecast, and the hour the fleet is placed for.
    forecast_day: date = date(2019, 2, 1)
    dispatch_hour: int = 12
    # Hourly weather is expected over [weather_start, weather_last] inclusive.
    weather_start: datetime = datetime(2019, 1, 1)
    weather_last: datetime = datetime(2019, 2, 1, 23)
    holidays: tuple[date, ...] = (date(2019, 1, 1), date(2019, 1, 21))

    # Trip cleaning limits.
    max_duration_min: float = 180.0
    max_fare: float = 500.0
    max_total: float = 1000.0
    # Fare-model training keeps totals in (0, max_training_total].
    max_training_total: float = 300.0

    # Seed of every seeded draw (fare sample, random bases, k-means starts).
    seed: int = 20260619

    # Origin-destination estimates.
    min_od_samples: int = 3
    detour_factor: float = 1.3
    min_distance_miles: float = 0.5
    min_duration_min: float = 2.0
    default_speed_mph: float = 12.0
    speed_range_mph: tuple[float, float] = (3.0, 45.0)
    feet_per_mile: float = 5280.0

    # Weather units: missing visibility in metres, and metres per mile.
    default_visibility_m: float = 16093.44
    metres_per_mile: float = 1609.344

    # Pricing rules.
    base_fare: float = 2.75
    cost_per_mile: float = 1.15
    cost_per_minute: float = 0.18
    min_profit_rate: float = 0.15
    taxi_discount: float = 0.08
    shared_ride_factor: float = 0.90
    shared_ride_flag: int = 1
    floor_guard: float = 0.95
    min_reference_fare: float = 2.5
    fare_sample_size: int = 120_000
    fare_holdout_share: float = 0.20

    # Fleet allocation: floors of the zone economics and the fleet sizes.
    min_avg_profit: float = 0.5
    min_avg_revenue: float = 1.0
    min_service_minutes: float = 3.0
    fleet_sizes: tuple[int, ...] = (50, 100, 200)
    sensitivity_fleet_sizes: tuple[int, ...] = (25, 50, 75, 100, 150, 200, 250)
    headline_fleet_size: int = 100

    # Pricing what-if grid.
    sensitivity_profit_rates: tuple[float, ...] = (0.1, 0.15, 0.2)
    sensitivity_discounts: tuple[float, ...] = (0.05, 0.08, 0.12)

    # Base location.
    n_bases: int = 3
    min_weight_profit: float = 0.1
    kmeans_starts: int = 10

    # Demand model: "gbt" (boosted trees) or "poisson_glm"; model sizes.
    demand_model_kind: str = "gbt"
    demand_model_iterations: int = 160
    fare_model_iterations: int = 180
    model_max_depth: int = 5
    model_step_size: float = 0.06

    # Blend weights searched: 0, 0.1, ..., 1.0.
    blend_steps: int = 10

    @property
    def forecast_start(self) -> datetime:
        return datetime(self.forecast_day.year, self.forecast_day.month, self.forecast_day.day)

    @property
    def dispatch_time(self) -> datetime:
        return self.forecast_start.replace(hour=self.dispatch_hour)


DEFAULT = Settings()
