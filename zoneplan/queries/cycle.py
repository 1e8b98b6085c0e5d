"""Dates and parameters for one planning cycle: July 2024 targets and the September allocation."""

from dataclasses import replace
from datetime import date, datetime

from zoneplan.operators.feature_sets import FeatureSetSpec
from zoneplan.operators.utilisation import Holiday
from zoneplan.periods import DateRange
from zoneplan.plans.allocation import AllocationRules
from zoneplan.plans.demand import DemandRules
from zoneplan.plans.equations import HistoryPeriod
from zoneplan.plans.targets import TargetRules

AS_OF = date(2024, 7, 23)
PREVIOUS_AS_OF = date(2024, 6, 23)
COUNTRIES = ("Ulmareth", "Karvessa", "Quorland")
AGENCIES = ("FLEET_A", "FLEET_B")

# Features and model.
PREDICTION = FeatureSetSpec.for_prediction(AS_OF)
PREVIOUS_PREDICTION = FeatureSetSpec.for_prediction(PREVIOUS_AS_OF)
VALIDATION = FeatureSetSpec.for_validation(date(2024, 6, 1))
TRAINING = FeatureSetSpec.for_training(
    orders_from=date(2023, 8, 1),
    label_dates=DateRange(date(2023, 12, 1), date(2024, 5, 30)),
)
TUNING_MONTHS = tuple(date(2024, month, 1) for month in (3, 4, 5))
BACKFILL_MONTHS = tuple(date(2024, month, 1) for month in range(2, 10))
TRAINING_TABLE_BUILT_AT = datetime(2024, 5, 1, 12)

# Utilisation equations.
HOLIDAYS = (Holiday("Karvessa", DateRange(date(2024, 3, 10), date(2024, 4, 10))),)
LONG_HISTORY = HistoryPeriod(DateRange(date(2023, 9, 1), date(2024, 5, 30)), HOLIDAYS)
RECENT_HISTORY = HistoryPeriod(DateRange.months_before(AS_OF, 2), HOLIDAYS)
HOLDOUT_DATES = DateRange.months_before(AS_OF, 1)
WHAT_IF_MINUTES = tuple(range(20, 61, 5))

# Throughput targets.
TARGETS = TargetRules(AS_OF, COUNTRIES)
PREVIOUS_TARGETS = TargetRules(PREVIOUS_AS_OF, COUNTRIES)
BACKTEST_DATES = DateRange(date(2024, 8, 1), date(2024, 8, 31))

# Rider demand and allocation. A rider works 28 percent of the week's 168 hours.
DEMAND = DemandRules(
    DateRange(date(2024, 9, 1), date(2024, 9, 15)), AGENCIES, fleet_size=378
)
SINGLE_AGENCY_DEMAND = DemandRules(
    DateRange(date(2024, 9, 1), date(2024, 9, 7)), ("FLEET_A",), fleet_size=323
)
ALLOCATION = AllocationRules(AGENCIES, hours_per_rider=47.04)
LOTTERY = replace(ALLOCATION, seed=20240915)
FLEET_WEEK = DateRange(date(2024, 9, 8), date(2024, 9, 14))
