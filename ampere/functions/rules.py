"""Segment rules and report thresholds, kept as data so callers can override them."""

from __future__ import annotations

# Business period bands per segment (profile_segment): name, [start, end) hour, weight.
# A band with start > end wraps past midnight; "weekend" means Saturday and Sunday.
PERIOD_BANDS = {
    "RES_SOLAR": [
        ("morning_high", 6, 9, 0.1), ("solar_ramp_down", 9, 12, 0.1), ("midday_low", 10, 14, 0.15),
        ("duck_curve_critical", 14, 18, 0.35), ("evening_peak", 17, 21, 0.25), ("night_baseload", 21, 6, 0.05),
    ],
    "RES_NONSOLAR": [
        ("morning_consumption", 6, 10, 0.1), ("midday_steady", 10, 14, 0.05), ("afternoon_build", 14, 17, 0.2),
        ("evening_super_peak", 17, 21, 0.6), ("night_baseload", 21, 6, 0.05),
    ],
    "MEDCI_SOLAR": [
        ("business_morning", 7, 10, 0.2), ("business_solar_peak", 10, 14, 0.3), ("business_afternoon", 14, 17, 0.3),
        ("business_evening", 17, 19, 0.15), ("off_hours", 19, 7, 0.05),
    ],
    "MEDCI_NONSOLAR": [
        ("business_hours", 8, 18, 0.6), ("morning_transition", 6, 8, 0.15), ("evening_transition", 18, 20, 0.15),
        ("off_hours", 20, 6, 0.05), ("weekend", None, None, 0.05),
    ],
    "SMLCOM_SOLAR": [
        ("business_morning", 8, 11, 0.2), ("business_solar_peak", 11, 15, 0.3), ("business_afternoon", 15, 17, 0.3),
        ("business_end", 17, 18, 0.15), ("off_hours", 18, 8, 0.05),
    ],
    "SMLCOM_NONSOLAR": [
        ("business_hours", 8, 17, 0.6), ("morning_transition", 7, 8, 0.15), ("evening_transition", 17, 19, 0.15),
        ("off_hours", 19, 7, 0.05), ("weekend", None, None, 0.05),
    ],
}

def period_weights(segment: str) -> dict[str, float]:
    """Weight of each business period when versions are compared: weekends count with the off hours."""
    weights = {name: weight for name, _, _, weight in PERIOD_BANDS[segment]}
    if "weekend" in weights:
        weights["off_hours"] += weights.pop("weekend")
    return weights


COMMERCIAL_PROFILES = ("MEDCI", "SMLCOM")
TRANSITION_THRESHOLD = 20000.0

# Performance tiers: upper bounds of Excellent, Good, Acceptable for solar and other series.
TIER_BOUNDS = {"solar": (15.0, 25.0, 35.0), "other": (10.0, 20.0, 30.0)}
TIER_RECOMMENDATIONS = {
    "Excellent": "Deploy",
    "Good": "Deploy with Monitoring",
    "Acceptable": "Limited Deployment",
    "Needs Improvement": "Do Not Deploy",
}

# Customer type labels by load profile.
CUSTOMER_TYPES = {"RES": "Residential", "MEDCI": "Medium Commercial", "SMLCOM": "Small Commercial"}

# Reporting time periods, tried in order: solar-only periods first, then all series.
SOLAR_TIME_PERIODS = [("Solar Ramp Up", 7, 10), ("Solar Peak", 11, 14), ("Duck Curve", 15, 18), ("Solar Evening Peak", 19, 21)]
COMMON_TIME_PERIODS = [("Morning Peak", 6, 9), ("Midday", 10, 15), ("Evening Peak", 16, 21)]
CRITICAL_PERIODS = ("Duck Curve", "Evening Peak")
