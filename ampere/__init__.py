"""ampere: hourly electricity-demand analytics as Spark DataFrame operators.

The library reconciles preliminary and final meter submissions, repairs them
into dense hourly series, builds calendar, lag, weather and solar features,
selects features, trains boosted-tree load models with Spark MLlib, scores the
next day's 24 hours and reports on accuracy and data quality. Every operator
takes and returns DataFrames and works on any number of series at once.
"""

SERIES_KEYS = ["service_area", "loadprofile", "segment"]
SET_KEYS = ["service_area", "load_profile", "load_segment", "model_version"]
FORECAST_KEYS = ["service_area", "load_profile", "load_segment"]

MEASURES = [
    "lossadjustedload",
    "baseload",
    "loadlal",
    "loadbl",
    "genlal",
    "genbl",
    "metercount",
    "loadmetercount",
    "genmetercount",
]
COUNT_MEASURES = ["metercount", "loadmetercount", "genmetercount"]
TARGET = "lossadjustedload"
