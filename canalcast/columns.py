"""Column names and types of the published daily tables.

Column names are the published (Dutch) format of the site documents, so they
stay as they are: *datum* date, *neerslag* precipitation, *peil* water level,
*afvoer* discharge, *gem* mean, *metingen* samples, *notities* notes.
"""

from __future__ import annotations

from pyspark.sql import types as T

SITE_DAY = ["site_id", "datum"]

# Provider daily weather fields and the published columns they become, in
# published order (sunshine is converted from seconds to hours on the way).
WEATHER_FIELDS = [
    ("precipitation_sum", "neerslag_mm"),
    ("precipitation_hours", "neerslag_uren"),
    ("rain_sum", "regen_mm"),
    ("snowfall_sum", "sneeuw_cm"),
    ("showers_sum", "buien_mm"),
    ("temperature_2m_max", "temp_max_c"),
    ("temperature_2m_min", "temp_min_c"),
    ("temperature_2m_mean", "temp_gemiddeld_c"),
    ("windspeed_10m_max", "windsnelheid_max_kmh"),
    ("winddirection_10m_dominant", "windrichting_graden"),
    ("uv_index_max", "uv_index_max"),
    ("sunshine_duration", "zonneschijn_uur"),
    ("cloudcover_mean", "bewolking_pct"),
]
WEATHER_COLUMNS = [c for _, c in WEATHER_FIELDS]

# Provider forecast fields, in the order the forecast records publish them.
FORECAST_FIELDS = [
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "precipitation_sum",
    "precipitation_probability_max",
    "windspeed_10m_max",
    "winddirection_10m_dominant",
    "uv_index_max",
    "sunshine_duration",
    "cloudcover_mean",
    "weathercode",
]
FORECAST_COLUMNS = [
    "temp_max_c",
    "temp_min_c",
    "temp_gemiddeld_c",
    "neerslag_mm",
    "neerslag_kans_pct",
    "windsnelheid_max_kmh",
    "windrichting_naam",
    "uv_index_max",
    "zonneschijn_uur",
    "bewolking_pct",
    "weathercode",
]

PEAK_COLUMN = "neerslag_max_mm_per_uur"

# Gauge series prefixes and whether a daily minimum can be published for them.
GAUGE_PREFIXES = ["kanaal_afvoer", "kanaal_peil", "opw_peil", "afw_peil"]
GAUGE_COLUMNS = [
    "kanaal_afvoer_gem",
    "kanaal_afvoer_max",
    "kanaal_afvoer_min",
    "kanaal_peil_gem",
    "kanaal_peil_max",
    "opw_peil_gem",
    "opw_peil_max",
    "afw_peil_gem",
    "afw_peil_max",
]

ROLLING_COLUMNS = ["neerslag_24u_mm", "neerslag_48u_mm", "neerslag_72u_mm"]

# The 15 sample columns after the date, in the fixed order of the sample file.
SAMPLE_COLUMNS = [
    "ss_watertemp_c",
    "ss_ecoli",
    "ss_enterococcen",
    "cyano_observatie",
    "cyano_microcystins",
    "ref1_watertemp_c",
    "ref1_ecoli",
    "ref1_enterococcen",
    "ref2_watertemp_c",
    "ref2_ecoli",
    "ref2_enterococcen",
    "ref3_watertemp_c",
    "ref3_ecoli",
    "ref3_enterococcen",
    "notities",
]
SAMPLE_FILE_COLUMNS = ["datum"] + SAMPLE_COLUMNS
SAMPLE_NUMERIC = [c for c in SAMPLE_COLUMNS if c not in ("cyano_observatie", "notities")]

# Daily rows before trailing sums and samples (what one run adds).
NEW_DAY_COLUMNS = SITE_DAY + WEATHER_COLUMNS + [PEAK_COLUMN] + GAUGE_COLUMNS
# Stored history rows: new-day columns plus the overlaid sample columns.
STORED_COLUMNS = NEW_DAY_COLUMNS + SAMPLE_COLUMNS
# Published daily rows.
PUBLISHED_COLUMNS = (
    NEW_DAY_COLUMNS + ROLLING_COLUMNS + SAMPLE_COLUMNS + ["windrichting_naam"]
)

STRING_COLUMNS = {"notities", "windrichting_naam"}
INT_COLUMNS = {"cyano_observatie", "weathercode"}


def column_type(name: str) -> T.DataType:
    """Spark type of a published column."""
    if name == "site_id":
        return T.LongType()
    if name == "datum":
        return T.DateType()
    if name in STRING_COLUMNS:
        return T.StringType()
    if name in INT_COLUMNS:
        return T.IntegerType()
    return T.DoubleType()


def typed_null(name: str):
    """A null literal with the published type of ``name``."""
    from pyspark.sql import functions as F

    return F.lit(None).cast(column_type(name)).alias(name)
