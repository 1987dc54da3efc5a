"""Layout of a Local Climatological Data (LCD) station file.

Every station file is a CSV export with one header row followed by one report
per line.  Its 125 columns are fixed by the publisher and addressed by name
here; only the identity columns and the sixteen hourly measures feed the
analysis.
"""

from __future__ import annotations

# The 125 LCD column names in the publisher's standard order (positions 0 to 124).
LCD_COLUMNS: tuple[str, ...] = (
    "STATION", "DATE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME", "REPORT_TYPE", "SOURCE",
    "HourlyAltimeterSetting", "HourlyDewPointTemperature", "HourlyDryBulbTemperature",
    "HourlyPrecipitation", "HourlyPresentWeatherType", "HourlyPressureChange",
    "HourlyPressureTendency", "HourlyRelativeHumidity", "HourlySkyConditions",
    "HourlySeaLevelPressure", "HourlyStationPressure", "HourlyVisibility",
    "HourlyWetBulbTemperature", "HourlyWindDirection", "HourlyWindGustSpeed", "HourlyWindSpeed",
    "Sunrise", "Sunset",
    "DailyAverageDewPointTemperature", "DailyAverageDryBulbTemperature",
    "DailyAverageRelativeHumidity", "DailyAverageSeaLevelPressure", "DailyAverageStationPressure",
    "DailyAverageWetBulbTemperature", "DailyAverageWindSpeed", "DailyCoolingDegreeDays",
    "DailyDepartureFromNormalAverageTemperature", "DailyHeatingDegreeDays",
    "DailyMaximumDryBulbTemperature", "DailyMinimumDryBulbTemperature", "DailyPeakWindDirection",
    "DailyPeakWindSpeed", "DailyPrecipitation", "DailySnowDepth", "DailySnowfall",
    "DailySustainedWindDirection", "DailySustainedWindSpeed", "DailyWeather",
    "MonthlyAverageRH", "MonthlyDaysWithGT001Precip", "MonthlyDaysWithGT010Precip",
    "MonthlyDaysWithGT32Temp", "MonthlyDaysWithGT90Temp", "MonthlyDaysWithLT0Temp",
    "MonthlyDaysWithLT32Temp", "MonthlyDepartureFromNormalAverageTemperature",
    "MonthlyDepartureFromNormalCoolingDegreeDays", "MonthlyDepartureFromNormalHeatingDegreeDays",
    "MonthlyDepartureFromNormalMaximumTemperature", "MonthlyDepartureFromNormalMinimumTemperature",
    "MonthlyDepartureFromNormalPrecipitation", "MonthlyDewpointTemperature",
    "MonthlyGreatestPrecip", "MonthlyGreatestPrecipDate", "MonthlyGreatestSnowDepth",
    "MonthlyGreatestSnowDepthDate", "MonthlyGreatestSnowfall", "MonthlyGreatestSnowfallDate",
    "MonthlyMaxSeaLevelPressureValue", "MonthlyMaxSeaLevelPressureValueDate",
    "MonthlyMaxSeaLevelPressureValueTime", "MonthlyMaximumTemperature", "MonthlyMeanTemperature",
    "MonthlyMinSeaLevelPressureValue", "MonthlyMinSeaLevelPressureValueDate",
    "MonthlyMinSeaLevelPressureValueTime", "MonthlyMinimumTemperature", "MonthlySeaLevelPressure",
    "MonthlyStationPressure", "MonthlyTotalLiquidPrecipitation", "MonthlyTotalSnowfall",
    "MonthlyWetBulb",
    "AWND", "CDSD", "CLDD", "DSNW", "HDSD", "HTDD", "DYTS", "DYHF",
    "NormalsCoolingDegreeDay", "NormalsHeatingDegreeDay",
    "ShortDurationEndDate005", "ShortDurationEndDate010", "ShortDurationEndDate015",
    "ShortDurationEndDate020", "ShortDurationEndDate030", "ShortDurationEndDate045",
    "ShortDurationEndDate060", "ShortDurationEndDate080", "ShortDurationEndDate100",
    "ShortDurationEndDate120", "ShortDurationEndDate150", "ShortDurationEndDate180",
    "ShortDurationPrecipitationValue005", "ShortDurationPrecipitationValue010",
    "ShortDurationPrecipitationValue015", "ShortDurationPrecipitationValue020",
    "ShortDurationPrecipitationValue030", "ShortDurationPrecipitationValue045",
    "ShortDurationPrecipitationValue060", "ShortDurationPrecipitationValue080",
    "ShortDurationPrecipitationValue100", "ShortDurationPrecipitationValue120",
    "ShortDurationPrecipitationValue150", "ShortDurationPrecipitationValue180",
    "REM", "BackupDirection", "BackupDistance", "BackupDistanceUnit", "BackupElements",
    "BackupElevation", "BackupEquipment", "BackupLatitude", "BackupLongitude", "BackupName",
    "WindEquipmentChangeDate",
)

assert len(LCD_COLUMNS) == 125

# The exact first line of a well-formed export: every name double-quoted, comma-separated.
STANDARD_HEADER: str = ",".join(f'"{name}"' for name in LCD_COLUMNS)

MEASURE_PREFIX = "Hourly"

# The sixteen selectable hourly measures (schema positions 8 to 23).
HOURLY_POSITIONS: tuple[int, ...] = tuple(
    i for i, name in enumerate(LCD_COLUMNS) if name.startswith(MEASURE_PREFIX)
)
HOURLY_COLUMNS: tuple[str, ...] = tuple(LCD_COLUMNS[i] for i in HOURLY_POSITIONS)

DEFAULT_REQUIRED_FIELDS = "WindSpeed, BulbTemperature"


def field_name(column: str) -> str:
    """Measure label used in outputs: the column name without its Hourly prefix."""
    return column.replace(MEASURE_PREFIX, "")


def lcd_ddl() -> str:
    """DDL schema of a station file: 125 nullable strings in standard order."""
    return ", ".join(f"`{name}` STRING" for name in LCD_COLUMNS)


def split_field_list(required_fields: str | None) -> list[str]:
    """Comma list of measure name parts, trimmed, empty parts dropped."""
    if required_fields is None:
        return []
    return [tok.strip() for tok in required_fields.split(",") if tok.strip()]


def resolve_measures(required_fields: str | None, *, strict: bool = True) -> list[str]:
    """Hourly columns whose name contains any token of ``required_fields``, ignoring case.

    Columns come back once each, in schema order.  With ``strict`` a list that
    selects nothing raises ``ValueError`` instead of silently producing an empty
    analysis.
    """
    tokens = [t.lower() for t in split_field_list(required_fields)]
    chosen = [c for c in HOURLY_COLUMNS if any(t in c.lower() for t in tokens)]
    if strict and not chosen:
        raise ValueError(f"required_fields {required_fields!r} selects no hourly column")
    return chosen
