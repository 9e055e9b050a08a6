"""The flight file schema and the column groups used by reports and models."""

FLIGHT_ID = "flight_id"

# Names and types of the 56 source columns, in file order. "turnarnd" is the source file's spelling.
SOURCE_TYPES = {
    "month": "int",
    "day_of_month": "int",
    "fl_date": "date",
    "mkt_carrier": "string",
    "op_carrier": "string",
    "origin": "string",
    "dest": "string",
    "dep_delay": "int",
    "dep_delay_new": "double",
    "dep_del15": "double",
    "arr_delay": "double",
    "arr_delay_new": "double",
    "arr_del15": "double",
    "crs_elapsed_time": "double",
    "actual_elapsed_time": "double",
    "air_time": "double",
    "distance": "int",
    "carrier_delay": "double",
    "weather_delay": "double",
    "nas_delay": "double",
    "security_delay": "double",
    "late_aircraft_delay": "double",
    "crs_dep_1hrpre": "string",
    "crs_dep_1hrpost": "string",
    "dep_1hrpre_num": "int",
    "dep_1hrpost_num": "int",
    "arr_1hrpre_num": "int",
    "arr_1hrpost_num": "int",
    "max_temp_f": "int",
    "min_temp_f": "int",
    "max_dewpoint_f": "double",
    "min_dewpoint_f": "double",
    "precip_in": "double",
    "avg_wind_speed_kts": "double",
    "snow_in": "double",
    "avg_feel": "double",
    "faa_class": "string",
    "scheduled_turnarnd": "double",
    "actual_turnarnd": "double",
    "diff_in_turnarnd": "double",
    "longturnaround": "int",
    "scheduled_dep": "string",
    "scheduled_arr_ori": "string",
    "actual_arr_dt_ori": "string",
    "scheduled_dep_est": "string",
    "actual_dep_dt_est": "string",
    "scheduled_arr_est": "string",
    "actual_arr_dt_est": "string",
    "scheduled_arr_local": "string",
    "actual_arr_dt_local": "string",
    "late_airjet_when_turnaround_within_180": "int",
    "affected_turnaround_lessthan120": "int",
    "affected_turnaround_lessthan90": "int",
    "affected_turnaround_lessthan60": "int",
    "affected_turnaround_lessthan45": "int",
    "day_of_week": "string",
}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)
SOURCE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in SOURCE_TYPES.items()
)

DELAY_CAUSE_COLUMNS = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)
WEATHER_COLUMNS = (
    "max_temp_f",
    "min_temp_f",
    "max_dewpoint_f",
    "min_dewpoint_f",
    "precip_in",
    "avg_wind_speed_kts",
    "snow_in",
    "avg_feel",
)
TURNAROUND_COLUMNS = ("scheduled_turnarnd", "actual_turnarnd", "diff_in_turnarnd")
TURNAROUND_SIGNAL_COLUMNS = ("diff_in_turnarnd", "longturnaround")
MEASURE_COLUMNS = (
    "dep_delay",
    "dep_delay_new",
    "arr_delay",
    "arr_delay_new",
    "crs_elapsed_time",
    "actual_elapsed_time",
    "air_time",
    "distance",
    *DELAY_CAUSE_COLUMNS,
    *WEATHER_COLUMNS,
    *TURNAROUND_COLUMNS,
)

# Model inputs in feature vector order. They include the departure delay, so the models forecast after departure.
# Delay causes and actual times are known only on arrival and are excluded to avoid target leakage.
DEPARTURE_DELAY_COLUMNS = ("dep_delay", "dep_delay_new")
CONTINUOUS_FEATURES = (
    *DEPARTURE_DELAY_COLUMNS,
    "crs_elapsed_time",
    "distance",
    "scheduled_turnarnd",
    *WEATHER_COLUMNS,
)
NUMERIC_FEATURES = (*CONTINUOUS_FEATURES, "is_weekend", "month", "day_of_month")
CATEGORICAL_FEATURES = ("mkt_carrier", "op_carrier", "origin", "dest", "faa_class")
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

# Outcome values used in the arrival reports and the fleet log.
LANDED = "landed"
WITHDRAWN = "withdrawn"
CANCELLED = "cancelled"
