"""Declared schemas of the raw tables.

The loaders read every table with these schemas, so a missing column or a
column of another type fails at read time instead of producing wrong reports.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _S = T.LongType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STUDENTS = _schema(("student_id", _L), ("name", _S), ("major", _S))
SCORES = _schema(("student_id", _L), ("subject", _S), ("semester", _L), ("score", _D))
ATTENDANCE = _schema(("student_id", _L), ("total_classes", _L), ("attended_classes", _L))
PLACEMENTS = _schema(("student_id", _L), ("company", _S), ("package_lpa", _D), ("is_placed", _L))
PLACEMENT_REQUESTS = _schema(
    ("request_id", _L), ("requested_at", T.TimestampNTZType()), ("avg_score", _D), ("attendance_pct", _D)
)
CONSUMERS = _schema(("consumer_id", _S), ("region", _S), ("category", _S))
METER_READINGS = _schema(
    ("reading_id", _L), ("meter_id", _S), ("consumer_id", _S), ("timestamp", _S),
    ("energy_kwh", _D), ("received_at", T.TimestampNTZType()),
)
WEATHER = _schema(("region", _S), ("timestamp", _S), ("temperature", _D), ("humidity", _L))

ALLOY_COMPOSITION = ["c", "si", "mn", "p", "s", "ni", "cr", "mo", "cu", "v", "al", "n"]
ALLOY_TESTS = _schema(
    ("test_id", _L), ("alloy_code", _S),
    *[(c, _D) for c in ALLOY_COMPOSITION],
    ("ceq", _D), ("nb_ta", _D), ("temperature_c", _L),
    ("proof_stress_mpa", _D), ("tensile_strength_mpa", _D), ("elongation_pct", _D), ("reduction_area_pct", _D),
)
RAIN_OBS = _schema(
    ("obs_id", _L), ("obs_date", T.DateType()), ("location", _S),
    ("min_temp", _D), ("max_temp", _D), ("rainfall", _D), ("evaporation", _D), ("sunshine", _D),
    ("wind_gust_dir", _S), ("wind_gust_speed", _D), ("wind_dir_9am", _S), ("wind_dir_3pm", _S),
    ("wind_speed_9am", _D), ("wind_speed_3pm", _D), ("humidity_9am", _D), ("humidity_3pm", _D),
    ("pressure_9am", _D), ("pressure_3pm", _D), ("cloud_9am", _D), ("cloud_3pm", _D),
    ("temp_9am", _D), ("temp_3pm", _D), ("rain_today", _S), ("rain_tomorrow", _S),
)
MESSAGES = _schema(("msg_id", _L), ("label", _S), ("message", _S))
REVIEWS = _schema(("review_id", _L), ("split", _S), ("text", _S), ("label", _L))

TABLES: dict[str, T.StructType] = {
    "students": STUDENTS,
    "scores": SCORES,
    "attendance": ATTENDANCE,
    "placements": PLACEMENTS,
    "placement_requests": PLACEMENT_REQUESTS,
    "consumers": CONSUMERS,
    "meter_readings": METER_READINGS,
    "weather": WEATHER,
    "alloy_tests": ALLOY_TESTS,
    "rain_obs": RAIN_OBS,
    "messages": MESSAGES,
    "reviews": REVIEWS,
}

EDUCATION_TABLES = ["students", "scores", "attendance", "placements"]
ENERGY_TABLES = ["consumers", "meter_readings", "weather"]
