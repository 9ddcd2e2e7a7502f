"""Schemas of the stored records. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_NUMBER = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**fields) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SAMPLE = _build_schema(
    sample_id=_ID,
    uuid=_TEXT,
    sample_time=_TIME,
    battery_level=_NUMBER,
    battery_state=_TEXT,
    apps=ArrayType(_TEXT),
    distance_traveled=_NUMBER,
    android_fields=_build_schema(
        cpu_usage=_NUMBER,
        screen_brightness=_NUMBER,
        battery=_build_schema(temperature=_NUMBER, voltage=_NUMBER),
        network_info=_build_schema(
            mobile_network_type=_TEXT,
            network_type=_TEXT,
            wifi_signal_strength=_NUMBER,
            wifi_link_speed=_NUMBER,
        ),
    ),
)

UPLOAD = StructType([*SAMPLE.fields, StructField("received_at", _TIME)])

REGISTRATION = _build_schema(
    reg_id=_ID, uuid=_TEXT, reg_time=_TIME, model=_TEXT, os_version=_TEXT
)

PAIR = _build_schema(pair_id=_ID, s1=SAMPLE, s2=SAMPLE)

RATE = _build_schema(
    rate_id=_ID,
    s1=SAMPLE,
    s2=SAMPLE,
    rate=_NUMBER,
    apps=ArrayType(_TEXT),
    model=_TEXT,
    os_version=_TEXT,
)

# The fields of a flat sample, in the column order of the delimited text format.
FLAT_SAMPLE = _build_schema(
    rate=_NUMBER,
    cpu=_NUMBER,
    distance=_NUMBER,
    temperature=_NUMBER,
    voltage=_NUMBER,
    screen=_NUMBER,
    mobile_network=_TEXT,
    network=_TEXT,
    wifi_strength=_NUMBER,
    wifi_speed=_NUMBER,
)

TEXT_LINE = _build_schema(line_id=_ID, file_name=_TEXT, line_text=_TEXT)

MINING_REQUEST = _build_schema(
    request_id=_ID,
    requested_at=_TIME,
    application_name=_TEXT,
    min_support=_TEXT,
    min_confidence=_TEXT,
    excluded_features=_TEXT,
)
