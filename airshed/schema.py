"""Column groups and explicit schemas for envelopes and tables. The package never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

WEATHER_COLUMNS = ("temp", "humidity", "pressure", "wind_speed", "cloudiness")
POLLUTANTS = ("pm2_5", "pm10", "co", "no2", "o3")
AIR_COLUMNS = ("aqi", *POLLUTANTS)
MEASUREMENTS = (*WEATHER_COLUMNS, *AIR_COLUMNS)
READING = ("time_epoch", *MEASUREMENTS)

# Feature columns, in the order that saved models expect.
FEATURES = (*WEATHER_COLUMNS, *POLLUTANTS)

# Deduplication key for history rows.
ROW_KEY = ("file_id", "air_pos")

# Sort key for a station's points. Several pollers may poll in the same second, so file_id breaks ties.
TIME_ORDER = ("time_epoch", "file_id")

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING, TIMESTAMP = StringType(), TimestampType()

# Read JSON strings as variants, because StringType would also accept numbers and objects.
JSON_TEXT = VariantType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_struct(base: StructType, **extra: DataType) -> StructType:
    """Return `base` extended with the `extra` fields, replacing any with the same name."""
    return make_struct(**{field.name: field.dataType for field in base} | extra)


_MAIN_SCHEMA = make_struct(temp=DOUBLE, humidity=DOUBLE, pressure=DOUBLE)
_WIND_SCHEMA = make_struct(speed=DOUBLE)
_WEATHER_SCHEMA = make_struct(
    dt=LONG, main=_MAIN_SCHEMA, wind=_WIND_SCHEMA, clouds=make_struct(all=INT)
)
_COMPONENTS_SCHEMA = make_struct(
    pm2_5=DOUBLE, pm10=DOUBLE, co=DOUBLE, no2=DOUBLE, o3=DOUBLE
)
_AIR_ELEMENT_SCHEMA = make_struct(
    dt=LONG, main=make_struct(aqi=INT), components=_COMPONENTS_SCHEMA
)
_AIR_SCHEMA = make_struct(list=ArrayType(_AIR_ELEMENT_SCHEMA))

ENVELOPE_SCHEMA = make_struct(timestamp=LONG, weather=_WEATHER_SCHEMA, air=_AIR_SCHEMA)

# Envelopes from the legacy poller have no timestamp field.
LEGACY_ENVELOPE_SCHEMA = make_struct(weather=_WEATHER_SCHEMA, air=_AIR_SCHEMA)

# Adds the fields that the provider sends but the history does not store.
EXTENDED_ENVELOPE_SCHEMA = extend_struct(
    ENVELOPE_SCHEMA,
    weather=extend_struct(
        _WEATHER_SCHEMA,
        name=JSON_TEXT,
        coord=make_struct(lat=DOUBLE, lon=DOUBLE),
        main=extend_struct(_MAIN_SCHEMA, feels_like=DOUBLE),
        visibility=INT,
        wind=extend_struct(_WIND_SCHEMA, deg=INT, gust=DOUBLE),
        rain=make_struct(**{"1h": DOUBLE}),
        weather=ArrayType(make_struct(main=JSON_TEXT)),
    ),
    air=make_struct(
        list=ArrayType(
            extend_struct(
                _AIR_ELEMENT_SCHEMA,
                components=extend_struct(_COMPONENTS_SCHEMA, so2=DOUBLE, nh3=DOUBLE),
            )
        )
    ),
)

STATIONS_SCHEMA = make_struct(
    station_id=LONG,
    station_name=STRING,
    country=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    utc_offset=INT,
    poll_interval=INT,
)
RESPONSES_SCHEMA = make_struct(
    poll_id=LONG,
    station_id=LONG,
    poll_epoch=LONG,
    logged_at=TIMESTAMP,
    elapsed_ms=INT,
    status=INT,
    body=STRING,
)
LANDED_FILES_SCHEMA = make_struct(
    file_id=LONG,
    station_id=LONG,
    file_name=STRING,
    modified_at=TIMESTAMP,
    content=STRING,
)
LEGACY_WRITES_SCHEMA = make_struct(
    write_id=LONG,
    station_id=LONG,
    file_name=STRING,
    modified_at=TIMESTAMP,
    content=STRING,
)

READING_TYPES = dict.fromkeys(READING, DOUBLE) | {
    "time_epoch": LONG,
    "cloudiness": INT,
    "aqi": INT,
}

OBSERVATIONS_SCHEMA = make_struct(
    file_id=LONG, air_pos=INT, station_id=LONG, **READING_TYPES
)
DATED_OBSERVATIONS_SCHEMA = extend_struct(OBSERVATIONS_SCHEMA, obs_date=DateType())
POINTS_SCHEMA = make_struct(station_id=LONG, file_id=LONG, **READING_TYPES)

FOREST_NODES_SCHEMA = make_struct(
    model_name=STRING,
    tree_no=INT,
    node_no=INT,
    feature=STRING,
    threshold=DOUBLE,
    left_no=INT,
    right_no=INT,
    node_value=DOUBLE,
)
