"""Domain constants for the sensor network: sensor types, places, periods and thresholds."""

from datetime import timedelta

# Sensor types and their display names.
TEMPERATURE, HUMIDITY, LIGHT, MOVEMENT = SENSOR_TYPES = (0, 1, 2, 3)
TYPE_NAMES = ("Temperature", "Humidity", "Light", "Movement")

# Inclusive value ranges for a working indoor sensor, in degrees Celsius and percent.
PLAUSIBLE_RANGE = {TEMPERATURE: (-30.0, 60.0), HUMIDITY: (0.0, 100.0)}

# Place hierarchy: space, municipality, city. There is only one city, so its id is a constant.
SPACE, MUNICIPALITY, CITY = PLACE_LEVELS = ("space", "municipality", "city")
CITY_ID = 0

# The postcodes of the city's 19 municipalities.
POSTCODES = (
    1000,
    1030,
    1040,
    1050,
    1060,
    1070,
    1080,
    1081,
    1082,
    1083,
    1090,
    1140,
    1150,
    1160,
    1170,
    1180,
    1190,
    1200,
    1210,
)

PRIVATE, PUBLIC = PRIVACY_CLASSES = ("private", "public")

# Inclusive range of assignable sensor ids.
FIRST_SENSOR_ID, LAST_SENSOR_ID = 1, 100_000

# Trailing periods in days: a day, two days, a week, a month and a year.
REPORT_PERIODS = (1, 2, 7, 30, 365)
SLOT_PERIODS = (30, 365)

# A slot whose mean temperature is below the threshold is classified as nighttime.
DAYTIME, NIGHTTIME = "daytime", "nighttime"
DAYTIME_THRESHOLD = 19.5

# Micro-batch interval for live feeds.
BATCH_INTERVAL = timedelta(seconds=30)

# Maximum distance in metres (inclusive) between neighbouring sensors in the same space.
NEIGHBOUR_RADIUS = 10.0

# A battery at or below this voltage needs replacing.
EMPTY_BATTERY_VOLTS = 2.1
