"""Default sensor column names, used by operators unless the caller specifies other columns."""

# A device reports four x/y/z triples: two accelerometers and two gyroscopes.
SENSORS = ("al", "gl", "ar", "gr")
AXES = ("x", "y", "z")

CHANNELS_BY_MAGNITUDE = {
    f"{sensor}_mag": tuple(f"{sensor}_{axis}" for axis in AXES) for sensor in SENSORS
}
CHANNELS = tuple(
    channel
    for sensor_channels in CHANNELS_BY_MAGNITUDE.values()
    for channel in sensor_channels
)
MAGNITUDES = tuple(CHANNELS_BY_MAGNITUDE)
FEATURES = CHANNELS + MAGNITUDES
LABELS = ("activity", "subject")

READING_ID = "reading_id"
CLUSTER_ID = "cluster_id"
SEED = 42


def scaled_name(feature: str) -> str:
    """Return the column name for a min-max scaled feature."""
    return f"{feature}_scaled"


SCALED_FEATURES = tuple(scaled_name(feature) for feature in FEATURES)
