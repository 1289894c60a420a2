"""Sensor measures and their field names in payloads and files."""

# Column name -> CSV header and JSON key, in the daily file's column order.
MEASURE_LABELS = {
    "pm25": "PM2.5",
    "pm10": "PM10",
    "o3": "O3",
    "co": "CO",
    "no2": "NO2",
    "so2": "SO2",
    "nh3": "NH3",
    "temperature": "Temperature",
    "humidity": "Humidity",
    "pressure": "Pressure",
    "aqi": "AQI",
}
MEASURES = tuple(MEASURE_LABELS)

# The measures that are forecast, in the column order of the published files.
GASES = ("so2", "pm25", "pm10", "no2", "nh3", "co", "o3")
PARTICLES = ("pm25", "pm10")
CONCENTRATION_UNIT = "μg/m³"
FORECAST_DAYS = 4

# Column name -> device payload attribute.
MEASURE_ATTRIBUTES = {measure: measure for measure in MEASURES} | {
    "temperature": "temp",
    "humidity": "hum",
    "pressure": "pre",
}
TEXT_ATTRIBUTES = ("device_id", "received_at", "date", "time")
REQUIRED_ATTRIBUTES = ("date", *MEASURE_ATTRIBUTES.values())

# Column name -> header, for the daily CSV file and the wide-format forecast CSV file.
DAILY_FILE_LAYOUT = {
    "date_text": "DATE",
    **MEASURE_LABELS,
    "sample_count": "SampleCount",
}
FORECAST_FILE_LAYOUT = {"date_text": "Date"} | {
    f"forecasted_{gas}": f"Forecasted_{MEASURE_LABELS[gas]}" for gas in GASES
}
