"""Delay causes, cancellations and weather extremes by place, worked out by hand."""

from __future__ import annotations

import datetime as dt

from trackline.plans import weather
from trackline.schemas import schema_of

from table_compare import rows_of

NAN = float("nan")
GEOGRAPHY = "station string, department_code string, department_name string, region_code string, region_name string"


def table(spark, name, *rows):
    names = schema_of(name).fieldNames()
    return spark.createDataFrame([tuple(({"row_id": i} | r).get(n) for n in names) for i, r in enumerate(rows)], schema_of(name))


def line(departure, period, **others):
    return {"period": period, "departure_station": departure, "arrival_station": "Z"} | others


def geography(spark):
    # A lies in two communes of one department, which must not double its trains.
    places = [("A", "01", "Ain", "84", "Alpes"), ("A", "01", "Ain", "84", "Alpes"), ("B", "02", "Aisne", "84", "Alpes")]
    return spark.createDataFrame(places, GEOGRAPHY)


def test_extremes_go_to_the_earliest_of_equal_months(spark, tmp_path):
    def day(month, number, highest, lowest, rain):
        return {
            "latitude": 1.0,
            "longitude": 2.0,
            "obs_date": dt.date(2024, month, number),
            "temperature_2m_max": highest,
            "temperature_2m_min": lowest,
            "precipitation_sum": rain,
        }

    inputs = {
        "punctuality": [line("Gare", "2024-01"), line("Gare", "2024-02")],
        "station_registry": [{"station_id": 1, "registry_name": "GARE", "position_text": "1.0, 2.0"}],
        "station_aliases": [],
        "excluded_stations": [],
        "weather_daily": [day(1, 1, 10.0, -5.0, 1.0), day(2, 1, 10.0, NAN, 0.25), day(2, 29, 9.0, -6.0, 0.75), day(3, 1, 99.0, -99.0, 99.0)],
    }
    for name, rows in inputs.items():
        table(spark, name, *rows).write.parquet(f"{tmp_path}/{name}.parquet")
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert rows_of(weather.weather_extremes_by_station(spark, str(tmp_path))) == [("Gare", january, 10.0, february, -6.0, january, 1.0)]
