"""Landed files: each loaded once, whatever their columns' order; text tables can be cleaned."""

import io
import os
import zipfile

from pyspark.sql import functions as F

from delaylens.operators.prepare import prepare_flights
from delaylens.plans.ingest import load_flight_files
from delaylens.sources.file_ledger import read_loaded
from delaylens.sources.landed import records_to_columns, zip_csv_scan

FIRST = 'Year,Month, Origin ,OriginCityName,\n2024,1,ABC,"Señora Alta, PA",\n2024,1,ABC,"Señora Alta, PA",\n2023,12,XYZ,"Say ""hi""",\n'
SECOND = "Origin,Tail,Month,Year\nABC,N1,2,2024\n"


def report(spark, folder, table):
    return sorted(map(tuple, load_flight_files(spark, folder, table).collect()))


def test_every_file_is_loaded_once(spark, tmp_path):
    landing, table = tmp_path / "landing", str(tmp_path / "table")
    landing.mkdir()
    (landing / "flights_2024_01.csv").write_text(FIRST, encoding="latin-1")
    (landing / "flights_2024_03.csv").write_text("")
    expected = [("flights_2024_01.csv", "loaded", 3, 1), ("flights_2024_03.csv", "unreadable", 0, 0)]
    assert report(spark, str(landing), table) == expected
    # Rows of a run that stopped before its ledger entry do not count.
    spark.range(5).withColumns({"Year": F.lit(1), "Month": F.lit(1)}).write.parquet(f"{table}/rows/load=stopped")
    (landing / "flights_2024_02.csv").write_text(SECOND, encoding="latin-1")
    expected.insert(1, ("flights_2024_02.csv", "loaded", 1, 0))
    assert report(spark, str(landing), table) == expected
    assert report(spark, str(landing), table) == expected
    loaded = read_loaded(spark, table)
    assert set(loaded.columns) == {"Year", "Month", "Origin", "OriginCityName", "Tail", "source_file"}
    assert sorted(r["OriginCityName"] or "" for r in loaded.collect()) == ["", 'Say "hi"', "Señora Alta, PA", "Señora Alta, PA"]


def test_text_tables_are_cleaned_like_typed_ones(spark, sf0001):
    flights = spark.read.parquet(os.path.join(sf0001, "flights.parquet"))
    as_text = flights.select([F.col(c).cast("string").alias(c) for c in flights.columns])
    cleaned, expected = prepare_flights(as_text), prepare_flights(flights)
    assert cleaned.schema.simpleString() == expected.schema.simpleString()
    assert cleaned.exceptAll(expected).count() == 0 and cleaned.count() == expected.count()


def test_archives_with_blank_headers(spark, tmp_path):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.writestr("flights.CSV", "Year,, ,Origin\n2024,x,y,ABC\n2024\n")
    (tmp_path / "a.zip").write_bytes(content.getvalue())
    found = records_to_columns(zip_csv_scan(spark, str(tmp_path)), ["Year", "Origin"]).select("Year", "Origin")
    assert sorted(map(tuple, found.collect()), key=str) == [("2024", "ABC"), ("2024", None)]
    assert sorted(map(tuple, zip_csv_scan(spark, str(tmp_path), names=["Year", "Origin", "Tail"]).collect()), key=str) == [
        ("2024", "ABC", None, "flights.CSV"), ("2024", None, None, "flights.CSV")]
