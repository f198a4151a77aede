import datetime as dt

from salescast.functions.dates import parse_day


def test_days_are_read_as_their_format_reads_them(spark):
    days = {"2024-01-02": dt.date(2024, 1, 2), "2024-1-2": dt.date(2024, 1, 2), "2024-01-02 10:00": dt.date(2024, 1, 2), "0001-01-01": dt.date(1, 1, 1)}
    bad = ["2024-02-30", "2024-01-1 ", "2024-01-1T", "+024-01-02", " 024-01-02", "2024-13-01", "05/03/2024", ""]
    found = spark.createDataFrame([(d,) for d in [*days, *bad]], "d string").select("d", parse_day("d")).collect()
    assert dict(map(tuple, found)) == days | dict.fromkeys(bad)
