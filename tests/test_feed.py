import csv
import datetime as dt
import re

import pytest

from salescast.sources import feed_csv

# Made-up extract lines for the test: a byte-order mark, a carriage return,
# quoted commas, doubled quotes, missing-value tokens, bad and odd dates.
HEADER_A = "﻿sku,date,brand,segment,category,channel,region,pack_type,price_unit,promotion_flag," \
           "delivery_days,stock_available,delivered_qty,units_sold,store_note"
LINES_A = [
    HEADER_A,
    'P1,2024-3-5,"Ivasco, Ltd",s,c,retail,north,single,2.5,0,3,10,4,7.0,"say ""hi"""\r',
    "P2,2024-02-30,B,s,c,online,south,multi,NA,1,2,5,1,3",
    "P3,2024-03-05 00:00:00,B,s,c,online,south,multi,1.5,1,2,5,1,N/A",
    "",
    "P4,05/03/2024,B,s,c,online,south,multi,1.5,1,2,5,1,2",
    "P5,,B,s,c,online,south,multi,1.5,1,2,5,1,2",
    "P5,,B,s,c,online,south,multi,1.5,1,2,5,1,2",
    "P6,2024-12-31,null,s,c,online,south,multi,NaN,1,2,5.0,1,2",
]
LINES_B = ["date,sku,units_sold", "2024-01-01,Q1,5", "2024-01-02,Q2,6"]


def lines_frame(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


MISSING = {"", "NA", "N/A", "null", "NaN"}
PAT = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: \d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$")


def brute(files):
    out = []
    for name, lines in files.items():
        header = next(csv.reader([lines[0].rstrip("\r").lstrip("﻿")]))
        for no, line in enumerate(lines[1:], start=2):
            text = line[:-1] if line.endswith("\r") else line
            if not text.strip():
                continue
            fields = next(csv.reader([text]))
            rec = {h: (None if fields[i] in MISSING else fields[i]) for i, h in enumerate(header) if i < len(fields)}
            m = PAT.match(rec.get("date") or "")
            try:
                day = dt.date(int(m[1]), int(m[2]), int(m[3])) if m else None
            except ValueError:
                day = None
            if day is not None:
                out.append((name, no, day, rec.get("sku"), rec.get("brand"),
                            None if rec.get("units_sold") is None else float(rec["units_sold"])))
    return sorted(out)


def test_parse_matches_python_csv_reader(spark):
    files = {"a.csv": LINES_A, "b.csv": LINES_B}
    got = sorted((r.file_name, r.line_no, r.date, r.sku, r.brand, r.units_sold)
                 for r in feed_csv.parse_feed(lines_frame(spark, files)).collect())
    assert got == brute(files)
    p1 = feed_csv.parse_feed(lines_frame(spark, files)).where("sku = 'P1'").first()
    assert p1.brand == "Ivasco, Ltd" and p1.price_unit == 2.5 and p1.delivered_qty == 4
    p6 = feed_csv.parse_feed(lines_frame(spark, files)).where("sku = 'P6'").first()
    assert p6.brand is None and p6.price_unit is None and p6.stock_available == 5


def test_validation_report(spark):
    rep = {r.file_name: r for r in feed_csv.validation_report(lines_frame(spark, {"a.csv": LINES_A, "b.csv": LINES_B})).collect()}
    assert (rep["a.csv"].header_ok, rep["a.csv"].data_lines, rep["a.csv"].kept, rep["a.csv"].dropped) == (True, 7, 3, 4)
    assert (rep["b.csv"].header_ok, rep["b.csv"].kept) == (False, 2)


def test_strict_parse_fails_on_malformed_and_keeps_null_dates(spark):
    with pytest.raises(Exception, match="malformed date"):
        feed_csv.parse_feed_strict(lines_frame(spark, {"a.csv": LINES_A})).collect()
    clean = {"c.csv": ["date,sku,units_sold", "2024-01-01,Q1,5", "NA,Q2,6"]}
    rows = feed_csv.parse_feed_strict(lines_frame(spark, clean)).collect()
    assert sorted((r.sku, r.date) for r in rows) == [("Q1", dt.date(2024, 1, 1)), ("Q2", None)]


def test_missing_date_column_is_a_distinct_error(spark):
    with pytest.raises(feed_csv.MissingDateColumn):
        feed_csv.parse_feed(lines_frame(spark, {"x.csv": ["sku,units_sold", "Q1,5"]}))
