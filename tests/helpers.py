import datetime as dt

from salescast.sources.tables import DAILY_SALES_SCHEMA

DAILY_COLUMNS = [f.name for f in DAILY_SALES_SCHEMA.fields]


def daily_frame(spark, rows):
    """Daily sale rows from (date, sku, brand, segment, category, channel,
    region, pack_type, price_unit, promotion_flag, delivery_days,
    stock_available, delivered_qty, units_sold) tuples; loaded_at is set to
    a fixed time."""
    full = [tuple(r) + (dt.datetime(2025, 1, 10, 0, 0),) for r in rows]
    return spark.createDataFrame(full, DAILY_SALES_SCHEMA)


def daily_range(spark, n=2000):
    """``n`` made-up sale rows of 20 SKUs over two years, loaded in the order of their days."""
    day = "date_add(DATE'2023-01-02', CAST(id * 700 DIV {} AS int))".format(n)
    made = {"date": f"CAST({day} AS string)", "sku": "concat('S', id % 20)", "units_sold": "CAST(id % 9 AS double)", "channel": "'retail'", "delivered_qty": "id % 5",
            "loaded_at": f"CAST({day} AS timestamp_ntz) + make_dt_interval(1, 0, 0, id % 50)"}
    return spark.range(n).selectExpr(*[f"CAST({made.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in DAILY_SALES_SCHEMA.fields])


def series_frame(spark, values, series_id="s", start=dt.date(2020, 1, 5)):
    rows = [(series_id, start + dt.timedelta(days=7 * i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, ds date, y double")
