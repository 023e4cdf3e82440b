"""CSV extracts with one header row read back exactly with the fixed schemas."""

import os

from pyspark.sql import functions as F

from handmade import hand_case
from remitflow.plans.model import RemittanceModel
from remitflow.sources.extracts import TABLES, load_extracts, read_market_rates
from remitflow.sources.schemas import SCHEMAS


def test_csv_round_trip(spark, scratch):
    extracts = hand_case(spark)
    # A made-up quote: one value that suits each type.
    values = {"string": "MXN", "timestamp": "2026-01-01 10:00:00.123456", "date": "2026-01-01"}
    quotes = spark.range(1).select(*[F.lit(values.get(f.dataType.typeName(), "17")).cast(f.dataType).alias(f.name)
                                     for f in SCHEMAS["market_rates"]])
    made = {name: extracts.table(name) for name in TABLES} | {"market_rates": quotes}
    for name in SCHEMAS:
        folder = os.path.join(scratch, f"{name}-parts")
        made[name].coalesce(1).write.option("header", True).option("escape", '"') \
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX").csv(folder)
        [part] = [f for f in os.listdir(folder) if f.endswith(".csv")]
        os.replace(os.path.join(folder, part), os.path.join(scratch, f"{name}.csv"))
    back = load_extracts(spark, scratch, fmt="csv")
    read = {name: back.table(name) for name in TABLES} | {
        "market_rates": read_market_rates(spark, os.path.join(scratch, "market_rates.csv"))}
    for name, schema in SCHEMAS.items():
        # The CSV reader marks every column nullable; names and types must match.
        assert [(f.name, f.dataType) for f in read[name].schema] == \
            [(f.name, f.dataType) for f in schema]
        assert read[name].exceptAll(made[name]).count() == 0
        assert made[name].exceptAll(read[name]).count() == 0
    a = RemittanceModel(spark, back).mart_finance_daily.collect()
    b = RemittanceModel(spark, extracts).mart_finance_daily.collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_csv_quotes_and_empty_fields(spark, scratch):
    path = os.path.join(scratch, "receipts.csv")
    with open(path, "w") as f:
        f.write(",".join(SCHEMAS["receipts"].fieldNames()) + "\n")
        # Made-up receipt with a quoted comma and a doubled quote in a text field.
        f.write('r1,MX,MXN,10.5,0,17,0,178.5,u1,p1,d1,"b,1 ""x""",2026-01-01 10:00:00.123456+00:00\n')
        f.write("r2,,,,,,,,,,,,\n")
    from remitflow.sources.extracts import read_receipts

    rows = {r["id"]: r for r in read_receipts(spark, path).collect()}
    assert rows["r1"]["beneficiary_id"] == 'b,1 "x"'
    assert str(rows["r1"]["amount_charged"]) == "10.500000000"
    assert rows["r1"]["created_at"].microsecond == 123456
    assert rows["r2"]["destination_country_code"] is None and rows["r2"]["created_at"] is None
