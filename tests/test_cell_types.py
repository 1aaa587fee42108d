"""Cell typing and canonical values on odd inputs (values made up for the tests)."""

from pyspark.sql import functions as F

from formweave.operators.cells import typed_value

CASES = {
    "redcap": [
        ("007", "7", "int"), ("-0", "0", "int"), ("-012", "-12", "int"),
        (".5", "0.5", "float"), ("5.", "5.0", "float"), ("-00.500", "-0.5", "float"), ("-0.0", "0.0", "float"),
        ("+1", "+1", "string"), ("1e5", "1e5", "string"), ("1.2.3", "1.2.3", "string"),
        ("2023-02-28", "2023-02-28T00:00:00", "datetime"), ("2023-02-30", "2023-02-30", "string"),
        ("7:5", "1900-01-01T07:05:00", "datetime"), ("24:00", "24:00", "string"),
        ("2023-01-02 9:30", "2023-01-02T09:30:00", "datetime"), ("Grüße", "Grüße", "string"),
    ],
    "rpms": [
        ("12/31/2023", "2023-12-31T00:00:00", "datetime"), ("31/12/2023", "2023-12-31T00:00:00", "datetime"),
        ("03/04/2023", "2023-03-04T00:00:00", "datetime"), ("13/13/2023", "13/13/2023", "string"),
        ("1/2/2023 1:02:03 PM", "2023-02-01T13:02:03", "datetime"), ("12/1/2023 12:00:00 AM", "2023-01-12T00:00:00", "datetime"),
        ("-9", "-9", "int"), ("2023-01-02", "2023-01-02", "string"),
    ],
}


def test_typed_values(spark):
    for dialect, cases in CASES.items():
        df = spark.createDataFrame([(v,) for v, _, _ in cases], "v string")
        canon, vtype = typed_value(F.col("v"), dialect)
        got = {r["v"]: (r["c"], r["t"]) for r in df.select("v", canon.alias("c"), vtype.alias("t")).collect()}
        assert got == {v: (c, t) for v, c, t in cases}, dialect
