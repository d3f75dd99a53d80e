"""Column expressions on small hand-built rows, odd values included."""

from decimal import Decimal

from pyspark.sql import functions as F

from grantlake.functions import columns as c


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_and_blank(spark):
    vals = ["  a b \t", " x ", "", "   ", None]
    assert one(spark, c.strip, vals) == ["a b", "x", "", "", None]
    assert one(spark, c.blank_to_null, vals) == ["a b", "x", None, None, None]
    assert one(spark, c.is_blank, vals) == [False, False, True, True, True]


def test_email_domains(spark):
    vals = ["a@CS.Example.edu", "a@x.org@y.org", "no-at", "a@@b.test", " b@Host.TEST ", None, "a@"]
    assert one(spark, c.main_domain, vals) == ["Example.edu", "x.org", None, "", "Host.TEST ", None, ""]
    assert one(spark, c.final_extension, vals) == ["example.edu", "y.org", "no-at", "b.test", "host.test", None, ""]
    assert one(spark, c.valid_email, vals) == [True, True, False, False, True, False, False]


def test_zip_rules(spark):
    vals = [" 121803590", "2139", "02139-1234", "123456789", None, ""]
    assert one(spark, c.zip_prefix, vals) == ["12180", "2139", "02139", "12345", None, ""]
    assert one(spark, c.zip_pad, vals) == [" 121803590", "02139", "02139", "123456789", None, "00000"]


def test_money_and_flags(spark):
    assert one(spark, c.to_money, ["142731", " 10.5 ", "abc", "", None, "1e3"]) == [
        Decimal("142731.00"), Decimal("10.50"), None, None, None, Decimal("1000.00"),
    ]
    assert one(spark, c.clean_flag, ["1", "0", "1.0", "0.0", "-1", "x", "", None, "2", "1\n"]) == [
        1, 0, 1, 0, 0, 0, 0, 0, 2, 0,
    ]


def test_dates_and_buckets(spark):
    assert [str(d) if d else None for d in one(spark, c.parse_date, ["02/12/2024", "2/3/2020", "13/01/2020", "x", None])] == [
        "2024-02-12", "2020-02-03", None, None, None,
    ]
    assert one(spark, c.bucket, [0.0, 1.99, 2.0, 14.9, 15.0, -0.1, None], "double") == [
        "0-2", "0-2", "2-5", "10-15", None, None, None,
    ]


def test_names_and_location(spark):
    assert one(spark, c.normalize_name, ["  Univ–X ’s ", None]) == ["univ-x 's", None]
    df = spark.createDataFrame([("Troy", "NY"), (None, "NY"), ("Troy", None)], "a string, b string")
    assert [r[0] for r in df.select(c.location("a", "b")).collect()] == ["Troy, NY", None, None]
    assert one(spark, c.archive_year, ["2022.zip", "Historical.zip", "2022.part.zip", "x2022.zip"]) == [2022, None, 2022, None]


def test_cosine(spark):
    df = spark.createDataFrame([([1.0, 0.0], [1.0, 0.0]), ([1.0, 0.0], [0.0, 2.0]), ([0.0, 0.0], [1.0, 1.0])], "a array<double>, b array<double>")
    got = [r[0] for r in df.select(c.cosine("a", "b")).collect()]
    assert got[0] == 1.0 and got[1] == 0.0 and got[2] is None
