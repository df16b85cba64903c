"""Record-level rules on small rows built by the test."""

from pyspark.sql import functions as F

from surveylake.functions.numbers import parse_number
from surveylake.functions.records import field_text, strip_cr
from surveylake.operators import stats
from surveylake.operators.curate import label_informality
from surveylake.operators.decode import Field, decode_quality, tag_records
from surveylake.operators.describe import describe_all


def test_target_rule_grid(spark):
    rows = [(p, r) for p in range(1, 11) for r in (1, 2, None)]
    df = label_informality(spark.createDataFrame(rows, "VD4009 INT, V4019 INT"))
    assert df.where("alvo = 1").count() == 16
    assert df.where("alvo IS NULL").count() == 0
    assert df.where("VD4009 = 8 AND V4019 IS NULL").first().alvo == 1


def test_positions_are_bytes_not_characters(spark):
    df = spark.createDataFrame([(bytearray(bytes.fromhex("41E9C3A95A")),)], "line BINARY")
    assert df.select(field_text(F.col("line"), 5, 1).alias("f")).first().f == "Z"
    assert df.select(field_text(F.col("line"), 2, 1).alias("f")).first().f == "é"


def test_one_trailing_cr_is_removed(spark):
    df = spark.createDataFrame([(bytearray(b"ab\r\r"),), (bytearray(b""),)], "line BINARY")
    got = [bytes(r.r) for r in df.select(strip_cr(F.col("line")).alias("r")).collect()]
    assert got == [b"ab\r", b""]


def test_numbers_parse_only_valid_text(spark):
    df = spark.createDataFrame([("007",), ("0*7",), ("",), ("1.50",), (None,)], "t STRING")
    ints = [r.v for r in df.select(parse_number(F.col("t"), "int").alias("v")).collect()]
    decs = [r.v for r in df.select(parse_number(F.col("t"), "decimal").alias("v")).collect()]
    assert ints == [7, None, None, None, None]
    assert [None if d is None else float(d) for d in decs] == [None, None, None, 1.5, None]


def test_short_and_shifted_lines_are_flagged(spark):
    fields = [Field("Ano", 1, 4, "int"), Field("Trimestre", 5, 1, "int"), Field("X", 6, 2, "int")]
    good = b"20231" + b"12" + b" " * 460
    # made-up lines: one truncated, one shifted right by one byte
    lines = spark.createDataFrame(
        [("HLS_012023.txt", 1, bytearray(good)), ("HLS_012023.txt", 2, bytearray(good[:300])),
         ("HLS_012023.txt", 3, bytearray(b" " + good[:-1]))],
        "source_file STRING, line_no BIGINT, line BINARY",
    )
    row = decode_quality(tag_records(lines, fields), fields).first()
    assert (row.lines, row.short, row.bad_field + row.period_mismatch >= 1) == (3, 1, True)


def test_weighted_rate_examples(spark):
    df = spark.createDataFrame([(1, 3.0), (0, 1.0)], "alvo INT, w DOUBLE").select(
        "alvo", F.col("w").cast("decimal(22,8)").alias("V1028")
    )
    assert abs(stats.weighted_rate(df).first().rate - 0.75) < 1e-12
    zero = df.withColumn("V1028", F.lit(0).cast("decimal(22,8)"))
    assert stats.weighted_rate(zero).first().rate is None


def test_describe_example(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x INT")
    r = describe_all(df).first()
    assert (r["count"], r["mean"]) == (4, 4.0)
    assert abs(r["std"] - 4.082483) < 1e-6
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 4.75)


def test_orphan_code(spark):
    from surveylake.operators.codes import orphan_codes

    records = spark.createDataFrame([(2023, 1), (2023, 3), (2023, None)], "Ano INT, V2007 INT")
    book = spark.createDataFrame([(2023, "V2007", 1, "Man"), (2023, "V2007", 2, "Woman")], "year INT, variable STRING, code INT, label STRING")
    rows = orphan_codes(records, book, ["V2007"]).collect()
    assert [(r.variable, r.code, r.n) for r in rows] == [("V2007", 3, 1)]


def test_age_bands_edges_and_rollup(spark):
    from decimal import Decimal

    from surveylake.operators.stats import rate_by_age_band

    rows = [
        (None, 1, 1, Decimal("2")), (13, 1, 0, Decimal("1")), (14, 1, 1, Decimal("1")), (17, 2, 0, Decimal("3")),
        (18, 2, 1, Decimal("1")), (59, 1, 0, Decimal("1")), (60, 2, 1, Decimal("4")), (99, 2, 0, Decimal("4")),
        (30, 1, 1, None),
    ]
    df = spark.createDataFrame(rows, "V2009 INT, V2007 INT, alvo INT, V1028 DECIMAL(22,8)")
    out = {(r.band_start, r.V2007, r.all_ages, r.all_V2007): r for r in rate_by_age_band(df, (14, 18, 25, 40, 60), "V2007").collect()}
    assert out[(0, 1, False, False)].age_band == "0-13"
    assert out[(14, None, False, True)].rows == 2 and out[(14, None, False, True)].age_band == "14-17"
    assert out[(14, None, False, True)].rate == 0.25
    assert out[(18, 2, False, False)].age_band == "18-24"
    assert out[(40, 1, False, False)].age_band == "40-59"
    assert out[(60, None, False, True)].age_band == "60+" and out[(60, None, False, True)].rate == 0.5
    assert out[(None, 1, False, False)].age_band is None and out[(None, 1, False, False)].rows == 1
    total = out[(None, None, True, True)]
    assert total.rows == 8 and float(total.weight) == 17.0


def test_line_ends_are_no_part_of_a_number(spark):
    from surveylake.functions.numbers import parse_number

    rows = spark.createDataFrame([("12",), ("12\r",), ("12\x85",), ("12\n",)], "text string")
    assert [r[0] for r in rows.select(parse_number(rows["text"], "int")).collect()] == [12, None, None, None]


def test_null_groups_and_unscored_models_keep_their_rows(spark):
    from surveylake.functions.ordered import cumulative_sums
    from surveylake.operators.evaluation import auc_roc, classification_metrics

    rows = spark.createDataFrame([(None, 1, 2), (None, 3, 4), ("a", 1, 5)], "g string, v int, n int")
    found = {(r["g"], r["v"]): r["cum_n"] for r in cumulative_sums(rows, ["g"], "v", ["n"]).collect()}
    assert found == {(None, 1): 2, (None, 3): 6, ("a", 1): 5}
    scored = spark.createDataFrame([("m", 1, None, None)], "model string, label int, score double, prediction int")
    assert [tuple(r) for r in auc_roc(scored).collect()] == [("m", 0, 0, None)]
    assert [(r["model"], r["n"]) for r in classification_metrics(scored).collect()] == [("m", 0)]
