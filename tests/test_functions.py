"""Column helpers: phrase matching against SQLite's LIKE, exact rounding, record
numbers, ordered positions and as-of totals."""

from __future__ import annotations

import datetime as dt
import random
import sqlite3
import unicodedata
from decimal import ROUND_HALF_UP, Decimal
from pyspark.sql import functions as F

from kandis.functions.asof import totals_as_of
from kandis.functions.ids import hex_id
from kandis.functions.numbers import mean_half_up, plain_number_text, ratio_half_up, sum_half_up
from kandis.functions.text import phrase_match, shorten, tidy_label

TEXTS = [
    "Schoko-Osterhase Vollmilch",
    "SCHOKO-OSTERHASE",
    "Äpfel Gummi",
    "äpfel gummi",
    "Marzipan 100% rein",
    "Marzipan_Brot",
    "back\\slash name",
    "  Trüffel ",
    "Trüffel",  # decomposed umlaut
    "",
]
PHRASES = ["osterhase", "OSTER", "ä", "Ä", "100%", "%", "_", "n_b", "\\", "back\\s", "", "trüffel", "zzzz"]


def _sqlite_like(text: str, phrase: str) -> bool:
    con = sqlite3.connect(":memory:")
    return bool(con.execute("SELECT lower(?) LIKE '%' || lower(?) || '%'", (text, phrase)).fetchone()[0])


def test_phrase_match_literal_and_column_agree_with_sqlite(spark):
    rows = [(t, p) for t in TEXTS for p in PHRASES]
    df = spark.createDataFrame(rows, "t string, p string")
    got = df.select("t", "p", phrase_match(F.col("t"), F.col("p")).alias("m")).collect()
    for r in got:
        assert r.m == _sqlite_like(r.t, r.p), (r.t, r.p)
    for p in PHRASES:
        lit_rows = df.where(F.col("p") == p).select("t", phrase_match("t", p).alias("m")).collect()
        for r in lit_rows:
            assert r.m == _sqlite_like(r.t, p), (r.t, p)


def test_shorten_counts_stored_characters(spark):
    df = spark.createDataFrame([("a" * 20,), ("b" * 21,), ("Trüffel-Mischung-Gross",)], "n string")
    got = [r.s for r in df.select(shorten("n").alias("s")).collect()]
    assert got == ["a" * 20, "b" * 18 + "…", "Trüffel-Mischung-Gr" [:18] + "…"]


def _half_up(x: Decimal, digits: int) -> float:
    return float(x.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def test_exact_sums_means_and_ratios(spark):
    rnd = random.Random(3)
    values = [round(rnd.uniform(-50, 50), 2) for _ in range(500)] + [1.005, 2.675, 0.125]
    df = spark.createDataFrame([(i % 7, v) for i, v in enumerate(values)], "g int, v double")
    got = {r.g: r for r in df.groupBy("g").agg(sum_half_up("v", 1).alias("s"), mean_half_up("v", 2).alias("m")).collect()}
    for g in range(7):
        part = [Decimal(str(v)) for i, v in enumerate(values) if i % 7 == g]
        assert got[g].s == _half_up(sum(part), 1)
        assert got[g].m == _half_up(sum(part) / len(part), 2)
    ratios = spark.createDataFrame([(1507.5, 1000.0), (999.0, 1000.0), (5.0, 0.0), (1.0, 3.0)], "a double, b double")
    got = [r.r for r in ratios.select(ratio_half_up("a", "b", 2).alias("r")).collect()]
    assert got == [1.51, 1.0, None, 0.33]


def test_plain_number_text(spark):
    df = spark.createDataFrame([(900.0,), (12500000.0,), (0.25,), (0.001,), (1234.5,)], "x double")
    assert [r.t for r in df.select(plain_number_text("x").alias("t")).collect()] == [
        "900.0", "12500000.0", "0.25", "0.001", "1234.5"
    ]


def test_hex_ids_are_stable_and_distinct(spark):
    df = spark.range(0, 200000).select(hex_id(F.col("id")).alias("h"))
    assert df.where(F.length("h") != 8).count() == 0
    assert df.select("h").distinct().count() == 200000
    again = spark.range(0, 5).select(hex_id(F.col("id")).alias("h")).collect()
    assert [r.h for r in again] == [r.h for r in df.limit(5).collect()]


def test_totals_as_of_equals_brute_force(spark):
    rnd = random.Random(9)
    base = dt.date(2026, 1, 1)
    events = [(rnd.randint(1, 3), base + dt.timedelta(days=rnd.randint(0, 40)), rnd.randint(1, 9)) for _ in range(300)]
    queries = [(q, rnd.randint(1, 4), base + dt.timedelta(days=rnd.randint(-5, 50))) for q in range(200)]
    ev = spark.createDataFrame(events, "k int, day date, v long")
    qs = spark.createDataFrame(queries, "q int, k int, at date")
    got = {r.q: r.cum_v for r in totals_as_of(ev, ["k"], "day", ["v"], qs, "at").collect()}
    for q, k, at in queries:
        assert got[q] == sum(v for kk, d, v in events if kk == k and d <= at), q


def test_zone_less_times_ignore_the_session_time_zone(spark):
    from kandis.functions.times import ntz, ntz_seconds, ntz_text

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2026-03-08 does not exist on New York clocks (daylight saving starts).
        df = spark.range(1).select(ntz("2026-03-08 02:30:00").alias("t"))
        row = df.select(ntz_text("t").alias("s"), ntz_seconds("t").alias("n")).collect()[0]
        assert row.s == "2026-03-08 02:30:00"
        assert row.n == int(dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_labels_are_composed_lowered_and_stripped(spark):
    labels = [None, "", " Ku\u0308che ", "\u00a0KÜCHE\n", "a b", "\x1cO\u0323\u0302\t", "\u1112\u1161\u11ab"]
    found = spark.createDataFrame(list(enumerate(labels)), "i int, label string").select("i", tidy_label("label").alias("tidy"))
    assert [r.tidy for r in sorted(found.collect())] == [x and unicodedata.normalize("NFC", x).lower().strip() for x in labels]
    assert "Python" not in found._jdf.queryExecution().toString()
