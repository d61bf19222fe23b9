"""Column functions: name folding laws, words, distances, sampling."""

import unicodedata

from pyspark.sql import functions as F

from marketlens.functions.geo import haversine_km
from marketlens.functions.text import canonical_city, fold_name, words
from marketlens.operators.sampling import bernoulli_keep


def test_fold_name_ignores_case_accents_unicode_form_and_padding(spark):
    base = "São José dos Campos"
    variants = [base, base.upper(), "  sao   jose dos campos ", unicodedata.normalize("NFD", base),
                "SÃO JOSÉ\tDOS CAMPOS", unicodedata.normalize("NFD", base.upper()) + "  "]
    df = spark.createDataFrame([(v,) for v in variants], "c string")
    assert {r.f for r in df.select(fold_name("c").alias("f")).collect()} == {"sao jose dos campos"}
    df2 = spark.createDataFrame([("Rio de Janeiro / RJ",), ("rio de janeiro",), (None,)], "c string")
    got = [r.f for r in df2.select(canonical_city("c").alias("f")).collect()]
    assert got == ["rio de janeiro", "rio de janeiro", None]


def test_fold_name_treats_both_unicode_forms_alike_in_every_script(spark):
    names = ["Йошкар-Ола", "Άργος", "Đà Nẵng", "São Paulo"]
    df = spark.createDataFrame([(n, unicodedata.normalize("NFD", n)) for n in names], "a string, b string")
    assert all(r.a == r.b for r in df.select(fold_name("a").alias("a"), fold_name("b").alias("b")).collect())


def test_words_split_on_non_letters_and_compose_accents(spark):
    text = "Ótimo!! produto, " + unicodedata.normalize("NFD", "ótimo") + " 10x 👍 entrega-rápida"
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(words("t").alias("w")).first().w == [
        "ótimo", "produto", "ótimo", "x", "entrega", "rápida"]


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(-23.55, -46.63, -22.91, -43.17)], "a double, b double, c double, d double")
    km = df.select(haversine_km("a", "b", "c", "d").alias("km")).first().km
    assert 355 < km < 365


def test_bernoulli_keep_is_deterministic_and_near_fraction(spark):
    df = spark.range(20000).withColumn("k", F.col("id").cast("string"))
    a = df.where(bernoulli_keep(0.1, 7, "k"))
    b = df.repartition(13).where(bernoulli_keep(0.1, 7, "k"))
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    assert 1800 < a.count() < 2200


def test_time_arithmetic_ignores_session_time_zone(spark):
    import datetime as dt

    from marketlens.functions.calendar import epoch_micros, hour_start, seconds_between
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2023, 3, 11, 12, 30), dt.datetime(2023, 3, 12, 12))],
                                   "a timestamp_ntz, b timestamp_ntz")
        r = df.select(seconds_between("b", "a").alias("s"), hour_start("a").alias("h"),
                      epoch_micros("a").alias("e")).first()
        assert r.s == 84600.0
        assert r.h == dt.datetime(2023, 3, 11, 12, 0)
        assert r.e == 1678537800 * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
