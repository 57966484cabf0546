import pytest
from pyspark.sql import functions as F

from citylens.functions.cleaning import integral_key, parse_decimal_comma
from citylens.functions.labels import (air_band, canonical_mode, route_band, severity_label, severity_score,
                                       traffic_band, visual_band)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("text,label,score", [
    ("Très Grave", 1, 2), ("élevé", 1, 3), ("4", 1, 2), ("Léger", 0, 2), ("3", 0, 2), ("n/a", None, 2),
    ("inconnu", None, 2), ("Grave", 1, 2), ("mortel", 1, 2), ("grave", 1, 4), ("très grave", 1, 5),
    ("faible", 0, 1), (" Moyen ", 0, 2), ("tres_grave", 1, 2), ("4.0", 1, 2), ("", None, 2), (None, None, 2),
    ("nan", None, 2)])
def test_severity(spark, text, label, score):
    assert one(spark, severity_label, text) == label
    assert one(spark, severity_score, text) == score


@pytest.mark.parametrize("raw,mode", [("metro", "métro"), ("METRO", "métro"), ("BUS ", "bus"), ("car", "voiture"),
                                      (" trottinette", "trottinette"), ("Vélo", "vélo"), ("", None), (None, None)])
def test_canonical_mode(spark, raw, mode):
    assert one(spark, canonical_mode, raw) == mode


@pytest.mark.parametrize("text,value", [("1 500,5", 1500.5), ("0,85", 0.85), ("1.234", 1.234), ("0,8 %", None),
                                        ("n/a", None), ("", None), ("nan", None), ("inf", None)])
def test_decimal_comma(spark, text, value):
    assert one(spark, parse_decimal_comma, text) == value


@pytest.mark.parametrize("text,value", [("123", 123), ("123.0", 123), (" 123 ", 123), ("", None), ("x", None),
                                        ("12.5", None)])
def test_integral_key(spark, text, value):
    assert one(spark, integral_key, text) == value


def test_bands(spark):
    assert [one(spark, traffic_band, v, "double") for v in [1.9, 2.0, 2.99, 4.99, 5.0]] == \
        ["FLUIDE", "MODÉRÉ", "MODÉRÉ", "CHARGÉ", "CRITIQUE"]
    assert [one(spark, air_band, v, "double") for v in [50.0, 50.01, 100.0, 150.0, 151.0]] == \
        ["Bon", "Modéré", "Modéré", "Mauvais", "Dangereux"]
    assert [one(spark, visual_band, v, "double") for v in [250.0, 750.0, 1500.0, 1500.5]] == \
        ["Rapide", "Correct", "Lent", "Critique"]
    assert [one(spark, route_band, v, "double") for v in [-0.3, 0.0, 0.3, 0.6, 0.61]] == \
        ["À Éviter", "Moyen", "Bon", "Très Bon", "Excellent"]
    assert one(spark, traffic_band, None, "double") is None
