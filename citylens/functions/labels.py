"""Domain labels: transport modes, severities and the bands used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citylens.functions.cleaning import NUMBER_PATTERN, col_

#: Spellings folded to a single transport mode after trimming and lower-casing.
MODE_SYNONYMS = {"metro": "métro", "car": "voiture"}

#: Modes shown first in menus, in this order; others follow alphabetically.
MODE_DISPLAY_ORDER = ["bus", "métro", "tram", "voiture"]

#: Accented letters folded before matching severity words, and their plain forms.
ACCENTS_FROM = "éèêàîïôùç"
ACCENTS_TO = "eeeaiiouc"

#: Severity words meaning a severe accident (label 1) and a mild one (label 0).
SEVERE_WORDS = ["grave", "tres grave", "tres_grave", "tresgrave", "eleve", "mortel", "fatal"]
MILD_WORDS = ["faible", "moyen", "mineur", "leger", "legere", "modere"]

#: Exact severity texts and their 1-5 score; anything else scores 2.
SEVERITY_SCORES = {"faible": 1, "moyen": 2, "élevé": 3, "grave": 4, "très grave": 5}


def canonical_mode(c: Column | str) -> Column:
    """Trim and lower a transport mode, fold synonyms, blank to null."""
    m = F.lower(F.trim(col_(c)))
    out = m
    for raw, canon in MODE_SYNONYMS.items():
        out = F.when(m == raw, F.lit(canon)).otherwise(out)
    return F.when(m != "", out)


def mode_display_rank(c: Column | str) -> Column:
    """0-based rank among the preferred modes; others share the next rank."""
    c = col_(c)
    expr = F.lit(len(MODE_DISPLAY_ORDER))
    for i, m in reversed(list(enumerate(MODE_DISPLAY_ORDER))):
        expr = F.when(c == m, F.lit(i)).otherwise(expr)
    return expr


def severity_label(c: Column | str) -> Column:
    """1 for a severe accident, 0 for a mild one, null when unknown."""
    t = F.translate(F.lower(F.trim(col_(c))), ACCENTS_FROM, ACCENTS_TO)
    num = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return (F.when(t.isin(*SEVERE_WORDS), F.lit(1))
            .when(t.isin(*MILD_WORDS), F.lit(0))
            .when(num.isNotNull(), F.when(num >= 4, F.lit(1)).otherwise(F.lit(0)))
            .cast("int"))


def severity_score(c: Column | str) -> Column:
    """Score 1-5 of an exact severity text; 2 for anything else."""
    c = col_(c)
    expr = F.lit(2)
    for text, score in SEVERITY_SCORES.items():
        expr = F.when(c == text, F.lit(score)).otherwise(expr)
    return expr.cast("int")


def _band(c: Column, bounds: list[tuple[float, str]], last: str, inclusive: bool) -> Column:
    expr = None
    for bound, name in bounds:
        cond = (c <= bound) if inclusive else (c < bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(c.isNotNull(), expr.otherwise(F.lit(last)))


#: Traffic level of a congestion value (upper bounds are exclusive).
TRAFFIC_BANDS = [(2, "FLUIDE"), (3, "MODÉRÉ"), (5, "CHARGÉ")]
#: Air quality of an AQI value (upper bounds inclusive).
AIR_BANDS = [(50, "Bon"), (100, "Modéré"), (150, "Mauvais")]
#: Speed of a dashboard visual in milliseconds (upper bounds inclusive).
VISUAL_BANDS = [(250, "Rapide"), (750, "Correct"), (1500, "Lent")]
#: Recommendation for a route-quality score in [-1, 1] (upper bounds inclusive).
ROUTE_BANDS = [(-0.3, "À Éviter"), (0.0, "Moyen"), (0.3, "Bon"), (0.6, "Très Bon")]
#: Level of a zone risk probability (upper bounds inclusive).
RISK_BANDS = [(0.35, "low"), (0.65, "medium")]


def traffic_band(c: Column | str) -> Column:
    return _band(col_(c), TRAFFIC_BANDS, "CRITIQUE", inclusive=False)


def air_band(c: Column | str) -> Column:
    return _band(col_(c), AIR_BANDS, "Dangereux", inclusive=True)


def visual_band(c: Column | str) -> Column:
    return _band(col_(c), VISUAL_BANDS, "Critique", inclusive=True)


def route_band(c: Column | str) -> Column:
    return _band(col_(c), ROUTE_BANDS, "Excellent", inclusive=True)


def risk_band(c: Column | str) -> Column:
    return _band(col_(c), RISK_BANDS, "high", inclusive=True)


def route_request_label(score: Column | str) -> Column:
    """GOOD when a 0-100 route score is at least 50, else BAD."""
    s = col_(score)
    return F.when(s.isNotNull(), F.when(s < 50, F.lit("BAD")).otherwise(F.lit("GOOD")))
