"""Code tables of the travel survey editions.

The codes are match keys: spelling, case, spaces and Unicode form all matter
(``'A3_Voiture passger'`` is the survey's own spelling, and ``'A5_Vélo'`` uses
the single code point U+00E9).
"""

from __future__ import annotations

# Recent edition, main trip mode (MODP_H7) to the five-label scheme.
# Unknown, missing and 'A6_Autres' codes take TRIP_MODE_5_DEFAULT.
TRIP_MODE_5_2018 = {
    "A1_TC": "pt",
    "A2_Voiture conducteur": "car",
    "A3_Voiture passger": "car_passenger",
    "A4_2RM": "car",
    "A5_Vélo": "bike",
    "A7_Marche": "walk",
}
TRIP_MODE_5_DEFAULT = "pt"

# Recent edition, main trip mode (MODP_H7) to the seven-label scheme.
TRIP_MODE_7_2018 = {
    "A1_TC": "pt",
    "A2_Voiture conducteur": "car",
    "A3_Voiture passger": "car_passenger",
    "A4_2RM": "2RM",
    "A5_Vélo": "bike",
    "A7_Marche": "walk",
}
TRIP_MODE_7_DEFAULT = "other"

# Codes that are known to the main-mode table: the six mapped ones and 'A6_Autres'.
KNOWN_TRIP_MODE_CODES_2018 = tuple(TRIP_MODE_7_2018) + ("A6_Autres",)

# Recent edition, leg means of transport (MOYEN, before any ',') to the
# seven-label leg scheme, grouped by label.  Unknown and missing codes are 'other'.
LEG_MODE_7_2018 = {
    **dict.fromkeys(["B11", "B12", "B13", "B14", "B15", "B525", "B526", "B527", "B528"], "pt"),
    "B21": "car",
    "B22": "car_passenger",
    **dict.fromkeys(["B31", "B32"], "2RM"),
    "B40": "bike",
    **dict.fromkeys(["B61", "B611", "B614", "B615", "B616", "B62", "B621", "B622"], "walk"),
    **dict.fromkeys(["B521", "B522", "B524", "B529"], "outside"),
    **dict.fromkeys(["B51", "B511", "B512", "B513", "B52", "B523"], "other"),
}
LEG_MODE_7_DEFAULT = "other"

# The five-label leg scheme is the seven-label one with these labels merged.
LEG_MODE_5_MERGES = {"other": "pt", "2RM": "car"}

# Older edition, main trip mode (MODP_H7, numeric) to its single five-label scheme.
# 6, any other value and missing give TRIP_MODE_2010_DEFAULT.
TRIP_MODE_2010 = {
    1: "pt",
    2: "car",
    3: "car_passenger",
    4: "car",
    5: "bike",
    7: "walk",
}
TRIP_MODE_2010_DEFAULT = "pt"

# Older edition, trip purpose (ORMOT_H9, DESTMOT_H9) to its label; anything else is 'other'.
PURPOSE_2010 = {
    1: "home",
    2: "work",
    3: "work",
    4: "education",
    5: "shop",
    6: "other",
    7: "other",
    8: "leisure",
}
PURPOSE_DEFAULT = "other"

# Older edition, SEXE code to label; any other value is missing.
SEX_2010 = {1: "male", 2: "female"}

# Upper bounds of the equivalised income classes (right-closed bins).
INCOME_CLASS_BOUNDS = [800, 1200, 1600, 2000, 2400, 3000, 3500, 4500, 5500, 1e6]

# The region the survey covers; a study area outside it makes no sense.
SURVEY_REGION = 11

# Labels a leg keeps when its trip's sequence of car and transit legs is built.
SEQUENCE_LABELS = ("car", "pt")
