"""A small hand-made data set covering the attribution rules' corner cases.

Visitor a: the latest paid visit wins over a later organic one.
Visitor b: a later paid visit hides a purchase, leaving spend without revenue.
Visitor c: a lead at the very instant of its visit; the earlier of two leads.
Visitor d: a lead with an amount that is not a purchase.
Visitors e, f, z: organic only; NULL medium; a lead with no visit.
Visitor g: purchase by reason alone; a NULL campaign; a month without cost.
Visitor h: two paid visits at the same instant.
Spend: two records summed, platform precedence and unmatched spend.
"""

from __future__ import annotations

from datetime import datetime

from adtrail import schemas
from adtrail.sources.tables import Inputs

SALE = "Успешная продажа"


def ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


SESSIONS = [
    ("a", "2024-05-01 09:00:00", "vk", "cpc", "alpha"),
    ("a", "2024-05-02 09:00:00", "yandex", "cpc", "beta"),
    ("a", "2024-05-03 09:00:00", "google", "organic", None),
    ("b", "2024-05-01 10:00:00", "vk", "cpc", "alpha"),
    ("b", "2024-05-04 10:00:00", "vk", "cpc", "alpha"),
    ("c", "2024-05-01 12:00:00", "vk", "cpc", "alpha"),
    ("d", "2024-05-01 13:00:00", "vk", "cpc", "alpha"),
    ("e", "2024-05-02 08:00:00", "google", "organic", None),
    ("f", "2024-05-02 09:30:00", "direct", None, None),
    ("g", "2024-06-01 07:00:00", "vk", "cpc", None),
    ("h", "2024-05-02 11:00:00", "yandex", "cpc", "beta"),
    ("h", "2024-05-02 11:00:00", "vk", "cpc", "alpha"),
]

LEADS = [
    ("a", "L1", "2024-05-05 21:00:00", 1000, SALE, 142),
    ("b", "L2", "2024-05-02 10:00:00", 700, SALE, 142),
    ("c", "L3", "2024-05-01 12:00:00", 500, None, 142),
    ("c", "L4", "2024-05-06 12:00:00", 900, SALE, 142),
    ("d", "L5", "2024-05-03 13:00:00", 300, "lost", 143),
    ("e", "L6", "2024-05-04 08:00:00", 400, SALE, 142),
    ("g", "L7", "2024-06-11 07:00:00", 250, SALE, 141),
    ("z", "L8", "2024-05-01 00:00:00", 999, SALE, 142),
]

VK_ADS = [
    ("2024-05-01 00:00:00", "vk", "cpc", "alpha", 60),
    ("2024-05-01 18:00:00", "vk", "cpc", "alpha", 40),
    ("2024-05-01 00:00:00", "vk", "organic", "alpha", 5),
    ("2024-05-04 00:00:00", "vk", "cpc", "alpha", 50),
    ("2024-05-09 00:00:00", "vk", "cpc", "alpha", 80),
    ("2024-06-01 00:00:00", "vk", "cpc", None, 30),
]

YA_ADS = [
    ("2024-05-01 00:00:00", "vk", "cpc", "alpha", 7),
    ("2024-05-02 00:00:00", "yandex", "cpc", "beta", 200),
]


def inputs(spark, sessions=None, leads=None, vk=None, ya=None) -> Inputs:
    s = [(v, ts(t), None, src, m, c) for v, t, src, m, c in (SESSIONS if sessions is None else sessions)]
    lead = [(v, i, ts(t), a, r, st) for v, i, t, a, r, st in (LEADS if leads is None else leads)]
    vk_rows = [(ts(t), *rest) for t, *rest in (VK_ADS if vk is None else vk)]
    ya_rows = [(ts(t), *rest) for t, *rest in (YA_ADS if ya is None else ya)]
    return Inputs(
        sessions=spark.createDataFrame(s, schemas.SESSIONS),
        leads=spark.createDataFrame(lead, schemas.LEADS),
        vk_ads=spark.createDataFrame(vk_rows, schemas.AD_SPEND),
        ya_ads=spark.createDataFrame(ya_rows, schemas.AD_SPEND),
    )
