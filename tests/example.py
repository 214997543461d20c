"""A ten-keyword pricing example with hand-computed bids under both rule sets.

Each keyword has one attribute row and one performance row; the ad group is
``AG-X-<market>-MK_<make>-MO_<model>-YR_<yy>``.  The inventories hold one row
per vehicle and the revenue table one row per model.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from bidwright import schemas
from bidwright.sources.tables import Inputs

# kw_id, keyword, market, make, model, yy, match_type, qs, first, top, clicks, conversions
KEYWORDS = [
    (1, "accord 2013", "DAL", "Honda", "Accord", 13, "Exact", 9, 10.0, 8.0, 400, 12),
    (2, "used accord 2013", "DAL", "Honda", "Accord", 13, "Broad", 8, 9.0, 7.0, 100, 8),
    (3, "accord 2014 dal", "DAL", "Honda", "Accord", 14, "Exact", 8, 10.0, 8.0, 300, 6),
    (4, "accord 2014 atl", "ATL", "Honda", "Accord", 14, "Exact", 8, 10.0, 8.0, 100, 6),
    (5, "accord 2015", "ATL", "Honda", "Accord", 15, "Broad", 4, 5.0, 2.0, 100, 1),
    (6, "rio 2015", "DAL", "Kia", "Rio", 15, "Exact", 9, 3.0, 2.0, 200, 10),
    (7, "x5 2016", "ATL", "BMW", "X5", 16, "Exact", 9, 5.0, 4.0, 100, 20),
    (8, "camry 2015", "DAL", "Toyota", "Camry", 15, "Exact", 7, 5.0, 2.0, 100, 2),
    (9, "Camry 2015", "ATL", "Toyota", "Camry", 15, "Exact", 8, 5.0, 2.0, 100, 3),
    (10, "camry deals", "DAL", "Toyota", "Camry", 15, "Phrase", 6, 2.0, 1.0, 500, 16),
]

# make, model, year, onsite units, historical average units, revenue per sale
VEHICLES = [
    ("Honda", "Accord", 2013, 15, 20, 200.0),
    ("Honda", "Accord", 2014, 10, 20, 200.0),
    ("Honda", "Accord", 2015, 20, 20, 200.0),
    ("Kia", "Rio", 2015, 30, 20, 100.0),
    ("BMW", "X5", 2016, 5, 5, 500.0),
    ("Toyota", "Camry", 2015, 25, 20, 150.0),
]

# kw_id: (tier, b0, b1, b2, cap, b3, b4, bid), rounded to 6 places
CODED = {
    1: ("keyword", 6, 0.75, 0.75, 10, 0.75, 0.75, 0.75),
    2: ("ad_group", 8, 1, 1, 9, 1, 1, 0.75),
    3: ("vehicle", 6, 1.5, 0.02475, 10, 0.02475, 0.02475, 0.02475),
    4: ("vehicle", 6, 1.5, -0.099, 10, -0.099, -0.099, -0.099),
    5: ("model", 6.6, 6.6, -0.1089, 2.3, 2.3, 2.3, 2.3),
    6: ("estimate", 3, 3, 0.012375, 3, 0.012375, 0.012375, 0.012375),
    7: ("keyword", 100, 100, 100, 5, 5, 12, 12),
    8: ("ad_group", 9, 9, 9, 10, 9, 9, 9),
    9: ("ad_group", 9, 9, 9, 10, 9, 9, 9),
    10: ("keyword", 4.8, 4.8, 4.8, 4.4, 4.4, 4.4, 4.4),
}

DOCUMENTED = {
    1: ("keyword", 6, 5.25, 5.25, 10, 5.25, 5.25, 5.25),
    2: ("ad_group", 8, 7, 7, 9, 7, 7, 5.25),
    3: ("vehicle", 6, 4.5, 4.058036, 10, 4.058036, 4.058036, 4.058036),
    4: ("vehicle", 6, 4.5, 6.267857, 10, 6.267857, 6.267857, 6.267857),
    5: ("model", 6.6, 6.6, 9.192857, 2.3, 2.3, 2.3, 2.3),
    6: ("estimate", 3, 3, 3, 3, 3, 3, 3),
    7: ("keyword", 100, 100, 100, 5, 5, 5, 5),
    8: ("ad_group", 4.5, 4.5, 4.5, 3.5, 3.5, 3.5, 3.5),
    9: ("vehicle", 4.5, 4.5, 6.267857, 5, 5, 5, 5),
    10: ("keyword", 4.8, 4.8, 4.8, 1.5, 1.5, 1.5, 1.5),
}


def keyword_rows(keywords=KEYWORDS):
    return [
        (f"AG-X-{m}", f"AG-X-{m}-MK_{mk}-MO_{mo}-YR_{yy}", kw, kid, mt, qs, first, top)
        for kid, kw, m, mk, mo, yy, mt, qs, first, top, _, _ in keywords
    ]


def performance_rows(keywords=KEYWORDS):
    return [(kid, str(clicks * 20), clicks, clicks / 2, conv) for kid, *_, clicks, conv in keywords]


def example_inputs(spark: SparkSession, keywords=KEYWORDS, performance=None, vehicles=VEHICLES,
                   revenue=None) -> Inputs:
    perf = performance if performance is not None else performance_rows(keywords)
    rev = revenue if revenue is not None else sorted(
        {(f"{mk} {mo}", mk, mo, ars) for mk, mo, _, _, _, ars in vehicles}
    )
    return Inputs(
        keywords=spark.createDataFrame(keyword_rows(keywords), schemas.KW_ATTRIBUTES),
        performance=spark.createDataFrame(perf, schemas.KW_PERFORMANCE),
        inventory_current=spark.createDataFrame(
            [(mk, mo, y, cur) for mk, mo, y, cur, _, _ in vehicles], schemas.INVENTORY_CURRENT
        ),
        inventory_history=spark.createDataFrame(
            [(mk, mo, y, hist) for mk, mo, y, _, hist, _ in vehicles], schemas.INVENTORY_HISTORICAL
        ),
        revenue=spark.createDataFrame(rev, schemas.MAKE_MODEL_ASR),
    )
