"""Reference SQL (DuckDB dialect) for the named jobs, used to test them.

Each constant states in plain SQL what one job returns, over the input
tables registered as views under their own names.  The statements are
written from the jobs' definitions, independently of the DataFrame code, so
comparing the two checks both.  Jobs whose result is approximate, iterative
or a side effect have no entry.
"""

from __future__ import annotations

# Ad group name patterns: market, make and model (regex group 1); the whole
# name must match.
_MARKET = r"(?s)^.*?-.-(.*)-MK..*$"
_MAKE = r"(?s)^.*?-MK.(.*)-MO..*$"
_MODEL = r"(?s)^.*?-MO.(.*)-YR..*$"


def _field(pattern: str, col: str = "ad_group") -> str:
    return f"CASE WHEN regexp_matches({col}, '{pattern}') THEN regexp_extract({col}, '{pattern}', 1) END"


def _year(col: str = "ad_group") -> str:
    return (
        f"CASE WHEN length({col}) >= 2 AND regexp_matches(right({col}, 2), '^ *[+-]?[0-9]+ *$') "
        f"THEN CAST(2000 + CAST(trim(right({col}, 2)) AS INTEGER) AS INTEGER) END"
    )


def _cvr(conv: str = "conversion", clicks: str = "clicks") -> str:
    return f"CAST(sum({conv}) AS DOUBLE) / NULLIF(CAST(sum({clicks}) AS DOUBLE), 0)"


# Shared relations: parsed keywords, facts, the four rollups, table-wide values.
BASE_CTES = f"""
kw AS (
  SELECT *, lower(keyword) AS keyword_key,
         {_field(_MARKET)} AS market, {_field(_MAKE)} AS make, {_field(_MODEL)} AS model,
         {_year()} AS year
  FROM kw_attributes),
facts AS (
  SELECT k.*, p.impression, p.clicks, p.cost, p.conversion
  FROM kw_performance p JOIN kw k ON p.kw_id = k.kw_id),
ag AS (SELECT ad_group, CAST(sum(conversion) AS BIGINT) AS conversions, {_cvr()} AS cvr
       FROM facts GROUP BY ad_group),
veh AS (SELECT make, model, year, CAST(sum(conversion) AS BIGINT) AS conversions, {_cvr()} AS cvr
        FROM facts GROUP BY make, model, year),
mdl AS (SELECT make, model, CAST(sum(conversion) AS BIGINT) AS conversions, {_cvr()} AS cvr
        FROM facts GROUP BY make, model),
mkt AS (SELECT market, CAST(sum(conversion) AS BIGINT) AS conversions, {_cvr()} AS cvr
        FROM facts GROUP BY market),
site AS (SELECT CAST(sum(conversion) AS BIGINT) AS conversions, {_cvr()} AS cvr FROM kw_performance),
meantop AS (SELECT avg(est_top_page_bid) AS mean_top FROM kw_attributes),
cur AS (SELECT lower(make) AS make_key, lower(model) AS model_key, year,
               CAST(sum(current_onsite_inventory) AS BIGINT) AS cur
        FROM inventory_current_onsite
        WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3),
hist AS (SELECT lower(make) AS make_key, lower(model) AS model_key, year,
                CAST(sum(hist_avg_inv) AS BIGINT) AS hist
         FROM inventory_historical
         WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3),
rev AS (SELECT rk, asr FROM (
          SELECT lower(makemodel) AS rk, asr,
                 row_number() OVER (PARTITION BY lower(makemodel) ORDER BY makemodel, asr NULLS LAST) AS rn
          FROM make_model_asr WHERE makemodel IS NOT NULL) WHERE rn = 1)
"""

# Per keyword text: representative row, every rollup lookup and the coded steps.
CODED_CTES = BASE_CTES + f""",
keys AS (SELECT DISTINCT keyword_key FROM kw WHERE keyword IS NOT NULL),
rep AS (SELECT keyword_key, kw_id, make, model, year, match_type FROM (
          SELECT *, row_number() OVER (PARTITION BY keyword_key
                    ORDER BY kw_id NULLS LAST, ad_group NULLS LAST, match_type NULLS LAST) AS rn
          FROM kw WHERE keyword IS NOT NULL) WHERE rn = 1),
kwcvr AS (SELECT keyword_key, CAST(sum(conversion) AS BIGINT) AS conversions, {_cvr()} AS cvr
          FROM facts WHERE keyword IS NOT NULL GROUP BY keyword_key),
ag_l AS (SELECT ag_key, conversions, cvr FROM (
           SELECT lower(ad_group) AS ag_key, conversions, cvr,
                  row_number() OVER (PARTITION BY lower(ad_group) ORDER BY ad_group) AS rn
           FROM ag WHERE ad_group IS NOT NULL) WHERE rn = 1),
kwag AS (SELECT DISTINCT keyword_key, ad_group FROM kw WHERE keyword IS NOT NULL AND ad_group IS NOT NULL),
agtot AS (
  SELECT k.keyword_key,
         CAST(coalesce(sum(coalesce(l.conversions, 0)), 0) AS BIGINT) AS ag_conv,
         CASE WHEN bool_or(l.ag_key IS NOT NULL AND l.cvr IS NULL) THEN NULL
              ELSE coalesce(sum(l.cvr), 0.0) END AS ag_cvr
  FROM keys k LEFT JOIN kwag g ON k.keyword_key = g.keyword_key
              LEFT JOIN ag_l l ON lower(g.ad_group) = l.ag_key
  GROUP BY k.keyword_key),
kwmkt AS (SELECT DISTINCT keyword_key, market FROM kw WHERE keyword IS NOT NULL AND market IS NOT NULL),
mktcvr AS (SELECT k.keyword_key, avg(m.cvr) AS mkt_cvr
           FROM keys k LEFT JOIN kwmkt x ON k.keyword_key = x.keyword_key
                       LEFT JOIN mkt m ON x.market = m.market
           GROUP BY k.keyword_key),
est AS (SELECT keyword_key, CAST(avg(qs) AS DOUBLE) AS qs, sum(est_first_pos_bid) AS first_sum,
               sum(est_top_page_bid) AS top_sum
        FROM kw WHERE keyword IS NOT NULL GROUP BY keyword_key),
veh_l AS (SELECT mk, mo, year, conversions, cvr FROM (
            SELECT lower(make) AS mk, lower(model) AS mo, year, conversions, cvr,
                   row_number() OVER (PARTITION BY lower(make), lower(model), year ORDER BY make, model) AS rn
            FROM veh WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL) WHERE rn = 1),
mdl_l AS (SELECT mk, mo, conversions, cvr FROM (
            SELECT lower(make) AS mk, lower(model) AS mo, conversions, cvr,
                   row_number() OVER (PARTITION BY lower(make), lower(model) ORDER BY make, model) AS rn
            FROM mdl WHERE make IS NOT NULL AND model IS NOT NULL) WHERE rn = 1),
lk AS (
  SELECT r.keyword_key, r.make, r.model, r.year, r.match_type,
         CAST(coalesce(c.conversions, 0) AS BIGINT) AS kw_conv, c.cvr AS kw_cvr,
         a.ag_conv, a.ag_cvr,
         CAST(coalesce(v.conversions, 0) AS BIGINT) AS veh_conv, v.cvr AS veh_cvr,
         CAST(coalesce(m.conversions, 0) AS BIGINT) AS mod_conv, m.cvr AS mod_cvr,
         e.qs, e.first_sum, e.top_sum, x.mkt_cvr, cu.cur, hi.hist, rv.asr AS ars,
         (SELECT cvr FROM site) AS site_cvr, (SELECT mean_top FROM meantop) AS mean_top
  FROM rep r
  LEFT JOIN kwcvr c ON r.keyword_key = c.keyword_key
  LEFT JOIN agtot a ON r.keyword_key = a.keyword_key
  LEFT JOIN veh_l v ON lower(r.make) = v.mk AND lower(r.model) = v.mo AND r.year = v.year
  LEFT JOIN mdl_l m ON lower(r.make) = m.mk AND lower(r.model) = m.mo
  LEFT JOIN est e ON r.keyword_key = e.keyword_key
  LEFT JOIN mktcvr x ON r.keyword_key = x.keyword_key
  LEFT JOIN cur cu ON lower(r.make) = cu.make_key AND lower(r.model) = cu.model_key AND r.year = cu.year
  LEFT JOIN hist hi ON lower(r.make) = hi.make_key AND lower(r.model) = hi.model_key AND r.year = hi.year
  LEFT JOIN rev rv ON lower(r.make || ' ' || r.model) = rv.rk),
c0 AS (SELECT *, CASE WHEN make IS NULL OR model IS NULL OR year IS NULL THEN NULL
                      WHEN kw_conv > 10 THEN 'keyword' WHEN ag_conv > 10 THEN 'ad_group'
                      WHEN veh_conv > 10 THEN 'vehicle' WHEN mod_conv > 10 THEN 'model'
                      ELSE 'estimate' END AS tier FROM lk),
c1 AS (SELECT *, CASE tier WHEN 'keyword' THEN kw_cvr * ars WHEN 'ad_group' THEN ag_cvr * ars
                           WHEN 'vehicle' THEN veh_cvr * ars WHEN 'model' THEN mod_cvr * ars
                           WHEN 'estimate' THEN first_sum END AS base_bid FROM c0),
c2 AS (SELECT *, CASE WHEN base_bid IS NULL THEN NULL WHEN hist IS NULL THEN base_bid
                      WHEN cur IS NULL THEN NULL
                      WHEN cur < hist THEN CAST(hist - cur AS DOUBLE) / NULLIF(hist, 0) * 50 * base_bid / 100
                      ELSE base_bid END AS b1 FROM c1),
c3 AS (SELECT *, CASE WHEN tier IS NULL THEN NULL
                      WHEN tier IN ('vehicle', 'model', 'estimate')
                        THEN CASE WHEN b1 IS NULL THEN NULL ELSE (site_cvr - mkt_cvr) / 2 * base_bid END
                      ELSE b1 END AS b2 FROM c2),
c4 AS (SELECT *, CASE WHEN qs > 7 THEN first_sum
                      WHEN qs > 5 AND qs <= 7 THEN CASE WHEN first_sum IS NULL OR mean_top IS NULL THEN NULL
                                                       ELSE greatest(first_sum, mean_top) END
                      ELSE top_sum * CAST(0.9 AS DOUBLE) + first_sum * CAST(0.1 AS DOUBLE) END AS cap FROM c3),
c5 AS (SELECT *, CASE WHEN base_bid IS NULL OR b2 IS NULL OR cap IS NULL THEN NULL
                      WHEN base_bid > cap THEN cap ELSE b2 END AS b3 FROM c4),
c6 AS (SELECT *, CASE WHEN b3 IS NULL THEN NULL WHEN b3 > 12 OR base_bid > 12 THEN CAST(12 AS DOUBLE)
                      ELSE b3 END AS b4 FROM c5),
exsib AS (SELECT DISTINCT g.keyword_key, e.keyword AS exact_keyword
          FROM kwag g JOIN (SELECT DISTINCT ad_group, keyword FROM kw
                            WHERE keyword IS NOT NULL AND ad_group IS NOT NULL AND lower(match_type) = 'exact') e
            ON g.ad_group = e.ad_group),
sibmin AS (SELECT s.keyword_key, min(t.b4) AS m FROM exsib s JOIN c6 t ON lower(s.exact_keyword) = t.keyword_key
           GROUP BY s.keyword_key),
priced AS (SELECT c6.*, CASE WHEN lower(c6.match_type) = 'broad' AND c6.b4 IS NOT NULL AND s.m IS NOT NULL
                             THEN least(c6.b4, s.m) ELSE c6.b4 END AS bid
           FROM c6 LEFT JOIN sibmin s ON c6.keyword_key = s.keyword_key),
pairs AS (SELECT DISTINCT keyword_key, kw_id FROM kw WHERE keyword IS NOT NULL AND kw_id IS NOT NULL)
"""

# Per keyword id: its unit row, its own levels and the documented steps.
DOCUMENTED_CTES = BASE_CTES + f""",
units AS (SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY kw_id ORDER BY ad_group NULLS LAST, keyword NULLS LAST,
                      match_type NULLS LAST, campaign NULLS LAST, qs NULLS LAST, est_first_pos_bid NULLS LAST,
                      est_top_page_bid NULLS LAST) AS rn
            FROM kw WHERE kw_id IS NOT NULL) WHERE rn = 1),
own AS (SELECT kw_id, sum(conversion) AS conv, sum(clicks) AS clk FROM kw_performance
        WHERE kw_id IS NOT NULL GROUP BY kw_id),
d0 AS (
  SELECT u.*, CAST(coalesce(o.conv, 0) AS BIGINT) AS own_conv,
         CAST(o.conv AS DOUBLE) / NULLIF(CAST(o.clk AS DOUBLE), 0) AS own_cvr,
         CAST(coalesce(a.conversions, 0) AS BIGINT) AS ag_conv, a.cvr AS ag_cvr,
         CAST(coalesce(v.conversions, 0) AS BIGINT) AS veh_conv, v.cvr AS veh_cvr,
         CAST(coalesce(m.conversions, 0) AS BIGINT) AS mod_conv, m.cvr AS mod_cvr,
         x.cvr AS mkt_cvr, cu.cur, hi.hist, rv.asr AS ars, (SELECT cvr FROM site) AS site_cvr
  FROM units u
  LEFT JOIN own o ON u.kw_id = o.kw_id
  LEFT JOIN ag a ON u.ad_group = a.ad_group
  LEFT JOIN veh v ON u.make = v.make AND u.model = v.model AND u.year = v.year
  LEFT JOIN mdl m ON u.make = m.make AND u.model = m.model
  LEFT JOIN mkt x ON u.market = x.market
  LEFT JOIN cur cu ON lower(u.make) = cu.make_key AND lower(u.model) = cu.model_key AND u.year = cu.year
  LEFT JOIN hist hi ON lower(u.make) = hi.make_key AND lower(u.model) = hi.model_key AND u.year = hi.year
  LEFT JOIN rev rv ON lower(u.make || ' ' || u.model) = rv.rk),
d1 AS (SELECT *, CASE WHEN make IS NULL OR model IS NULL OR year IS NULL THEN NULL
                      WHEN own_conv > 10 THEN 'keyword' WHEN ag_conv > 10 THEN 'ad_group'
                      WHEN veh_conv > 10 THEN 'vehicle' WHEN mod_conv > 10 THEN 'model'
                      ELSE 'estimate' END AS tier FROM d0),
d2 AS (SELECT *, CASE tier WHEN 'keyword' THEN own_cvr * ars WHEN 'ad_group' THEN ag_cvr * ars
                           WHEN 'vehicle' THEN veh_cvr * ars WHEN 'model' THEN mod_cvr * ars
                           WHEN 'estimate' THEN est_first_pos_bid END AS base_bid FROM d1),
d3 AS (SELECT *, CASE WHEN base_bid IS NULL THEN NULL WHEN hist IS NULL THEN base_bid
                      WHEN cur IS NULL THEN NULL
                      WHEN cur < hist THEN base_bid * (1 - CAST(hist - cur AS DOUBLE) / NULLIF(hist, 0) / 2)
                      ELSE base_bid END AS b1 FROM d2),
d4 AS (SELECT *, CASE WHEN tier IS NULL THEN NULL
                      WHEN tier IN ('vehicle', 'model') THEN
                        CASE WHEN b1 IS NULL OR mkt_cvr IS NULL OR site_cvr IS NULL OR site_cvr = 0 THEN NULL
                             ELSE b1 * (1 + (mkt_cvr / site_cvr - 1) / 2) END
                      ELSE b1 END AS b2 FROM d3),
d5 AS (SELECT *, CASE WHEN qs > 7 THEN est_first_pos_bid
                      WHEN qs > 5 AND qs <= 7 THEN (est_top_page_bid + est_first_pos_bid) / 2
                      ELSE est_top_page_bid * CAST(0.9 AS DOUBLE) + est_first_pos_bid * CAST(0.1 AS DOUBLE)
                 END AS cap FROM d4),
d6 AS (SELECT *, CASE WHEN b2 IS NULL OR cap IS NULL THEN NULL ELSE least(b2, cap) END AS b3 FROM d5),
d7 AS (SELECT *, CASE WHEN b3 IS NULL THEN NULL ELSE least(b3, CAST(12 AS DOUBLE)) END AS b4 FROM d6),
dgrp AS (SELECT ad_group, min(b4) AS m FROM d7
         WHERE lower(match_type) = 'exact' AND ad_group IS NOT NULL GROUP BY ad_group),
dpriced AS (SELECT d7.*, CASE WHEN lower(d7.match_type) = 'broad' AND d7.b4 IS NOT NULL AND g.m IS NOT NULL
                              THEN least(d7.b4, g.m) ELSE d7.b4 END AS bid
            FROM d7 LEFT JOIN dgrp g ON d7.ad_group = g.ad_group)
"""

# Daily report: a fact's current version, and rows that arrived on time.
REPORT_CTES = """
cv AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY kw_id, report_date, device
                   ORDER BY loaded_at DESC, conversions DESC, cost DESC, clicks DESC, impressions DESC,
                   campaign DESC NULLS LAST, ad_group DESC NULLS LAST, keyword DESC NULLS LAST,
                   match_type DESC NULLS LAST) AS rn
         FROM kw_daily_report) WHERE rn = 1),
ontime AS (SELECT * FROM kw_daily_report
           WHERE epoch_us(loaded_at) < (date_diff('day', DATE '1970-01-01', report_date) + 4) * 86400000000),
cv_ontime AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY kw_id, report_date, device
                   ORDER BY loaded_at DESC, conversions DESC, cost DESC, clicks DESC, impressions DESC,
                   campaign DESC NULLS LAST, ad_group DESC NULLS LAST, keyword DESC NULLS LAST,
                   match_type DESC NULLS LAST) AS rn
         FROM ontime) WHERE rn = 1),
l120 AS (SELECT kw_id, CAST(CAST(sum(impressions) AS BIGINT) AS VARCHAR) AS impression,
                CAST(sum(clicks) AS BIGINT) AS clicks, sum(cost) AS cost,
                CAST(sum(conversions) AS BIGINT) AS conversion
         FROM cv WHERE report_date BETWEEN DATE '2026-11-28' - INTERVAL 119 DAY AND DATE '2026-11-28'
         GROUP BY kw_id)
"""


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select.strip()}\n"


_CVR_ROLLUP = "SELECT {keys}, CAST(sum(conversion) AS BIGINT) AS conversions, " + _cvr() + " AS cvr FROM facts GROUP BY {keys}"

AD_GROUP_DIMENSIONS_SQL = _with(BASE_CTES, "SELECT DISTINCT ad_group, market, make, model, year FROM kw WHERE ad_group IS NOT NULL")
EXTRACT_MAKE_MODEL_SQL = _with(BASE_CTES, "SELECT kw_id, ad_group, make, model FROM kw")
EXTRACT_YEAR_SQL = _with(BASE_CTES, "SELECT kw_id, ad_group, year FROM kw")
EXTRACT_MARKET_SQL = _with(BASE_CTES, "SELECT kw_id, ad_group, market FROM kw")
KEYWORD_FILTER_SQL = "SELECT * FROM kw_attributes WHERE lower(keyword) = lower('used cars for sale')"
MATCH_TYPE_FILTER_SQL = "SELECT * FROM kw_attributes WHERE lower(match_type) = 'broad'"
DISTINCT_KEYWORDS_SQL = "SELECT DISTINCT keyword FROM kw_attributes WHERE keyword IS NOT NULL"
KEYWORD_REPRESENTATIVE_SQL = _with(CODED_CTES, "SELECT keyword_key, kw_id, make, model, year, match_type FROM rep")
FAN_OUT_IDS_SQL = _with(CODED_CTES, "SELECT keyword_key, kw_id AS keyword_id FROM pairs")
PERFORMANCE_JOIN_SQL = (
    "SELECT p.kw_id, k.ad_group, k.keyword, k.match_type, p.impression, p.clicks, p.cost, p.conversion "
    "FROM kw_performance p JOIN kw_attributes k ON p.kw_id = k.kw_id"
)
KEYWORD_CVR_SQL = _with(CODED_CTES, "SELECT * FROM kwcvr")
AD_GROUP_CVR_SQL = _with(BASE_CTES, "SELECT * FROM ag")
VEHICLE_CVR_SQL = _with(BASE_CTES, "SELECT * FROM veh")
MODEL_CVR_SQL = _with(BASE_CTES, "SELECT * FROM mdl")
MARKET_CVR_SQL = _with(BASE_CTES, "SELECT * FROM mkt")
SITE_CVR_SQL = _with(BASE_CTES, "SELECT * FROM site")
KEYWORD_AD_GROUP_TOTALS_SQL = _with(CODED_CTES, "SELECT * FROM agtot")
KEYWORD_MARKET_CVR_SQL = _with(CODED_CTES, "SELECT * FROM mktcvr")
KEYWORD_ESTIMATES_SQL = _with(CODED_CTES, "SELECT * FROM est")
MEAN_TOP_PAGE_BID_SQL = "SELECT avg(est_top_page_bid) AS mean_top FROM kw_attributes"
CURRENT_INVENTORY_SQL = _with(BASE_CTES, "SELECT * FROM cur")
HISTORICAL_INVENTORY_SQL = _with(BASE_CTES, "SELECT * FROM hist")
MATERIALIZE_ROLLUPS_SQL = _with(BASE_CTES, """
SELECT 'ad_group' AS rollup_level, ad_group, NULL::VARCHAR AS market, NULL::VARCHAR AS make,
       NULL::VARCHAR AS model, NULL::INTEGER AS year, conversions, cvr FROM ag
UNION ALL SELECT 'vehicle', NULL, NULL, make, model, year, conversions, cvr FROM veh
UNION ALL SELECT 'model', NULL, NULL, make, model, NULL, conversions, cvr FROM mdl
UNION ALL SELECT 'market', NULL, market, NULL, NULL, NULL, conversions, cvr FROM mkt
""")
REVENUE_LOOKUP_SQL = _with(BASE_CTES, """
SELECT v.make, v.model, r.asr AS ars
FROM (SELECT DISTINCT make, model FROM kw WHERE make IS NOT NULL AND model IS NOT NULL) v
LEFT JOIN rev r ON lower(v.make || ' ' || v.model) = r.rk
""")
ROLLUP_LOOKUP_SQL = _with(CODED_CTES, """
SELECT keyword_key, kw_conv, kw_cvr, ag_conv, ag_cvr, veh_conv, veh_cvr,
       CASE WHEN year IS NULL THEN 0 ELSE mod_conv END AS mod_conv, CASE WHEN year IS NOT NULL THEN mod_cvr END AS mod_cvr
FROM lk
""")
INVENTORY_LOOKUP_SQL = _with(CODED_CTES, "SELECT keyword_key, cur, hist FROM lk")
ATTACH_GLOBALS_SQL = _with(CODED_CTES, """
SELECT keyword_key, (SELECT cvr FROM site) AS site_cvr, (SELECT mean_top FROM meantop) AS mean_top FROM keys
""")
EXACT_SIBLINGS_SQL = _with(CODED_CTES, "SELECT * FROM exsib")
BASE_BID_SQL = _with(CODED_CTES, "SELECT keyword_key, tier, base_bid FROM priced")
INVENTORY_ADJUSTMENT_SQL = _with(CODED_CTES, "SELECT keyword_key, b1 FROM priced")
MARKET_ADJUSTMENT_SQL = _with(CODED_CTES, "SELECT keyword_key, b2 FROM priced")
QUALITY_SCORE_CAP_SQL = _with(CODED_CTES, "SELECT keyword_key, cap, b3 FROM priced")
BID_CEILING_SQL = _with(CODED_CTES, "SELECT keyword_key, b4 FROM priced")
BROAD_MATCH_CAP_SQL = _with(CODED_CTES, "SELECT keyword_key, bid FROM priced")
KEYWORD_BIDS_SQL = _with(CODED_CTES, """
SELECT p.kw_id AS keyword_id, b.bid FROM pairs p LEFT JOIN priced b ON p.keyword_key = b.keyword_key
""")
BID_UPLOAD_CSV_SQL = _with(CODED_CTES, """
SELECT p.kw_id AS keyword_id, b.bid FROM pairs p JOIN priced b ON p.keyword_key = b.keyword_key
WHERE b.bid IS NOT NULL
""")
BID_ISSUES_SQL = _with(CODED_CTES, """
SELECT keyword_key, tier,
       CASE WHEN base_bid IS NULL THEN 'base_bid' WHEN b1 IS NULL THEN 'inventory_adjustment'
            WHEN b2 IS NULL THEN 'market_adjustment' WHEN b3 IS NULL THEN 'quality_score_cap' END AS step
FROM priced WHERE bid IS NULL
""")
THRESHOLD_SENSITIVITY_SQL = _with(CODED_CTES, """
SELECT t.threshold,
       CASE WHEN make IS NULL OR model IS NULL OR year IS NULL THEN NULL
            WHEN kw_conv > t.threshold THEN 'keyword' WHEN ag_conv > t.threshold THEN 'ad_group'
            WHEN veh_conv > t.threshold THEN 'vehicle' WHEN mod_conv > t.threshold THEN 'model'
            ELSE 'estimate' END AS tier,
       count(*) AS units
FROM lk CROSS JOIN (VALUES (5), (10), (20), (50)) AS t(threshold)
GROUP BY 1, 2
""")
CODED_BID_ANOMALIES_SQL = _with(CODED_CTES, """
SELECT p.keyword_key, p.kw_id AS keyword_id, b.bid, b.cap, b.bid < 0 AS negative,
       coalesce(b.cap IS NOT NULL AND b.bid > b.cap, false) AS above_cap
FROM pairs p JOIN priced b ON p.keyword_key = b.keyword_key
WHERE b.bid IS NOT NULL AND (b.bid < 0 OR (b.cap IS NOT NULL AND b.bid > b.cap))
""")
BROAD_EXACT_VIOLATIONS_SQL = _with(CODED_CTES, """
, rows_b AS (SELECT k.ad_group, k.kw_id, k.keyword_key, lower(k.match_type) AS mt, b.bid
             FROM kw k LEFT JOIN priced b ON k.keyword_key = b.keyword_key
             WHERE k.keyword IS NOT NULL AND k.kw_id IS NOT NULL AND k.ad_group IS NOT NULL),
  gmin AS (SELECT ad_group, min(bid) AS min_exact_bid FROM rows_b WHERE mt = 'exact' GROUP BY ad_group)
SELECT DISTINCT r.ad_group, r.kw_id AS keyword_id, r.keyword_key, r.bid, g.min_exact_bid
FROM rows_b r JOIN gmin g ON r.ad_group = g.ad_group
WHERE r.mt = 'broad' AND r.bid IS NOT NULL AND g.min_exact_bid IS NOT NULL AND r.bid > g.min_exact_bid
""")
AD_GROUP_BID_SUMMARY_SQL = _with(CODED_CTES, """
SELECT ad_group, count(*) AS ids, count(bid) AS priced, min(bid) AS min_bid, max(bid) AS max_bid,
       avg(bid) AS avg_bid
FROM (SELECT DISTINCT k.ad_group, k.keyword_key, k.kw_id, b.bid
      FROM kw k LEFT JOIN priced b ON k.keyword_key = b.keyword_key
      WHERE k.keyword IS NOT NULL AND k.kw_id IS NOT NULL AND k.ad_group IS NOT NULL)
GROUP BY ad_group
""")
BASE_BID_DOCUMENTED_SQL = _with(DOCUMENTED_CTES, "SELECT kw_id, tier, base_bid FROM dpriced")
INVENTORY_ADJUSTMENT_DOCUMENTED_SQL = _with(DOCUMENTED_CTES, "SELECT kw_id, b1 FROM dpriced")
MARKET_ADJUSTMENT_DOCUMENTED_SQL = _with(DOCUMENTED_CTES, "SELECT kw_id, b2 FROM dpriced")
QUALITY_SCORE_CAP_DOCUMENTED_SQL = _with(DOCUMENTED_CTES, "SELECT kw_id, cap, b3 FROM dpriced")
BID_CEILING_DOCUMENTED_SQL = _with(DOCUMENTED_CTES, "SELECT kw_id, b4 FROM dpriced")
BROAD_MATCH_CAP_DOCUMENTED_SQL = _with(DOCUMENTED_CTES, "SELECT kw_id, bid FROM dpriced")
KEYWORD_BIDS_DOCUMENTED_SQL = _with(DOCUMENTED_CTES, "SELECT kw_id AS keyword_id, bid FROM dpriced")
STOCK_LIMITED_KEYWORDS_SQL = _with(DOCUMENTED_CTES, """
SELECT kw_id, keyword, make, model, year, cur, hist, base_bid, b1, base_bid - b1 AS reduction
FROM dpriced WHERE b1 < base_bid
""")
MARKET_BID_SUMMARY_SQL = _with(DOCUMENTED_CTES, """
SELECT market, tier, count(*) AS ids, count(bid) AS priced, min(bid) AS min_bid, max(bid) AS max_bid,
       avg(bid) AS avg_bid
FROM dpriced GROUP BY market, tier
""")
BID_ISSUES_DOCUMENTED_SQL = _with(DOCUMENTED_CTES, """
SELECT kw_id, tier,
       CASE WHEN base_bid IS NULL THEN 'base_bid_documented' WHEN b1 IS NULL THEN 'inventory_adjustment_documented'
            WHEN b2 IS NULL THEN 'market_adjustment_documented' ELSE 'quality_score_cap_documented' END AS step
FROM dpriced WHERE bid IS NULL
""")
BID_CHANGE_REPORT_SQL = _with(DOCUMENTED_CTES, """
, prev AS (SELECT keyword_id, min(bid) AS bid FROM bid_upload_previous GROUP BY keyword_id)
SELECT coalesce(d.kw_id, p.keyword_id) AS keyword_id, p.bid AS previous_bid, d.bid AS new_bid,
       d.bid - p.bid AS change, (d.bid - p.bid) / NULLIF(p.bid, 0) AS change_share
FROM dpriced d FULL OUTER JOIN prev p ON d.kw_id = p.keyword_id
""")
_SPENT = """
, spent AS (SELECT u.kw_id, coalesce(sum(p.clicks), 0) AS clicks, coalesce(sum(p.cost), 0.0) AS cost,
                   coalesce(sum(p.conversion), 0) AS conversions
            FROM units u LEFT JOIN kw_performance p ON u.kw_id = p.kw_id GROUP BY u.kw_id)
"""
BUDGET_IMPACT_REPORT_SQL = _with(DOCUMENTED_CTES + _SPENT, """
SELECT market, count(bid) AS priced_ids,
       CAST(coalesce(sum(clicks) FILTER (WHERE bid IS NOT NULL), 0) AS BIGINT) AS clicks,
       coalesce(sum(cost) FILTER (WHERE bid IS NOT NULL), 0.0) AS cost,
       coalesce(sum(clicks * bid), 0.0) AS max_cost, count(*) - count(bid) AS unpriced_ids,
       coalesce(sum(cost) FILTER (WHERE bid IS NULL), 0.0) AS unpriced_cost
FROM dpriced JOIN spent USING (kw_id) GROUP BY market
""")
RETURN_ON_AD_SPEND_SQL = _with(DOCUMENTED_CTES + _SPENT, """
SELECT make, model, cost, conversions, conversions * asr AS revenue, conversions * asr / NULLIF(cost, 0) AS return_ratio
FROM (SELECT make, model, sum(cost) AS cost, CAST(sum(conversions) AS BIGINT) AS conversions
      FROM units JOIN spent USING (kw_id) GROUP BY make, model)
LEFT JOIN rev ON lower(make || ' ' || model) = rk
""")
VEHICLE_STOCK_STATUS_SQL = _with(BASE_CTES, """
SELECT coalesce(c.make_key, h.make_key) AS make_key, coalesce(c.model_key, h.model_key) AS model_key,
       coalesce(c.year, h.year) AS year, c.cur, h.hist,
       CASE WHEN h.hist IS NULL THEN 1.0 WHEN c.cur IS NULL THEN NULL
            WHEN c.cur < h.hist THEN CAST(h.hist - c.cur AS DOUBLE) / h.hist * 0.5 ELSE 1.0 END AS coded_factor,
       CASE WHEN h.hist IS NULL THEN 1.0 WHEN c.cur IS NULL THEN NULL
            WHEN c.cur < h.hist THEN 1 - CAST(h.hist - c.cur AS DOUBLE) / h.hist / 2 ELSE 1.0 END
         AS documented_factor
FROM cur c FULL OUTER JOIN hist h
  ON c.make_key = h.make_key AND c.model_key = h.model_key AND c.year = h.year
""")
UNPARSABLE_AD_GROUPS_SQL = _with(BASE_CTES, """
SELECT kw_id, ad_group, keyword, market, make, model, year FROM kw
WHERE ad_group IS NULL OR market IS NULL OR make IS NULL OR model IS NULL OR year IS NULL
""")
ORPHAN_PERFORMANCE_SQL = """
SELECT * FROM kw_performance p
WHERE p.kw_id IS NULL OR NOT EXISTS (SELECT 1 FROM kw_attributes k WHERE k.kw_id = p.kw_id)
"""
DUPLICATE_KEYWORD_IDS_SQL = """
SELECT kw_id, count(*) AS row_count,
       count(DISTINCT (campaign, ad_group, keyword, match_type, qs, est_first_pos_bid, est_top_page_bid))
         AS distinct_rows,
       count(DISTINCT lower(keyword)) AS keywords
FROM kw_attributes WHERE kw_id IS NOT NULL GROUP BY kw_id HAVING count(*) > 1
"""
REPEATED_PERFORMANCE_IDS_SQL = """
SELECT kw_id, count(*) AS row_count,
       count(DISTINCT (impression, clicks, cost, conversion)) AS distinct_rows
FROM kw_performance WHERE kw_id IS NOT NULL GROUP BY kw_id HAVING count(*) > 1
"""
REVENUE_KEY_CONFLICTS_SQL = """
SELECT lower(makemodel) AS lookup_key, count(*) AS row_count, count(DISTINCT asr) AS asr_values,
       min(asr) AS min_asr, max(asr) AS max_asr
FROM make_model_asr WHERE makemodel IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""
VEHICLE_COVERAGE_SQL = _with(BASE_CTES, """
SELECT * FROM (
  SELECT v.make, v.model, v.year,
         EXISTS (SELECT 1 FROM cur c WHERE c.make_key = lower(v.make) AND c.model_key = lower(v.model)
                 AND c.year = v.year) AS in_current,
         EXISTS (SELECT 1 FROM hist h WHERE h.make_key = lower(v.make) AND h.model_key = lower(v.model)
                 AND h.year = v.year) AS in_history,
         EXISTS (SELECT 1 FROM rev r WHERE r.rk = lower(v.make || ' ' || v.model) AND r.asr IS NOT NULL)
           AS has_revenue
  FROM (SELECT DISTINCT make, model, year FROM kw
        WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL) v)
WHERE NOT (in_current AND in_history AND has_revenue)
""")
MULTI_GROUP_TEXTS_SQL = _with(BASE_CTES, """
SELECT * FROM (
  SELECT keyword_key, count(DISTINCT kw_id) AS ids, count(DISTINCT ad_group) AS ad_groups,
         count(DISTINCT market) AS markets,
         count(DISTINCT CASE WHEN make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
                             THEN (make, model, year) END) AS vehicles,
         count(DISTINCT lower(match_type)) AS match_types, count(DISTINCT keyword) AS spellings
  FROM kw WHERE keyword IS NOT NULL GROUP BY keyword_key)
WHERE ad_groups > 1 OR vehicles > 1 OR match_types > 1
""")
KEYWORD_CTR_SQL = _with(BASE_CTES, """
, parsed AS (
  SELECT keyword_key, clicks,
         CASE WHEN regexp_matches(trim(impression), '^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$')
              THEN CAST(replace(trim(impression), ',', '') AS BIGINT) END AS impr
  FROM facts WHERE keyword IS NOT NULL)
SELECT keyword_key, CAST(sum(impr) AS BIGINT) AS impressions,
       CAST(sum(CASE WHEN impr IS NOT NULL THEN clicks END) AS BIGINT) AS clicks,
       CAST(sum(CASE WHEN impr IS NOT NULL THEN clicks END) AS DOUBLE) / NULLIF(CAST(sum(impr) AS DOUBLE), 0) AS ctr,
       count(*) FILTER (WHERE impr IS NULL) AS unparsed_rows
FROM parsed GROUP BY keyword_key
""")
TOP_KEYWORD_TEXTS_SQL = _with(BASE_CTES, """
SELECT CAST(row_number() OVER (ORDER BY conversions DESC, keyword_key) AS INTEGER) AS rank_no,
       keyword_key, conversions, clicks, cvr
FROM (SELECT keyword_key, CAST(sum(conversion) AS BIGINT) AS conversions, CAST(sum(clicks) AS BIGINT) AS clicks,
             """ + _cvr() + """ AS cvr
      FROM facts WHERE keyword IS NOT NULL GROUP BY keyword_key)
WHERE conversions IS NOT NULL
ORDER BY conversions DESC, keyword_key LIMIT 100
""")
LATE_REPORT_ROWS_SQL = """
SELECT * FROM kw_daily_report
WHERE epoch_us(loaded_at) >= (date_diff('day', DATE '1970-01-01', report_date) + 4) * 86400000000
"""
ROLLING_PERFORMANCE_L120D_SQL = _with(REPORT_CTES, "SELECT * FROM l120")
CONVERSION_LAG_REPORT_SQL = """
WITH f AS (
  SELECT kw_id, report_date, device,
         arg_min(conversions, (loaded_at, conversions)) AS first_conv,
         arg_max(conversions, (loaded_at, conversions, cost, clicks, impressions)) AS final_conv,
         count(DISTINCT (campaign, ad_group, keyword, match_type, impressions, clicks, cost, conversions,
                         loaded_at)) AS versions
  FROM kw_daily_report GROUP BY kw_id, report_date, device)
SELECT report_date, CAST(sum(first_conv) AS BIGINT) AS first_conversions,
       CAST(sum(final_conv) AS BIGINT) AS final_conversions,
       count(*) FILTER (WHERE versions > 1) AS restated_keys
FROM f GROUP BY report_date
"""
PERFORMANCE_RECONCILIATION_SQL = _with(REPORT_CTES, """
, fl AS (SELECT kw_id, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS fc, CAST(coalesce(sum(conversion), 0) AS BIGINT) AS fv
         FROM kw_performance WHERE kw_id IS NOT NULL GROUP BY kw_id)
SELECT coalesce(fl.kw_id, l120.kw_id) AS kw_id, coalesce(fl.fc, 0) AS file_clicks,
       coalesce(l120.clicks, 0) AS daily_clicks, coalesce(fl.fv, 0) AS file_conversions,
       coalesce(l120.conversion, 0) AS daily_conversions
FROM fl FULL OUTER JOIN l120 ON fl.kw_id = l120.kw_id
WHERE coalesce(fl.fc, 0) <> coalesce(l120.clicks, 0) OR coalesce(fl.fv, 0) <> coalesce(l120.conversion, 0)
""")
MARKET_CVR_TREND_SQL = _with(REPORT_CTES, f"""
SELECT {_field(_MARKET)} AS market, CAST(date_trunc('week', report_date) AS DATE) AS week_start,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(conversions) AS BIGINT) AS conversions,
       {_cvr('conversions', 'clicks')} AS cvr
FROM cv GROUP BY 1, 2
""")
_DAILY_PERFORMANCE_CTES = REPORT_CTES + """,
perf_daily AS (SELECT kw_id, impression, CAST(clicks AS INTEGER) AS clicks, cost,
                      CAST(conversion AS INTEGER) AS conversion FROM l120)
"""
TIER_SHIFT_REPORT_SQL = f"""
SELECT coalesce(a.keyword_key, b.keyword_key) AS keyword_key, a.tier AS file_tier, b.tier AS daily_tier,
       a.tier IS DISTINCT FROM b.tier AS shifted
FROM ({_with(CODED_CTES, "SELECT keyword_key, tier FROM c0")}) a
FULL OUTER JOIN ({_with(_DAILY_PERFORMANCE_CTES.strip() + "," + CODED_CTES.replace("kw_performance", "perf_daily"),
                        "SELECT keyword_key, tier FROM c0")}) b
  ON a.keyword_key = b.keyword_key
"""
_SPLIT = "TIMESTAMPTZ '2026-10-30 00:00:00+00'"
_PAST_CTES = REPORT_CTES.split("ontime AS")[0].replace("cv AS", "past AS").replace(
    "FROM kw_daily_report)", f"FROM kw_daily_report WHERE epoch_us(loaded_at) < epoch_us({_SPLIT}))"
)
PRICING_LEVEL_BACKTEST_SQL = _with(REPORT_CTES + "," + _PAST_CTES + """
perf_past AS (SELECT kw_id, CAST(impressions AS VARCHAR) AS impression, clicks, cost, conversions AS conversion
              FROM past WHERE report_date < DATE '2026-10-30'),
later AS (SELECT kw_id, sum(clicks) AS clicks, sum(conversions) AS conversions FROM cv
          WHERE report_date >= DATE '2026-10-30' GROUP BY kw_id),
""" + DOCUMENTED_CTES.replace("kw_performance", "perf_past"), """
SELECT tier, count(*) AS ids, CAST(sum(clk) AS BIGINT) AS clicks, CAST(sum(conv) AS BIGINT) AS conversions,
       sum(rate * clk) AS expected, sum(abs(rate * clk - conv)) AS abs_error
FROM (SELECT tier, coalesce(l.clicks, 0) AS clk, coalesce(l.conversions, 0) AS conv,
             CASE tier WHEN 'keyword' THEN own_cvr WHEN 'ad_group' THEN ag_cvr WHEN 'vehicle' THEN veh_cvr
                       WHEN 'model' THEN mod_cvr END AS rate
      FROM d1 LEFT JOIN later l ON d1.kw_id = l.kw_id)
GROUP BY tier
""")
DAILY_REPORT_MERGE_SQL = _with(REPORT_CTES, "SELECT * FROM cv")

# Job name -> reference SQL.
BUDGET_LIMITED_BIDS_SQL = _with(DOCUMENTED_CTES + _SPENT, """
, limits AS (
  SELECT market, CASE WHEN sum(clicks * bid) > sum(cost) FILTER (WHERE bid IS NOT NULL)
                      THEN sum(cost) FILTER (WHERE bid IS NOT NULL) / sum(clicks * bid) ELSE 1.0 END AS factor
  FROM (SELECT d.market, d.bid, coalesce(s.clicks, 0) AS clicks, coalesce(s.cost, 0) AS cost
        FROM dpriced d LEFT JOIN spent s ON d.kw_id = s.kw_id) GROUP BY market)
SELECT d.kw_id AS keyword_id, d.market, l.factor, d.bid * l.factor AS bid
FROM dpriced d JOIN limits l ON d.market IS NOT DISTINCT FROM l.market
""")
UNADVERTISED_STOCK_SQL = _with(BASE_CTES, """
SELECT m.market, c.make_key, c.model_key, c.year, c.cur
FROM (SELECT DISTINCT market FROM kw WHERE market IS NOT NULL) m, cur c
WHERE c.cur > 0 AND NOT EXISTS (
  SELECT 1 FROM kw WHERE kw.market = m.market AND lower(kw.make) = c.make_key AND lower(kw.model) = c.model_key
                     AND kw.year = c.year)
""")
DEVICE_BID_ADJUSTMENTS_SQL = _with(REPORT_CTES, f"""
SELECT campaign, device, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(conversions) AS BIGINT) AS conversions,
       {_cvr('conversions', 'clicks')} AS cvr,
       cvr / nullif(sum(sum(conversions)) OVER c / nullif(CAST(sum(sum(clicks)) OVER c AS DOUBLE), 0), 0) - 1 AS adjustment
FROM cv GROUP BY campaign, device WINDOW c AS (PARTITION BY campaign)
""")
ROLLUP_DELTA_REFRESH_SQL = _with(REPORT_CTES, f"""
SELECT CASE WHEN GROUPING(ad_group) = 0 THEN 'ad_group' WHEN GROUPING(market) = 0 THEN 'market'
            WHEN GROUPING(year) = 0 THEN 'vehicle' ELSE 'model' END AS rollup_level,
       ad_group, market, make, model, year,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(conversions) AS BIGINT) AS conversions,
       {_cvr('conversions', 'clicks')} AS cvr
FROM (SELECT ad_group, clicks, conversions, {_field(_MARKET)} AS market, {_field(_MAKE)} AS make,
             {_field(_MODEL)} AS model, {_year()} AS year FROM cv)
GROUP BY GROUPING SETS ((ad_group), (make, model, year), (make, model), (market))
""")
CONVERSION_FORECAST_SQL = """
WITH days AS (
  SELECT DISTINCT report_date, date_diff('day', report_date + 1, DATE '2026-11-30') AS age FROM kw_daily_report
  WHERE report_date + 2 <= DATE '2026-11-30'),
lags AS (SELECT d.report_date, d.age, k.k FROM days d, LATERAL (SELECT unnest(generate_series(1, d.age)) AS k) k),
versions AS (
  SELECT l.report_date, l.age, l.k, r.conversions, row_number() OVER (
    PARTITION BY l.k, r.kw_id, r.report_date, r.device
    ORDER BY r.loaded_at DESC, r.conversions DESC, r.cost DESC, r.clicks DESC, r.impressions DESC) AS place
  FROM lags l JOIN kw_daily_report r ON r.report_date = l.report_date
   AND epoch_us(r.loaded_at) < epoch_us(CAST(l.report_date + 1 + CAST(l.k AS INTEGER) AS TIMESTAMP))),
sums AS (SELECT report_date, k, sum(conversions) AS n FROM versions WHERE place = 1 GROUP BY ALL),
known AS (SELECT l.*, coalesce(s.n, 0) AS n FROM lags l LEFT JOIN sums s USING (report_date, k)),
growth AS (
  SELECT a.k, CASE WHEN sum(a.n) = 0 THEN 1.0 ELSE sum(b.n) / CAST(sum(a.n) AS DOUBLE) END AS f
  FROM known a JOIN known b ON a.report_date = b.report_date AND b.k = a.k + 1 GROUP BY a.k),
final AS (
  SELECT report_date, sum(conversions) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY kw_id, report_date, device
      ORDER BY loaded_at DESC, conversions DESC, cost DESC, clicks DESC, impressions DESC) AS place
    FROM kw_daily_report) WHERE place = 1 GROUP BY report_date),
ahead AS (
  SELECT k.report_date, k.age, k.n,
         k.n * coalesce((SELECT product(g.f) FROM growth g WHERE g.k >= k.age), 1.0) AS forecast
  FROM known k WHERE k.k = k.age)
SELECT a.report_date, CAST(a.age AS INTEGER) AS age, CAST(a.n AS BIGINT) AS known_conversions, a.forecast,
       CAST(f.n AS BIGINT) AS final_conversions, a.forecast - f.n AS error
FROM ahead a JOIN final f USING (report_date)
"""

ORACLES: dict[str, str] = {
    name[: -len("_SQL")].lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
}
