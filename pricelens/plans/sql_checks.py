"""Reference SQL (DuckDB dialect) for the default market's jobs.

Each constant states, independently of the Spark formulation, what a job
returns over the tables registered as views under their own names.  The
fact is written the straightforward way: a join with the tier table and one
window series per (product, sku, seller) over a long layout.
"""

# Staged rows of the default market and its five competitor columns.
ALDERIA_STAGED_CTES = """
WITH seller_map AS (
  SELECT alias, arg_min(seller, alias_rank) AS seller, min(alias_rank) AS alias_rank
  FROM seller_aliases GROUP BY alias
),
kept AS (
  SELECT CAST(timezone('UTC', o.time_price_updated) AS DATE) AS spider_update_at,
         lower(o.product_name) AS product_name, o.sku, o.quantity, o.turnaround,
         o.material, o.size, o.cover, o.finishing, o.supplier,
         coalesce(sm.seller, o.competitor_name) AS competitor,
         o.competitor_price_comp_r1 AS cp, o.salesprice_comp_r1, o.salesprice_comp_all,
         o.cost_price, o.supplier_price, o.carrier_cost
  FROM price_observations o
  LEFT JOIN country_aliases ca ON ca.spelling = o.country_name
  LEFT JOIN seller_map sm ON sm.alias = o.competitor_name
  WHERE coalesce(ca.market, o.country_name) = 'Alderia'
    AND o.product_name IN (SELECT product_name FROM tracked_products)
    AND o.competitor_name IN (SELECT name FROM market_sellers
                              WHERE market = 'Alderia' AND kind = 'raw')
    AND o.sku IS NOT NULL AND strpos(o.sku, '|') = 0
    AND ((o.salesprice_comp_r1 > 0 AND NOT isnan(o.salesprice_comp_r1))
         OR (o.salesprice_comp_all > 0 AND NOT isnan(o.salesprice_comp_all)))
),
staged AS (
  SELECT spider_update_at, product_name, sku, quantity, turnaround, material, size,
         cover, finishing, supplier,
         max(CASE WHEN competitor = 'inkwave' AND cp > 0 AND NOT isnan(cp) THEN cp END) AS price_inkwave,
         max(CASE WHEN competitor = 'papercrest' AND cp > 0 AND NOT isnan(cp) THEN cp END) AS price_papercrest,
         max(CASE WHEN competitor = 'pressly' AND cp > 0 AND NOT isnan(cp) THEN cp END) AS price_pressly,
         max(CASE WHEN competitor = 'sharpdot_al' AND cp > 0 AND NOT isnan(cp) THEN cp END) AS price_sharpdot_al,
         max(CASE WHEN competitor = 'sharpdot_ta_al' AND cp > 0 AND NOT isnan(cp) THEN cp END) AS price_sharpdot_ta_al,
         max(salesprice_comp_r1) AS price_own,
         max(salesprice_comp_all) AS price_own_connect,
         max(cost_price) AS cost_price,
         max(supplier_price) AS supplier_price,
         max(carrier_cost) AS carrier_cost
  FROM kept
  GROUP BY spider_update_at, product_name, sku, quantity, turnaround, material, size,
           cover, finishing, supplier
)
"""

# Tier table (slowest, then fastest unless the same SKU) of the staged rows.
ALDERIA_TIER_CTES = ALDERIA_STAGED_CTES + """,
fam AS (
  SELECT spider_update_at, product_name, regexp_replace(sku, '-[^-]*$', '') AS stem,
         max(turnaround) AS hi, min(turnaround) AS lo
  FROM staged GROUP BY 1, 2, 3
),
tiers AS (
  SELECT spider_update_at, product_name, stem AS sku_no_turnaround,
         'slowest' AS turnaround_type, hi AS turnaround,
         stem || '-' || CAST(hi AS VARCHAR) AS sku
  FROM fam
  UNION ALL
  SELECT spider_update_at, product_name, stem, 'fastest', lo,
         stem || '-' || CAST(lo AS VARCHAR)
  FROM fam
  WHERE (stem || '-' || CAST(lo AS VARCHAR) = stem || '-' || CAST(hi AS VARCHAR)) IS NOT TRUE
)
"""

# The fact in long layout: one row per staged row and seller.
ALDERIA_FACT_LONG_CTES = ALDERIA_TIER_CTES + """,
tiered AS (
  SELECT st.*, t.sku_no_turnaround, coalesce(t.turnaround_type, 'between') AS turnaround_type,
         row_number() OVER () AS rid
  FROM staged st
  LEFT JOIN tiers t
    ON st.spider_update_at = t.spider_update_at AND st.product_name = t.product_name
   AND st.sku = t.sku
),
sellers(seller, kind, pos) AS (
  VALUES ('own', 'own', 0), ('own_connect', 'own', 1), ('inkwave', 'competitor', 2),
         ('papercrest', 'competitor', 3), ('pressly', 'competitor', 4),
         ('sharpdot_al', 'competitor', 5), ('sharpdot_ta_al', 'competitor', 6)
),
long_raw AS (
  SELECT r.*, s.seller, s.kind, s.pos,
         CASE s.seller WHEN 'own' THEN r.price_own WHEN 'own_connect' THEN r.price_own_connect
              WHEN 'inkwave' THEN r.price_inkwave WHEN 'papercrest' THEN r.price_papercrest
              WHEN 'pressly' THEN r.price_pressly WHEN 'sharpdot_al' THEN r.price_sharpdot_al
              WHEN 'sharpdot_ta_al' THEN r.price_sharpdot_ta_al END AS raw_price
  FROM tiered r CROSS JOIN sellers s
),
filled AS (
  SELECT *, last_value(raw_price IGNORE NULLS) OVER (
      PARTITION BY product_name, sku, seller
      ORDER BY spider_update_at NULLS FIRST, quantity NULLS FIRST, turnaround NULLS FIRST,
               material NULLS FIRST, size NULLS FIRST, cover NULLS FIRST,
               finishing NULLS FIRST, supplier NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
  FROM long_raw
),
fact_long AS (
  SELECT md5(coalesce(CAST(spider_update_at AS VARCHAR), '') || '-' || coalesce(product_name, '')
             || '-' || coalesce(sku, '')) AS pricing_id,
         *,
         CASE WHEN price IS NULL THEN NULL ELSE raw_price IS NOT NULL END AS price_is_real,
         price - lag(price) OVER (
            PARTITION BY product_name, sku, seller
            ORDER BY spider_update_at NULLS FIRST, quantity NULLS FIRST, turnaround NULLS FIRST,
                     material NULLS FIRST, size NULLS FIRST, cover NULLS FIRST,
                     finishing NULLS FIRST, supplier NULLS FIRST) AS price_variation,
         (price - cost_price) / NULLIF(price, 0) AS gpm,
         max(CASE WHEN seller = 'own' THEN price END) OVER (PARTITION BY rid) AS own_price,
         max(CASE WHEN seller = 'own_connect' THEN price END) OVER (PARTITION BY rid) AS own_connect_price
  FROM filled
)
"""

STAGE_PRICES_SQL = ALDERIA_STAGED_CTES + "SELECT * FROM staged"

STAGE_SALES_SQL = """
SELECT sku_product_identifier, sku_material, sku_size, sku_printing_option, sku_finishing,
       total_revenue, order_items
FROM order_item_totals WHERE country = 'Alderia'
"""

ALL_MARKETS_SALES_SQL = """
SELECT coalesce(ca.market, o.country) AS market, o.country <> coalesce(ca.market, o.country) AS renamed,
       sku_product_identifier, sku_material, sku_size, sku_printing_option, sku_finishing,
       total_revenue, order_items
FROM order_item_totals o LEFT JOIN country_aliases ca ON ca.spelling = o.country
WHERE coalesce(ca.market, o.country) IN (SELECT market FROM market_sellers)
"""

TURNAROUND_TIERS_SQL = ALDERIA_TIER_CTES + "SELECT * FROM tiers"

PRICE_POSITION_SQL = ALDERIA_FACT_LONG_CTES + """
SELECT pricing_id, spider_update_at, product_name, sku, supplier, seller AS competitor,
       own_price AS price_own, price AS price_competitor, price_is_real AS competitor_is_real,
       own_price - price AS own_diff,
       CASE WHEN own_price = price THEN 'Same' WHEN own_price > price THEN 'Higher'
            WHEN own_price < price THEN 'Lower' ELSE 'Unknown' END AS own_vs
FROM fact_long WHERE kind = 'competitor'
"""

SKU_PARTS_SQL = """
WITH s AS (SELECT DISTINCT sku FROM price_observations WHERE sku IS NOT NULL),
t AS (SELECT sku, string_split(sku, '-') AS tok, string_split(sku, '[') AS br FROM s)
SELECT sku,
       CASE WHEN strpos(sku, '-') = 0 THEN sku
            ELSE left(sku, length(sku) - strpos(reverse(sku), '-')) END AS sku_no_turnaround,
       coalesce(tok[1], 'None') AS sku_product_identifier,
       CASE WHEN len(tok) >= 2 THEN tok[2] ELSE 'None' END AS sku_material,
       CASE WHEN len(tok) >= 3 THEN tok[3] ELSE 'None' END AS sku_size,
       CASE WHEN len(tok) >= 5 THEN tok[5] ELSE 'None' END AS sku_printing_option,
       CASE WHEN len(br) >= 2 THEN '[' || br[2] END AS sku_finishing
FROM t
"""

# ---------------------------------------------------------------------------
# Reports over the default market's fact.

_COMPETITORS = ("inkwave", "papercrest", "pressly", "sharpdot_al", "sharpdot_ta_al")
_SELLERS = ("own", "own_connect") + _COMPETITORS

COMPETITOR_PRICE_MOVES_SQL = ALDERIA_FACT_LONG_CTES + """
SELECT pricing_id, spider_update_at, product_name, sku, seller AS competitor,
       price - price_variation AS old_price, price AS new_price, price_variation AS change,
       price_variation / NULLIF(price - price_variation, 0) AS change_ratio
FROM fact_long
WHERE kind = 'competitor' AND price_is_real AND price_variation IS NOT NULL AND price_variation <> 0
"""

STALE_PRICE_AGE_SQL = ALDERIA_FACT_LONG_CTES + """,
seen AS (SELECT product_name, sku, seller, spider_update_at AS d, price FROM fact_long
         WHERE price_is_real AND spider_update_at <= DATE '2025-10-26'),
lastd AS (SELECT product_name, sku, seller, max(d) AS last_real_day FROM seen GROUP BY ALL)
SELECT l.product_name, l.sku, l.seller, l.last_real_day,
       CAST(DATE '2025-10-26' - l.last_real_day AS INTEGER) AS age_days, max(s.price) AS last_price
FROM lastd l JOIN seen s ON s.product_name = l.product_name AND s.sku = l.sku
 AND s.seller = l.seller AND s.d = l.last_real_day
GROUP BY l.product_name, l.sku, l.seller, l.last_real_day
"""

_ROW_COMPETITORS = ALDERIA_FACT_LONG_CTES + """,
cheap AS (SELECT rid, min(price) AS cheapest FROM fact_long WHERE kind = 'competitor' GROUP BY rid)
"""

CHEAPEST_SELLER_DAILY_SQL = _ROW_COMPETITORS + """
SELECT f.pricing_id, f.spider_update_at, f.product_name, f.sku, f.supplier, f.own_price AS price_own,
       c.cheapest AS cheapest_price,
       list_sort(list(f.seller) FILTER (WHERE f.price = c.cheapest)) AS cheapest_competitors,
       CAST(count(f.price) AS INTEGER) AS competitors_priced,
       CAST(CASE WHEN f.own_price IS NULL THEN NULL
                 ELSE 1 + count(*) FILTER (WHERE f.price < f.own_price) END AS INTEGER) AS own_rank
FROM fact_long f JOIN cheap c ON c.rid = f.rid
WHERE f.kind = 'competitor' AND c.cheapest IS NOT NULL
GROUP BY f.rid, f.pricing_id, f.spider_update_at, f.product_name, f.sku, f.supplier, f.own_price,
         c.cheapest
"""

MATCH_CHEAPEST_MARGIN_SQL = _ROW_COMPETITORS + """
SELECT f.pricing_id, f.spider_update_at, f.product_name, f.sku, f.cost_price, f.price AS price_own,
       c.cheapest AS cheapest_price, f.gpm AS gpm_own,
       (c.cheapest - f.cost_price) / NULLIF(c.cheapest, 0) AS gpm_at_cheapest,
       f.gpm - (c.cheapest - f.cost_price) / NULLIF(c.cheapest, 0) AS margin_given_up
FROM fact_long f JOIN cheap c ON c.rid = f.rid
WHERE f.seller = 'own' AND f.price IS NOT NULL AND f.cost_price IS NOT NULL
  AND c.cheapest IS NOT NULL
"""

TOP_UNDERCUT_SKUS_SQL = ALDERIA_FACT_LONG_CTES + """,
latest AS (SELECT product_name, sku, max(spider_update_at) AS d FROM fact_long
           WHERE spider_update_at <= DATE '2025-10-26' GROUP BY ALL),
per_row AS (
  SELECT f.rid, f.product_name, f.sku, f.spider_update_at,
         count(*) FILTER (WHERE f.price_is_real AND f.price < f.own_price) AS undercutters,
         coalesce(sum(f.own_price - f.price) FILTER (WHERE f.price_is_real AND f.price < f.own_price), 0)
           AS total_gap
  FROM fact_long f JOIN latest l ON l.product_name = f.product_name AND l.sku = f.sku
   AND l.d = f.spider_update_at
  WHERE f.kind = 'competitor'
  GROUP BY f.rid, f.product_name, f.sku, f.spider_update_at
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY product_name, sku
                               ORDER BY undercutters DESC, total_gap DESC) AS rn
  FROM per_row
)
SELECT CAST(row_number() OVER (ORDER BY undercutters DESC, total_gap DESC, product_name, sku)
            AS INTEGER) AS rank,
       product_name, sku, spider_update_at, CAST(undercutters AS INTEGER) AS undercutters, total_gap
FROM best WHERE rn = 1 AND undercutters > 0
ORDER BY undercutters DESC, total_gap DESC, product_name, sku
LIMIT 20
"""

TURNAROUND_PREMIUM_SQL = ALDERIA_FACT_LONG_CTES + """,
family_prices AS (
  SELECT spider_update_at, product_name, sku_no_turnaround, seller,
         max(price) FILTER (WHERE turnaround_type = 'slowest') AS slow_price,
         max(price) FILTER (WHERE turnaround_type = 'fastest') AS fast_price
  FROM fact_long WHERE turnaround_type IN ('slowest', 'fastest')
  GROUP BY ALL
)
SELECT spider_update_at, product_name, sku_no_turnaround, seller, slow_price, fast_price,
       fast_price - slow_price AS premium, (fast_price - slow_price) / NULLIF(slow_price, 0) AS premium_ratio
FROM family_prices WHERE slow_price IS NOT NULL AND fast_price IS NOT NULL
"""

QUANTITY_PRICE_CURVE_SQL = ALDERIA_FACT_LONG_CTES + """
SELECT product_name, quantity, seller, count(*) AS observations,
       avg(price / quantity) AS avg_unit_price, min(price / quantity) AS min_unit_price,
       max(price / quantity) AS max_unit_price
FROM fact_long
WHERE spider_update_at BETWEEN DATE '2025-10-26' - 56 AND DATE '2025-10-26'
  AND quantity > 0 AND price_is_real
GROUP BY ALL
"""

SELLERS_PER_SKU_DAY_SQL = ALDERIA_FACT_LONG_CTES + """,
per_seller AS (
  SELECT spider_update_at, product_name, sku, seller, bool_or(coalesce(price_is_real, false)) AS r,
         bool_or(price IS NOT NULL) AS p
  FROM fact_long WHERE kind = 'competitor' AND spider_update_at IS NOT NULL GROUP BY ALL
),
rowsn AS (SELECT spider_update_at, product_name, sku, count(DISTINCT rid) AS fact_rows
          FROM fact_long WHERE spider_update_at IS NOT NULL GROUP BY ALL)
SELECT p.spider_update_at, p.product_name, p.sku,
       CAST(count(*) FILTER (WHERE r) AS INTEGER) AS real_competitors,
       CAST(count(*) FILTER (WHERE p) AS INTEGER) AS priced_competitors, n.fact_rows
FROM per_seller p JOIN rowsn n USING (spider_update_at, product_name, sku)
GROUP BY p.spider_update_at, p.product_name, p.sku, n.fact_rows
"""

NEGATIVE_MARGIN_SKUS_SQL = ALDERIA_FACT_LONG_CTES + """,
latest AS (SELECT product_name, sku, max(spider_update_at) AS d FROM fact_long
           WHERE spider_update_at <= DATE '2025-10-26' GROUP BY ALL),
cand AS (
  SELECT f.product_name, f.sku, f.seller AS channel, f.spider_update_at, f.price, f.cost_price, f.gpm,
         row_number() OVER (PARTITION BY f.product_name, f.sku, f.seller
                            ORDER BY f.gpm ASC NULLS LAST, f.price ASC) AS rn
  FROM fact_long f JOIN latest l ON l.product_name = f.product_name AND l.sku = f.sku
   AND l.d = f.spider_update_at
  WHERE f.kind = 'own' AND f.price IS NOT NULL AND f.cost_price IS NOT NULL
    AND f.price <= f.cost_price
)
SELECT product_name, sku, channel, spider_update_at, price, cost_price, gpm FROM cand WHERE rn = 1
"""

COMPETITOR_PRICE_DISPERSION_SQL = ALDERIA_FACT_LONG_CTES + """,
best AS (
  SELECT spider_update_at, product_name, sku, seller, max(price) AS p
  FROM fact_long WHERE kind = 'competitor' AND price_is_real GROUP BY ALL
)
SELECT spider_update_at, product_name, sku, CAST(count(*) AS INTEGER) AS competitors,
       min(p) AS min_price, max(p) AS max_price, avg(p) AS mean_price, stddev_pop(p) AS stddev,
       max(p) / NULLIF(min(p), 0) AS spread_ratio
FROM best GROUP BY ALL HAVING count(*) >= 2
"""

COVERAGE_RUN_DELTA_SQL = ALDERIA_FACT_LONG_CTES + """,
days AS (
  SELECT product_name, max(spider_update_at) AS last_day FROM fact_long
  WHERE spider_update_at IS NOT NULL GROUP BY 1
),
prev AS (
  SELECT d.product_name, d.last_day, max(f.spider_update_at) AS previous_day
  FROM days d LEFT JOIN fact_long f ON f.product_name = d.product_name
   AND f.spider_update_at < d.last_day
  GROUP BY 1, 2
),
sightings AS (
  SELECT product_name, spider_update_at, sku, seller FROM fact_long
  WHERE kind = 'competitor' AND price_is_real
  UNION ALL
  SELECT product_name, spider_update_at, sku, 'all' FROM fact_long
  WHERE kind = 'competitor' AND price_is_real
),
seller_list AS (SELECT * FROM (VALUES ('inkwave'), ('papercrest'), ('pressly'), ('sharpdot_al'),
                                  ('sharpdot_ta_al'), ('all')) v(seller))
SELECT p.product_name, s.seller, p.last_day, p.previous_day,
       (SELECT count(DISTINCT sku) FROM sightings x WHERE x.product_name = p.product_name
          AND x.seller = s.seller AND x.spider_update_at = p.last_day) AS last_skus,
       (SELECT count(DISTINCT sku) FROM sightings x WHERE x.product_name = p.product_name
          AND x.seller = s.seller AND x.spider_update_at = p.previous_day) AS previous_skus,
       (SELECT count(DISTINCT sku) FROM sightings x WHERE x.product_name = p.product_name
          AND x.seller = s.seller AND x.spider_update_at = p.last_day)
       - (SELECT count(DISTINCT sku) FROM sightings x WHERE x.product_name = p.product_name
          AND x.seller = s.seller AND x.spider_update_at = p.previous_day) AS delta
FROM prev p CROSS JOIN seller_list s
"""

OWN_CHANNEL_GAP_SQL = ALDERIA_FACT_LONG_CTES + """
SELECT spider_update_at, product_name, count(*) AS rows,
       avg(own_connect_price / own_price) AS mean_ratio,
       count(*) FILTER (WHERE own_connect_price < own_price) AS cheaper_rows
FROM fact_long
WHERE seller = 'own' AND own_price > 0 AND NOT isnan(own_price)
  AND own_connect_price > 0 AND NOT isnan(own_connect_price)
GROUP BY ALL
"""

_POSITION = """CASE WHEN own_price = price THEN 'Same' WHEN own_price > price THEN 'Higher'
            WHEN own_price < price THEN 'Lower' ELSE 'Unknown' END"""

POSITION_SHARE_DAILY_SQL = ALDERIA_FACT_LONG_CTES + f""",
pos AS (SELECT spider_update_at, seller AS competitor, {_POSITION} AS vs FROM fact_long
        WHERE kind = 'competitor' AND spider_update_at IS NOT NULL)
SELECT spider_update_at, competitor,
       count(*) FILTER (WHERE vs = 'Same') AS same, count(*) FILTER (WHERE vs = 'Higher') AS higher,
       count(*) FILTER (WHERE vs = 'Lower') AS lower, count(*) FILTER (WHERE vs = 'Unknown') AS unknown,
       count(*) FILTER (WHERE vs = 'Lower')
         / NULLIF(count(*) FILTER (WHERE vs IN ('Same', 'Higher', 'Lower')), 0) AS share_lower
FROM pos GROUP BY ALL
"""

PRICE_INDEX_DAILY_SQL = ALDERIA_FACT_LONG_CTES + """
SELECT spider_update_at, product_name, seller AS competitor, count(*) AS skus,
       avg(own_price / price) AS price_index
FROM fact_long
WHERE kind = 'competitor' AND own_price > 0 AND NOT isnan(own_price) AND price > 0
  AND NOT isnan(price)
GROUP BY ALL
"""

POSITION_FLIPS_SQL = ALDERIA_FACT_LONG_CTES + f""",
pos AS (
  SELECT pricing_id, spider_update_at, product_name, sku, seller, {_POSITION} AS vs,
         quantity, turnaround, material, size, cover, finishing, supplier
  FROM fact_long WHERE kind = 'competitor'
),
lagged AS (
  SELECT *, lag(vs) OVER w AS previous_position, lag(spider_update_at) OVER w AS previous_day
  FROM pos
  WINDOW w AS (PARTITION BY product_name, sku, seller
               ORDER BY spider_update_at NULLS FIRST, quantity NULLS FIRST, turnaround NULLS FIRST,
                        material NULLS FIRST, size NULLS FIRST, cover NULLS FIRST,
                        finishing NULLS FIRST, supplier NULLS FIRST)
)
SELECT pricing_id, spider_update_at, product_name, sku, seller AS competitor, previous_day,
       previous_position, vs AS position
FROM lagged
WHERE vs <> previous_position AND vs <> 'Unknown' AND previous_position <> 'Unknown'
"""

WEEKLY_POSITION_ROLLUP_SQL = ALDERIA_FACT_LONG_CTES + """,
pairs AS (
  SELECT CAST(date_trunc('week', spider_update_at) AS DATE) AS week_start, product_name,
         ch.channel, seller AS competitor,
         CASE WHEN ch.channel = 'own' THEN own_price ELSE own_connect_price END AS o, price
  FROM fact_long CROSS JOIN (VALUES ('own'), ('own_connect')) ch(channel)
  WHERE kind = 'competitor' AND spider_update_at IS NOT NULL
),
pos AS (SELECT *, CASE WHEN o = price THEN 'Same' WHEN o > price THEN 'Higher'
                       WHEN o < price THEN 'Lower' ELSE 'Unknown' END AS vs FROM pairs)
SELECT week_start, product_name, channel, competitor,
       count(*) FILTER (WHERE vs = 'Same') AS same, count(*) FILTER (WHERE vs = 'Higher') AS higher,
       count(*) FILTER (WHERE vs = 'Lower') AS lower, count(*) FILTER (WHERE vs = 'Unknown') AS unknown,
       avg(o - price) AS avg_diff
FROM pos GROUP BY ALL
"""

COVERAGE_TREND_WEEKLY_SQL = ALDERIA_FACT_LONG_CTES + """,
s AS (
  SELECT CAST(date_trunc('week', spider_update_at) AS DATE) AS week_start, seller, sku
  FROM fact_long WHERE kind = 'competitor' AND price_is_real AND spider_update_at IS NOT NULL
  UNION ALL
  SELECT CAST(date_trunc('week', spider_update_at) AS DATE), 'all', sku
  FROM fact_long WHERE kind = 'competitor' AND price_is_real AND spider_update_at IS NOT NULL
)
SELECT week_start, seller, count(DISTINCT sku) AS skus FROM s GROUP BY ALL
"""

PRICE_STATE_ASOF_SQL = ALDERIA_FACT_LONG_CTES + """,
latest AS (SELECT product_name, sku, max(spider_update_at) AS d FROM fact_long
           WHERE spider_update_at <= DATE '2025-06-30' GROUP BY ALL),
realday AS (SELECT product_name, sku, seller, max(spider_update_at) AS r FROM fact_long
            WHERE spider_update_at <= DATE '2025-06-30' AND price_is_real GROUP BY ALL)
SELECT f.product_name, f.sku, f.seller, l.d AS as_of_day, max(f.price) AS price, any_value(r.r) AS last_real_day
FROM fact_long f
JOIN latest l ON l.product_name = f.product_name AND l.sku = f.sku AND l.d = f.spider_update_at
LEFT JOIN realday r ON r.product_name = f.product_name AND r.sku = f.sku AND r.seller = f.seller
GROUP BY f.product_name, f.sku, f.seller, l.d
"""

COMPETITOR_ENTRY_EXIT_SQL = ALDERIA_FACT_LONG_CTES + """
SELECT product_name, seller AS competitor, min(spider_update_at) AS first_seen,
       max(spider_update_at) AS last_seen, count(DISTINCT sku) AS skus_seen,
       count(DISTINCT spider_update_at) AS days_seen
FROM fact_long WHERE kind = 'competitor' AND price_is_real GROUP BY ALL
"""

DUPLICATE_PRICING_KEYS_SQL = ALDERIA_TIER_CTES + """,
k AS (
  SELECT md5(coalesce(CAST(spider_update_at AS VARCHAR), '') || '-' || coalesce(product_name, '')
             || '-' || coalesce(sku, '')) AS pricing_id, *
  FROM staged
)
SELECT pricing_id, spider_update_at, product_name, sku, count(*) AS rows,
       list_sort(list(DISTINCT supplier) FILTER (WHERE supplier IS NOT NULL)) AS suppliers,
       list_sort(list(DISTINCT CAST(turnaround AS VARCHAR)) FILTER (WHERE turnaround IS NOT NULL))
         AS turnarounds,
       list_sort(list(DISTINCT material) FILTER (WHERE material IS NOT NULL)) AS materials,
       (count(quantity) BETWEEN 1 AND count(*) - 1) OR (count(turnaround) BETWEEN 1 AND count(*) - 1)
       OR (count(material) BETWEEN 1 AND count(*) - 1) OR (count(size) BETWEEN 1 AND count(*) - 1)
       OR (count(cover) BETWEEN 1 AND count(*) - 1) OR (count(finishing) BETWEEN 1 AND count(*) - 1)
       OR (count(supplier) BETWEEN 1 AND count(*) - 1) AS has_null_attribute
FROM k GROUP BY pricing_id, spider_update_at, product_name, sku HAVING count(*) > 1
"""

PRICE_OUTLIERS_SQL = ALDERIA_STAGED_CTES + """,
cells AS (
  SELECT row_number() OVER () AS rid, * FROM staged
),
longp AS (
  SELECT c.rid, c.spider_update_at, c.product_name, c.sku, c.supplier, v.seller,
         CASE v.seller WHEN 'own' THEN c.price_own WHEN 'inkwave' THEN c.price_inkwave
              WHEN 'papercrest' THEN c.price_papercrest WHEN 'pressly' THEN c.price_pressly
              WHEN 'sharpdot_al' THEN c.price_sharpdot_al
              WHEN 'sharpdot_ta_al' THEN c.price_sharpdot_ta_al END AS p
  FROM cells c CROSS JOIN (VALUES ('own'), ('inkwave'), ('papercrest'), ('pressly'),
                                  ('sharpdot_al'), ('sharpdot_ta_al')) v(seller)
),
ref AS (
  SELECT a.rid, a.spider_update_at, a.product_name, a.sku, a.supplier, a.seller AS competitor,
         a.p AS price, median(b.p) AS reference, count(b.p) AS n
  FROM longp a JOIN longp b ON a.rid = b.rid AND b.seller <> a.seller AND b.p IS NOT NULL
  WHERE a.seller <> 'own' AND a.p IS NOT NULL
  GROUP BY ALL
)
SELECT spider_update_at, product_name, sku, supplier, competitor, price, reference,
       price / NULLIF(reference, 0) AS ratio
FROM ref WHERE n >= 2 AND (price / NULLIF(reference, 0) > 5 OR price / NULLIF(reference, 0) < 0.2)
"""

_INTERVALS = ALDERIA_FACT_LONG_CTES + """,
daily AS (
  SELECT product_name, sku, seller, spider_update_at AS day, max(price) AS price,
         bool_or(coalesce(price_is_real, false)) AS observed
  FROM fact_long WHERE spider_update_at IS NOT NULL AND price IS NOT NULL AND kind = '{kind}'
  GROUP BY ALL
),
marked AS (
  SELECT *, CASE WHEN lag(price) OVER w IS NOT DISTINCT FROM price THEN 0 ELSE 1 END AS new_iv
  FROM daily WINDOW w AS (PARTITION BY product_name, sku, seller ORDER BY day)
),
numbered AS (
  SELECT *, sum(new_iv) OVER (PARTITION BY product_name, sku, seller ORDER BY day
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS iv
  FROM marked
),
runs AS (
  SELECT product_name, sku, seller, iv, min(day) AS valid_from, any_value(price) AS price,
         count(*) FILTER (WHERE observed) AS observed_days
  FROM numbered GROUP BY ALL
)
SELECT product_name, sku, seller AS {label}, valid_from,
       lead(valid_from) OVER (PARTITION BY product_name, sku, seller ORDER BY valid_from) - 1 AS valid_to,
       price, observed_days
FROM runs
"""

OWN_PRICE_INTERVALS_SQL = _INTERVALS.format(kind="own", label="channel")
COMPETITOR_PRICE_INTERVALS_SQL = _INTERVALS.format(kind="competitor", label="competitor")

# Five-part keys of the fact's SKUs and sales summed per key.
_SALES_KEYS = ALDERIA_FACT_LONG_CTES + """,
fskus AS (SELECT DISTINCT product_name, material, size, sku FROM staged),
fparts AS (
  SELECT DISTINCT product_name, material, size,
         coalesce(string_split(sku, '-')[1], 'None') AS sku_product_identifier,
         CASE WHEN len(string_split(sku, '-')) >= 2 THEN string_split(sku, '-')[2] ELSE 'None' END
           AS sku_material,
         CASE WHEN len(string_split(sku, '-')) >= 3 THEN string_split(sku, '-')[3] ELSE 'None' END
           AS sku_size,
         CASE WHEN len(string_split(sku, '-')) >= 5 THEN string_split(sku, '-')[5] ELSE 'None' END
           AS sku_printing_option,
         CASE WHEN len(string_split(sku, '[')) >= 2 THEN '[' || string_split(sku, '[')[2] END
           AS sku_finishing
  FROM fskus
),
sales AS (
  SELECT sku_product_identifier AS k0, coalesce(sku_material, 'None') AS k1,
         coalesce(sku_size, 'None') AS k2, coalesce(sku_printing_option, 'None') AS k3,
         coalesce(sku_finishing, 'None') AS k4, sum(total_revenue) AS revenue,
         sum(order_items) AS order_items, count(*) AS sales_rows
  FROM order_item_totals WHERE country = 'Alderia' GROUP BY ALL
),
attributed AS (
  SELECT f.*, coalesce(s.revenue, 0) AS revenue, coalesce(s.order_items, 0) AS order_items,
         s.k0 IS NOT NULL AS matched
  FROM fparts f LEFT JOIN sales s
    ON s.k0 = f.sku_product_identifier AND s.k1 = f.sku_material AND s.k2 = f.sku_size
   AND s.k3 = f.sku_printing_option AND s.k4 = coalesce(f.sku_finishing, 'None')
)
"""

SALES_ATTRIBUTION_SQL = _SALES_KEYS + "SELECT * FROM attributed"

UNSCRAPED_SALES_KEYS_SQL = _SALES_KEYS + """
SELECT k0 AS sku_product_identifier, k1 AS sku_material, k2 AS sku_size,
       k3 AS sku_printing_option, k4 AS sku_finishing, revenue, order_items, sales_rows
FROM sales s
WHERE k0 IS NULL OR NOT EXISTS (
  SELECT 1 FROM fparts f WHERE f.sku_product_identifier = s.k0 AND f.sku_material = s.k1
     AND f.sku_size = s.k2 AND f.sku_printing_option = s.k3
     AND coalesce(f.sku_finishing, 'None') = s.k4)
"""

_COVERAGE_BASE = _SALES_KEYS + """,
lastday AS (SELECT product_name, max(spider_update_at) AS l FROM fact_long GROUP BY 1),
groups AS (SELECT DISTINCT product_name, material, size FROM fact_long),
seen AS (
  SELECT product_name, material, size, sku, spider_update_at AS d, seller FROM fact_long
  WHERE kind = 'competitor' AND price_is_real
  UNION ALL
  SELECT product_name, material, size, sku, spider_update_at, 'all' FROM fact_long
  WHERE kind = 'competitor' AND price_is_real
),
cnt AS (
  SELECT s.product_name, s.material, s.size, s.seller,
         count(DISTINCT s.sku) FILTER (WHERE s.d = l.l) AS last_run,
         count(DISTINCT s.sku) AS all_time,
         count(DISTINCT s.sku) FILTER (WHERE s.d BETWEEN DATE '2025-10-26' - 56 AND DATE '2025-10-26') AS w8,
         count(DISTINCT s.sku) FILTER (WHERE s.d BETWEEN DATE '2025-10-26' - 112 AND DATE '2025-10-26') AS w16,
         count(DISTINCT s.sku) FILTER (WHERE s.d BETWEEN DATE '2025-10-26' - 168 AND DATE '2025-10-26') AS w24
  FROM seen s JOIN lastday l ON l.product_name = s.product_name
  GROUP BY ALL
),
rev AS (
  SELECT product_name, material, size, sum(revenue) AS revenue, sum(order_items) AS order_items
  FROM attributed GROUP BY ALL
)
"""


def _pick(metric: str, seller: str) -> str:
    return (f"coalesce(max(c.{metric}) FILTER (WHERE c.seller = '{seller}'), 0)")


_BLOCKS = (("last_run", "last_sku"), ("all_time", "all_time_distinct_sku"),
           ("w8", "last_2_month_distinct_sku"), ("w16", "last_4_month_distinct_sku"),
           ("w24", "last_6_month_distinct_sku"))

COVERAGE_SUMMARY_SQL = _COVERAGE_BASE + """
SELECT g.product_name, g.material, g.size, any_value(l.l) AS last_spider_update_at,
""" + ",\n".join(f"       {_pick(m, s)} AS {b}_{s}" for m, b in _BLOCKS
                 for s in _COMPETITORS + ("all",)) + """,
       coalesce(any_value(r.revenue), 0) AS revenue, coalesce(any_value(r.order_items), 0) AS order_items
FROM groups g
JOIN lastday l ON l.product_name = g.product_name
LEFT JOIN cnt c ON c.product_name = g.product_name AND c.material IS NOT DISTINCT FROM g.material
 AND c.size IS NOT DISTINCT FROM g.size
LEFT JOIN rev r ON r.product_name = g.product_name AND r.material IS NOT DISTINCT FROM g.material
 AND r.size IS NOT DISTINCT FROM g.size
GROUP BY g.product_name, g.material, g.size
"""

REVENUE_AT_RISK_SQL = _COVERAGE_BASE + """,
onlast AS (
  SELECT f.product_name, f.material, f.size, f.sku,
         bool_or(f.kind = 'competitor' AND f.price_is_real AND f.own_price > f.price) AS higher
  FROM fact_long f JOIN lastday l ON l.product_name = f.product_name AND f.spider_update_at = l.l
  GROUP BY ALL
),
g2 AS (
  SELECT g.product_name, g.material, g.size, any_value(l.l) AS last_spider_update_at,
         count(DISTINCT o.sku) AS last_day_skus,
         count(DISTINCT o.sku) FILTER (WHERE o.higher) AS higher_skus
  FROM groups g JOIN lastday l ON l.product_name = g.product_name
  LEFT JOIN onlast o ON o.product_name = g.product_name AND o.material IS NOT DISTINCT FROM g.material
   AND o.size IS NOT DISTINCT FROM g.size
  GROUP BY g.product_name, g.material, g.size
)
SELECT g2.*, coalesce(r.revenue, 0) AS revenue, coalesce(r.order_items, 0) AS order_items,
       CASE WHEN last_day_skus > 0
            THEN CAST(coalesce(r.revenue, 0) AS DOUBLE) * higher_skus / last_day_skus END
         AS revenue_at_risk
FROM g2 LEFT JOIN rev r ON r.product_name = g2.product_name
 AND r.material IS NOT DISTINCT FROM g2.material AND r.size IS NOT DISTINCT FROM g2.size
"""

# ---------------------------------------------------------------------------
# Reports over the raw feed and the configuration tables.

_RESOLVED = """
WITH seller_map AS (
  SELECT alias, arg_min(seller, alias_rank) AS seller, min(alias_rank) AS alias_rank
  FROM seller_aliases GROUP BY alias
),
resolved AS (
  SELECT o.*, coalesce(ca.market, o.country_name) AS market,
         coalesce(sm.seller, o.competitor_name) AS seller_name,
         CAST(timezone('UTC', o.time_price_updated) AS DATE) AS day
  FROM price_observations o
  LEFT JOIN country_aliases ca ON ca.spelling = o.country_name
  LEFT JOIN seller_map sm ON sm.alias = o.competitor_name
)
"""

SCRAPE_VOLUME_DAILY_SQL = _RESOLVED + """
SELECT day, market, seller_name AS seller, count(*) AS observations,
       count(DISTINCT observation_id) AS distinct_ids, count(DISTINCT sku) AS skus
FROM resolved GROUP BY ALL
"""

ARRIVAL_LAG_REPORT_SQL = _RESOLVED + """,
once AS (SELECT DISTINCT ON (observation_id) * FROM resolved),
lagged AS (
  SELECT market, (epoch_us(loaded_at) - epoch_us(time_price_updated)) / 3600000000.0 AS lag,
         time_price_updated IS NULL AS no_time
  FROM once
)
SELECT market,
       CASE WHEN no_time THEN 'no_time' WHEN lag < 1 THEN 'under_1h' WHEN lag < 24 THEN '1h_to_1d'
            WHEN lag < 168 THEN '1d_to_7d' ELSE 'over_7d' END AS bucket,
       count(*) AS observations, max(lag) AS max_lag_hours
FROM lagged GROUP BY ALL
"""

SELLER_ALIAS_RESOLUTION_SQL = """
WITH seller_map AS (
  SELECT alias, arg_min(seller, alias_rank) AS seller, min(alias_rank) AS alias_rank
  FROM seller_aliases GROUP BY alias
)
SELECT o.competitor_name AS raw_name, coalesce(any_value(sm.seller), o.competitor_name) AS seller,
       any_value(sm.alias_rank) AS alias_rank, count(*) AS observations
FROM price_observations o LEFT JOIN seller_map sm ON sm.alias = o.competitor_name
GROUP BY o.competitor_name
"""

COUNTRY_RESOLUTION_SQL = """
WITH markets AS (SELECT DISTINCT market FROM market_sellers),
o AS (
  SELECT 'observations' AS source, o.country_name AS spelling,
         coalesce(any_value(ca.market), o.country_name) AS resolved, count(*) AS rows
  FROM price_observations o LEFT JOIN country_aliases ca ON ca.spelling = o.country_name
  GROUP BY o.country_name
),
s AS (SELECT 'sales', country, country, count(*) FROM order_item_totals GROUP BY country),
b AS (SELECT * FROM o UNION ALL SELECT * FROM s)
SELECT source, spelling, resolved, resolved IN (SELECT market FROM markets) IS TRUE AS known, rows
FROM b
"""

UNTRACKED_PRODUCT_SPELLINGS_SQL = """
SELECT o.product_name,
       (SELECT min(t.product_name) FROM tracked_products t
        WHERE lower(trim(t.product_name)) = lower(trim(o.product_name))) AS candidate,
       count(*) AS observations
FROM price_observations o
WHERE o.product_name IS NOT NULL
  AND o.product_name NOT IN (SELECT product_name FROM tracked_products)
GROUP BY o.product_name
"""

REJECTED_OBSERVATION_COUNTS_SQL = """
WITH m AS (
  SELECT o.* FROM price_observations o LEFT JOIN country_aliases ca ON ca.spelling = o.country_name
  WHERE coalesce(ca.market, o.country_name) = 'Alderia'
),
r AS (
  SELECT CASE
    WHEN product_name IS NULL OR product_name NOT IN (SELECT product_name FROM tracked_products)
      THEN 'product_not_tracked'
    WHEN competitor_name IS NULL OR competitor_name NOT IN (
      SELECT name FROM market_sellers WHERE market = 'Alderia' AND kind = 'raw')
      THEN 'competitor_not_listed'
    WHEN sku IS NULL OR strpos(sku, '|') > 0 THEN 'bad_sku'
    WHEN NOT coalesce((salesprice_comp_r1 > 0 AND NOT isnan(salesprice_comp_r1))
                      OR (salesprice_comp_all > 0 AND NOT isnan(salesprice_comp_all)), false)
      THEN 'no_positive_own_price'
    ELSE 'kept' END AS reason
  FROM m
),
reasons AS (SELECT * FROM (VALUES ('product_not_tracked'), ('competitor_not_listed'), ('bad_sku'),
                                  ('no_positive_own_price'), ('kept')) v(reason))
SELECT reasons.reason, count(r.reason) AS observations
FROM reasons LEFT JOIN r ON r.reason = reasons.reason GROUP BY reasons.reason
"""

SOURCE_FRESHNESS_SQL = """
WITH n AS (SELECT max(time_price_updated) AS newest FROM price_observations)
SELECT newest,
       (epoch_us(TIMESTAMPTZ '2025-11-12 12:00:00+00') - epoch_us(newest)) / 3600000000.0 AS age_hours,
       CASE WHEN newest IS NULL THEN 'error'
            WHEN (epoch_us(TIMESTAMPTZ '2025-11-12 12:00:00+00') - epoch_us(newest)) / 3600000000.0 <= 168
              THEN 'pass'
            WHEN (epoch_us(TIMESTAMPTZ '2025-11-12 12:00:00+00') - epoch_us(newest)) / 3600000000.0 <= 336
              THEN 'warn'
            ELSE 'error' END AS status
FROM n
"""

ALIAS_CONFLICTS_SQL = """
SELECT alias, arg_min(seller, alias_rank) AS winner,
       list_sort(list(DISTINCT seller) FILTER (WHERE seller <> (
         SELECT arg_min(s2.seller, s2.alias_rank) FROM seller_aliases s2 WHERE s2.alias = a.alias)))
         AS shadowed,
       count(*) AS entries
FROM seller_aliases a GROUP BY alias HAVING count(*) >= 2
"""

_RAW_RESOLVED = """
WITH seller_map AS (
  SELECT alias, arg_min(seller, alias_rank) AS seller FROM seller_aliases GROUP BY alias
),
raw AS (
  SELECT DISTINCT ms.market, ms.name AS raw_name, coalesce(sm.seller, ms.name) AS resolved
  FROM market_sellers ms LEFT JOIN seller_map sm ON sm.alias = ms.name WHERE ms.kind = 'raw'
),
cols AS (SELECT DISTINCT market, name, position FROM market_sellers WHERE kind = 'column')
"""

DEAD_SELLER_COLUMNS_SQL = _RAW_RESOLVED + """
SELECT c.market, c.name AS competitor, c.position FROM cols c
WHERE NOT EXISTS (SELECT 1 FROM raw r WHERE r.market = c.market AND r.resolved = c.name)
"""

ORPHAN_RAW_SPELLINGS_SQL = _RAW_RESOLVED + """
SELECT r.market, r.raw_name, r.resolved,
       (SELECT count(*) FROM price_observations o
        LEFT JOIN country_aliases ca ON ca.spelling = o.country_name
        WHERE o.competitor_name = r.raw_name AND coalesce(ca.market, o.country_name) = r.market)
         AS observations
FROM raw r
WHERE NOT EXISTS (SELECT 1 FROM cols c WHERE c.market = r.market AND c.name = r.resolved)
"""

SUPPLIER_CONFLICTS_SQL = """
WITH kept AS (
  SELECT o.* FROM price_observations o LEFT JOIN country_aliases ca ON ca.spelling = o.country_name
  WHERE coalesce(ca.market, o.country_name) = 'Alderia'
    AND o.product_name IN (SELECT product_name FROM tracked_products)
    AND o.competitor_name IN (SELECT name FROM market_sellers WHERE market = 'Alderia' AND kind = 'raw')
    AND o.sku IS NOT NULL AND strpos(o.sku, '|') = 0
    AND ((o.salesprice_comp_r1 > 0 AND NOT isnan(o.salesprice_comp_r1))
         OR (o.salesprice_comp_all > 0 AND NOT isnan(o.salesprice_comp_all)))
),
g AS (
  SELECT CAST(timezone('UTC', time_price_updated) AS DATE) AS spider_update_at,
         lower(product_name) AS product_name, sku, count(*) AS observations,
         count(DISTINCT coalesce(cover, chr(0))) AS n_cover,
         count(DISTINCT coalesce(finishing, chr(0))) AS n_finishing,
         count(DISTINCT coalesce(material, chr(0))) AS n_material,
         count(DISTINCT coalesce(CAST(quantity AS VARCHAR), chr(0))) AS n_quantity,
         count(DISTINCT coalesce(size, chr(0))) AS n_size,
         count(DISTINCT coalesce(supplier, chr(0))) AS n_supplier,
         count(DISTINCT coalesce(CAST(turnaround AS VARCHAR), chr(0))) AS n_turnaround
  FROM kept GROUP BY 1, 2, 3
)
SELECT spider_update_at, product_name, sku,
       list_filter(['cover', 'finishing', 'material', 'quantity', 'size', 'supplier', 'turnaround'],
                   lambda x, i: [n_cover, n_finishing, n_material, n_quantity, n_size, n_supplier,
                              n_turnaround][i] >= 2) AS conflicting,
       observations
FROM g
WHERE greatest(n_cover, n_finishing, n_material, n_quantity, n_size, n_supplier, n_turnaround) >= 2
"""

TURNAROUND_MISMATCH_SQL = """
SELECT sku, turnaround, any_value(regexp_extract(sku, '-([^-]*)$', 1)) AS sku_suffix,
       count(*) AS observations, min(time_price_updated) AS first_seen
FROM price_observations
WHERE sku IS NOT NULL AND strpos(sku, '-') > 0 AND turnaround IS NOT NULL
  AND regexp_extract(sku, '-([^-]*)$', 1) <> CAST(turnaround AS VARCHAR)
GROUP BY sku, turnaround
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT observation_id, count(*) AS copies,
       count(DISTINCT (time_price_updated, country_name, product_name, sku, quantity, turnaround,
                       material, size, cover, finishing, competitor_name, salesprice_comp_r1,
                       salesprice_comp_all, competitor_price_comp_r1, cost_price, supplier_price,
                       carrier_cost, supplier, loaded_at)) = 1 AS identical,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM price_observations GROUP BY observation_id HAVING count(*) > 1
"""

SOURCE_NOT_NULL_REPORT_SQL = """
WITH o AS (SELECT * FROM price_observations), s AS (SELECT * FROM order_item_totals),
cols AS (
  SELECT 'price_observations' AS table_name, c AS column_name, (SELECT count(*) FROM o) AS row_count,
         CASE c WHEN 'time_price_updated' THEN (SELECT count(*) FROM o WHERE time_price_updated IS NULL)
                WHEN 'country_name' THEN (SELECT count(*) FROM o WHERE country_name IS NULL)
                WHEN 'product_name' THEN (SELECT count(*) FROM o WHERE product_name IS NULL)
                WHEN 'sku' THEN (SELECT count(*) FROM o WHERE sku IS NULL)
                WHEN 'quantity' THEN (SELECT count(*) FROM o WHERE quantity IS NULL)
                WHEN 'turnaround' THEN (SELECT count(*) FROM o WHERE turnaround IS NULL)
                WHEN 'material' THEN (SELECT count(*) FROM o WHERE material IS NULL)
                WHEN 'size' THEN (SELECT count(*) FROM o WHERE size IS NULL) END AS null_rows
  FROM (VALUES ('time_price_updated'), ('country_name'), ('product_name'), ('sku'), ('quantity'),
               ('turnaround'), ('material'), ('size')) v(c)
  UNION ALL
  SELECT 'order_item_totals', c, (SELECT count(*) FROM s),
         CASE c WHEN 'country' THEN (SELECT count(*) FROM s WHERE country IS NULL)
                WHEN 'sku_product_identifier' THEN (SELECT count(*) FROM s WHERE sku_product_identifier IS NULL)
                WHEN 'sku_material' THEN (SELECT count(*) FROM s WHERE sku_material IS NULL)
                WHEN 'sku_size' THEN (SELECT count(*) FROM s WHERE sku_size IS NULL)
                WHEN 'sku_printing_option' THEN (SELECT count(*) FROM s WHERE sku_printing_option IS NULL)
                WHEN 'sku_finishing' THEN (SELECT count(*) FROM s WHERE sku_finishing IS NULL)
                WHEN 'total_revenue' THEN (SELECT count(*) FROM s WHERE total_revenue IS NULL)
                WHEN 'order_items' THEN (SELECT count(*) FROM s WHERE order_items IS NULL) END
  FROM (VALUES ('country'), ('sku_product_identifier'), ('sku_material'), ('sku_size'),
               ('sku_printing_option'), ('sku_finishing'), ('total_revenue'), ('order_items')) v(c)
)
SELECT table_name, column_name, row_count, null_rows,
       CASE WHEN null_rows = 0 THEN 'pass' ELSE 'fail' END AS status
FROM cols
"""

# ---------------------------------------------------------------------------
# All markets.

_ALL_KEPT = """
WITH kept AS (
  SELECT o.*, coalesce(ca.market, o.country_name) AS market,
         CAST(timezone('UTC', o.time_price_updated) AS DATE) AS spider_update_at,
         lower(o.product_name) AS product
  FROM price_observations o LEFT JOIN country_aliases ca ON ca.spelling = o.country_name
  WHERE o.product_name IN (SELECT product_name FROM tracked_products)
    AND (coalesce(ca.market, o.country_name), o.competitor_name) IN (
      SELECT (market, name) FROM market_sellers WHERE kind = 'raw')
    AND o.sku IS NOT NULL AND strpos(o.sku, '|') = 0
    AND ((o.salesprice_comp_r1 > 0 AND NOT isnan(o.salesprice_comp_r1))
         OR (o.salesprice_comp_all > 0 AND NOT isnan(o.salesprice_comp_all)))
)
"""

LAST_SCRAPE_DATE_SQL = _ALL_KEPT + """,
lastd AS (SELECT market, product AS product_name, min(spider_update_at) AS first_spider_update_at,
                 max(spider_update_at) AS last_spider_update_at FROM kept GROUP BY 1, 2)
SELECT l.market, l.product_name, l.first_spider_update_at, l.last_spider_update_at,
       (SELECT count(DISTINCT k.sku) FROM kept k WHERE k.market = l.market AND k.product = l.product_name
          AND k.spider_update_at = l.last_spider_update_at) AS skus_last_day
FROM lastd l
"""

CROSS_MARKET_OWN_SPREAD_SQL = _ALL_KEPT + """,
own AS (SELECT market, spider_update_at, sku, max(salesprice_comp_r1) AS p FROM kept
        WHERE salesprice_comp_r1 IS NOT NULL GROUP BY ALL)
SELECT spider_update_at, sku, CAST(count(*) AS INTEGER) AS markets, min(p) AS min_price,
       max(p) AS max_price, arg_min(market, (p, market)) AS cheapest_market,
       arg_min(market, (-p, market)) AS dearest_market, max(p) - min(p) AS spread
FROM own GROUP BY ALL HAVING count(*) >= 2
"""

MARKET_COMPETITOR_COUNTS_SQL = _ALL_KEPT + """,
seller_map AS (SELECT alias, arg_min(seller, alias_rank) AS seller FROM seller_aliases GROUP BY alias),
priced AS (
  SELECT DISTINCT k.market, coalesce(sm.seller, k.competitor_name) AS seller FROM kept k
  LEFT JOIN seller_map sm ON sm.alias = k.competitor_name
  WHERE k.competitor_price_comp_r1 > 0 AND NOT isnan(k.competitor_price_comp_r1)
),
staged AS (
  SELECT market, count(*) AS staged_rows FROM (
    SELECT DISTINCT market, spider_update_at, product, sku, quantity, turnaround, material, size,
           cover, finishing, supplier FROM kept) GROUP BY market
),
cfg AS (SELECT market, count(*) FILTER (WHERE kind = 'column') AS competitor_columns,
               count(*) FILTER (WHERE kind = 'raw') AS raw_names FROM market_sellers GROUP BY market)
SELECT c.market, c.competitor_columns, c.raw_names,
       (SELECT count(*) FROM market_sellers ms JOIN priced p ON p.market = ms.market AND p.seller = ms.name
        WHERE ms.market = c.market AND ms.kind = 'column') AS priced_columns,
       coalesce(s.staged_rows, 0) AS staged_rows
FROM cfg c LEFT JOIN staged s ON s.market = c.market
"""

# ---------------------------------------------------------------------------
# The wide fact, and jobs whose final tables equal a batch query.


def _wide_fact_select() -> str:
    cols = ["any_value(pricing_id) AS pricing_id"]
    cols += [f"any_value({c}) AS {c}" for c in (
        "spider_update_at", "product_name", "sku", "sku_no_turnaround", "quantity", "turnaround",
        "turnaround_type", "material", "size", "cover", "finishing", "cost_price",
        "supplier_price", "carrier_cost", "supplier")]
    for s in _SELLERS:
        cols += [f"max(price_is_real) FILTER (WHERE seller = '{s}') AS price_{s}_is_real",
                 f"max(price) FILTER (WHERE seller = '{s}') AS price_{s}",
                 f"max(price_variation) FILTER (WHERE seller = '{s}') AS price_variation_{s}",
                 f"max(gpm) FILTER (WHERE seller = '{s}') AS gpm_{s}"]
        if s in _COMPETITORS:
            cols += [f"max(own_price - price) FILTER (WHERE seller = '{s}') AS own_diff_{s}",
                     f"max(own_connect_price - price) FILTER (WHERE seller = '{s}') AS own_connect_diff_{s}"]
            for ch, own in (("own", "own_price"), ("own_connect", "own_connect_price")):
                cols.append(
                    f"max(CASE WHEN {own} = price THEN 'Same' WHEN {own} > price THEN 'Higher' "
                    f"WHEN {own} < price THEN 'Lower' ELSE 'Unknown' END) "
                    f"FILTER (WHERE seller = '{s}') AS {ch}_vs_{s}")
    return "SELECT " + ",\n       ".join(cols) + "\nFROM fact_long GROUP BY rid"


PRICE_FACT_SQL = ALDERIA_FACT_LONG_CTES + _wide_fact_select()
# Built in increments, the stored fact equals the full build.
INCREMENTAL_FACT_SQL = PRICE_FACT_SQL
# Streamed over the whole table, staged rows equal the batch staging.
STREAMING_STAGE_PRICES_SQL = STAGE_PRICES_SQL

STREAMING_SCRAPE_COUNTS_SQL = _RESOLVED + """
SELECT time_bucket(INTERVAL 1 HOUR, time_price_updated) AS hour_start, market, seller_name AS seller,
       count(DISTINCT observation_id) AS observations
FROM resolved WHERE time_price_updated IS NOT NULL GROUP BY ALL
"""

STREAMING_DEDUP_SQL = """
SELECT DISTINCT ON (observation_id) * FROM price_observations
"""

STREAMING_FRESHNESS_SQL = _RESOLVED + """
SELECT market, seller_name AS seller, max(time_price_updated) AS last_scraped,
       max(loaded_at) AS last_loaded, count(DISTINCT observation_id) AS observations
FROM resolved GROUP BY ALL
"""

# ---------------------------------------------------------------------------
# Every market's fact, in long layout, from the configuration tables.

ALL_MARKETS_FACT_LONG_CTES = """
WITH seller_map AS (
  SELECT alias, arg_min(seller, alias_rank) AS seller FROM seller_aliases GROUP BY alias
),
kept AS (
  SELECT coalesce(ca.market, o.country_name) AS market,
         CAST(timezone('UTC', o.time_price_updated) AS DATE) AS spider_update_at,
         lower(o.product_name) AS product_name, o.sku, o.quantity, o.turnaround, o.material,
         o.size, o.cover, o.finishing, o.supplier,
         coalesce(sm.seller, o.competitor_name) AS competitor, o.competitor_price_comp_r1 AS cp,
         o.salesprice_comp_r1, o.salesprice_comp_all, o.cost_price, o.supplier_price, o.carrier_cost
  FROM price_observations o
  LEFT JOIN country_aliases ca ON ca.spelling = o.country_name
  LEFT JOIN seller_map sm ON sm.alias = o.competitor_name
  WHERE o.product_name IN (SELECT product_name FROM tracked_products)
    AND (coalesce(ca.market, o.country_name), o.competitor_name) IN (
      SELECT (market, name) FROM market_sellers WHERE kind = 'raw')
    AND o.sku IS NOT NULL AND strpos(o.sku, '|') = 0
    AND ((o.salesprice_comp_r1 > 0 AND NOT isnan(o.salesprice_comp_r1))
         OR (o.salesprice_comp_all > 0 AND NOT isnan(o.salesprice_comp_all)))
),
staged AS (
  SELECT market, spider_update_at, product_name, sku, quantity, turnaround, material, size,
         cover, finishing, supplier, max(salesprice_comp_r1) AS price_own,
         max(salesprice_comp_all) AS price_own_connect, max(cost_price) AS cost_price,
         max(supplier_price) AS supplier_price, max(carrier_cost) AS carrier_cost,
         row_number() OVER () AS rid
  FROM kept GROUP BY ALL
),
comp AS (
  SELECT market, spider_update_at, product_name, sku, quantity, turnaround, material, size,
         cover, finishing, supplier, competitor,
         max(cp) FILTER (WHERE cp > 0 AND NOT isnan(cp)) AS p
  FROM kept GROUP BY ALL
),
fam AS (
  SELECT market, spider_update_at, product_name, regexp_replace(sku, '-[^-]*$', '') AS stem,
         max(turnaround) AS hi, min(turnaround) AS lo
  FROM staged GROUP BY 1, 2, 3, 4
),
tiers AS (
  SELECT market, spider_update_at, product_name, stem AS sku_no_turnaround,
         'slowest' AS turnaround_type, stem || '-' || CAST(hi AS VARCHAR) AS sku FROM fam
  UNION ALL
  SELECT market, spider_update_at, product_name, stem, 'fastest', stem || '-' || CAST(lo AS VARCHAR)
  FROM fam WHERE (lo = hi) IS NOT TRUE
),
tiered AS (
  SELECT st.*, t.sku_no_turnaround, coalesce(t.turnaround_type, 'between') AS turnaround_type
  FROM staged st LEFT JOIN tiers t ON st.market = t.market
   AND st.spider_update_at = t.spider_update_at AND st.product_name = t.product_name
   AND st.sku = t.sku
),
sellers AS (
  SELECT DISTINCT market, 'own' AS seller, 'own' AS kind, -1 AS pos FROM market_sellers
  UNION ALL SELECT DISTINCT market, 'own_connect', 'own', 0 FROM market_sellers
  UNION ALL SELECT market, name, 'competitor', position FROM market_sellers WHERE kind = 'column'
),
long_raw AS (
  SELECT r.*, s.seller, s.kind, s.pos,
         CASE s.seller WHEN 'own' THEN r.price_own WHEN 'own_connect' THEN r.price_own_connect
              ELSE c.p END AS raw_price
  FROM tiered r JOIN sellers s ON s.market = r.market
  LEFT JOIN comp c ON s.kind = 'competitor' AND c.competitor = s.seller AND c.market = r.market
   AND c.spider_update_at IS NOT DISTINCT FROM r.spider_update_at
   AND c.product_name = r.product_name AND c.sku = r.sku
   AND c.quantity IS NOT DISTINCT FROM r.quantity AND c.turnaround IS NOT DISTINCT FROM r.turnaround
   AND c.material IS NOT DISTINCT FROM r.material AND c.size IS NOT DISTINCT FROM r.size
   AND c.cover IS NOT DISTINCT FROM r.cover AND c.finishing IS NOT DISTINCT FROM r.finishing
   AND c.supplier IS NOT DISTINCT FROM r.supplier
),
filled AS (
  SELECT *, last_value(raw_price IGNORE NULLS) OVER (
      PARTITION BY market, product_name, sku, seller
      ORDER BY spider_update_at NULLS FIRST, quantity NULLS FIRST, turnaround NULLS FIRST,
               material NULLS FIRST, size NULLS FIRST, cover NULLS FIRST,
               finishing NULLS FIRST, supplier NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
  FROM long_raw
),
fact_long AS (
  SELECT md5(coalesce(CAST(spider_update_at AS VARCHAR), '') || '-' || coalesce(product_name, '')
             || '-' || coalesce(sku, '')) AS pricing_id,
         *,
         CASE WHEN price IS NULL THEN NULL ELSE raw_price IS NOT NULL END AS price_is_real,
         price - lag(price) OVER (
            PARTITION BY market, product_name, sku, seller
            ORDER BY spider_update_at NULLS FIRST, quantity NULLS FIRST, turnaround NULLS FIRST,
                     material NULLS FIRST, size NULLS FIRST, cover NULLS FIRST,
                     finishing NULLS FIRST, supplier NULLS FIRST) AS price_variation,
         (price - cost_price) / NULLIF(price, 0) AS gpm,
         max(CASE WHEN seller = 'own' THEN price END) OVER (PARTITION BY rid) AS own_price,
         max(CASE WHEN seller = 'own_connect' THEN price END) OVER (PARTITION BY rid) AS own_connect_price
  FROM filled
)
"""

_VS = """CASE WHEN {o} = price THEN 'Same' WHEN {o} > price THEN 'Higher'
              WHEN {o} < price THEN 'Lower' ELSE 'Unknown' END"""

ALL_MARKETS_FACT_SQL = ALL_MARKETS_FACT_LONG_CTES + f"""
SELECT market, pricing_id, spider_update_at, product_name, sku, supplier, turnaround_type, seller,
       kind AS seller_kind, price, price_is_real, price_variation, gpm,
       CASE WHEN kind = 'competitor' THEN {_VS.format(o='own_price')} END AS own_vs,
       CASE WHEN kind = 'competitor' THEN {_VS.format(o='own_connect_price')} END AS own_connect_vs
FROM fact_long
"""

ALL_MARKETS_COVERAGE_SQL = ALL_MARKETS_FACT_LONG_CTES + """,
lastday AS (SELECT market, product_name, max(spider_update_at) AS l FROM fact_long GROUP BY 1, 2),
groups AS (SELECT DISTINCT market, product_name, material, size FROM fact_long),
seen AS (
  SELECT market, product_name, material, size, sku, spider_update_at AS d, seller FROM fact_long
  WHERE kind = 'competitor' AND price_is_real
  UNION ALL
  SELECT market, product_name, material, size, sku, spider_update_at, 'all' FROM fact_long
  WHERE kind = 'competitor' AND price_is_real
),
grid AS (
  SELECT g.*, s.seller FROM groups g
  JOIN (SELECT market, seller FROM sellers WHERE kind = 'competitor'
        UNION ALL SELECT DISTINCT market, 'all' FROM sellers) s ON s.market = g.market
),
cnt AS (
  SELECT s.market, s.product_name, s.material, s.size, s.seller,
         count(DISTINCT s.sku) FILTER (WHERE s.d = l.l) AS last_run,
         count(DISTINCT s.sku) AS all_time,
         count(DISTINCT s.sku) FILTER (WHERE s.d BETWEEN DATE '2025-10-26' - 56 AND DATE '2025-10-26') AS w8,
         count(DISTINCT s.sku) FILTER (WHERE s.d BETWEEN DATE '2025-10-26' - 112 AND DATE '2025-10-26') AS w16,
         count(DISTINCT s.sku) FILTER (WHERE s.d BETWEEN DATE '2025-10-26' - 168 AND DATE '2025-10-26') AS w24
  FROM seen s JOIN lastday l ON l.market = s.market AND l.product_name = s.product_name
  GROUP BY ALL
),
fparts AS (
  SELECT DISTINCT market, product_name, material, size,
         coalesce(string_split(sku, '-')[1], 'None') AS k0,
         CASE WHEN len(string_split(sku, '-')) >= 2 THEN string_split(sku, '-')[2] ELSE 'None' END AS k1,
         CASE WHEN len(string_split(sku, '-')) >= 3 THEN string_split(sku, '-')[3] ELSE 'None' END AS k2,
         CASE WHEN len(string_split(sku, '-')) >= 5 THEN string_split(sku, '-')[5] ELSE 'None' END AS k3,
         CASE WHEN len(string_split(sku, '[')) >= 2 THEN '[' || string_split(sku, '[')[2] ELSE 'None' END AS k4
  FROM staged
),
sales AS (
  SELECT country AS market, sku_product_identifier AS k0, coalesce(sku_material, 'None') AS k1,
         coalesce(sku_size, 'None') AS k2, coalesce(sku_printing_option, 'None') AS k3,
         coalesce(sku_finishing, 'None') AS k4, sum(total_revenue) AS revenue,
         sum(order_items) AS order_items
  FROM order_item_totals GROUP BY ALL
),
rev AS (
  SELECT f.market, f.product_name, f.material, f.size, sum(s.revenue) AS revenue,
         sum(s.order_items) AS order_items
  FROM fparts f JOIN sales s ON s.market = f.market AND s.k0 = f.k0 AND s.k1 = f.k1
   AND s.k2 = f.k2 AND s.k3 = f.k3 AND s.k4 = f.k4
  GROUP BY ALL
)
SELECT g.market, g.product_name, g.material, g.size, g.seller, l.l AS last_spider_update_at,
       coalesce(c.last_run, 0) AS last_run, coalesce(c.all_time, 0) AS all_time,
       coalesce(c.w8, 0) AS weeks_8, coalesce(c.w16, 0) AS weeks_16, coalesce(c.w24, 0) AS weeks_24,
       coalesce(r.revenue, 0) AS revenue, coalesce(r.order_items, 0) AS order_items
FROM grid g
JOIN lastday l ON l.market = g.market AND l.product_name = g.product_name
LEFT JOIN cnt c ON c.market = g.market AND c.product_name = g.product_name
 AND c.material IS NOT DISTINCT FROM g.material AND c.size IS NOT DISTINCT FROM g.size
 AND c.seller = g.seller
LEFT JOIN rev r ON r.market = g.market AND r.product_name = g.product_name
 AND r.material IS NOT DISTINCT FROM g.material AND r.size IS NOT DISTINCT FROM g.size
"""

MART_QUALITY_REPORT_SQL = ALDERIA_TIER_CTES + """,
keys AS (
  SELECT md5(coalesce(CAST(spider_update_at AS VARCHAR), '') || '-' || coalesce(product_name, '')
             || '-' || coalesce(sku, '')) AS pricing_id FROM staged
),
sales AS (SELECT * FROM order_item_totals WHERE country = 'Alderia'),
checks AS (
  SELECT 'stage_prices' AS relation, 'spider_update_at' AS column_name, 'not_null' AS "check",
         (SELECT count(*) FROM staged WHERE spider_update_at IS NULL) AS failures
  UNION ALL SELECT 'stage_prices', 'product_name', 'not_null', (SELECT count(*) FROM staged WHERE product_name IS NULL)
  UNION ALL SELECT 'stage_prices', 'sku', 'not_null', (SELECT count(*) FROM staged WHERE sku IS NULL)
  UNION ALL SELECT 'stage_prices', 'quantity', 'not_null', (SELECT count(*) FROM staged WHERE quantity IS NULL)
  UNION ALL SELECT 'stage_prices', 'turnaround', 'not_null', (SELECT count(*) FROM staged WHERE turnaround IS NULL)
  UNION ALL SELECT 'stage_prices', 'material', 'not_null', (SELECT count(*) FROM staged WHERE material IS NULL)
  UNION ALL SELECT 'stage_prices', 'size', 'not_null', (SELECT count(*) FROM staged WHERE size IS NULL)
  UNION ALL SELECT 'stage_sales', 'sku_product_identifier', 'not_null',
                   (SELECT count(*) FROM sales WHERE sku_product_identifier IS NULL)
  UNION ALL SELECT 'turnaround_tiers', 'spider_update_at', 'not_null', (SELECT count(*) FROM tiers WHERE spider_update_at IS NULL)
  UNION ALL SELECT 'turnaround_tiers', 'product_name', 'not_null', (SELECT count(*) FROM tiers WHERE product_name IS NULL)
  UNION ALL SELECT 'turnaround_tiers', 'sku_no_turnaround', 'not_null', (SELECT count(*) FROM tiers WHERE sku_no_turnaround IS NULL)
  UNION ALL SELECT 'turnaround_tiers', 'turnaround_type', 'not_null', (SELECT count(*) FROM tiers WHERE turnaround_type IS NULL)
  UNION ALL SELECT 'turnaround_tiers', 'sku', 'not_null', (SELECT count(*) FROM tiers WHERE sku IS NULL)
  UNION ALL SELECT 'price_fact', 'pricing_id', 'not_null', (SELECT count(*) FROM keys WHERE pricing_id IS NULL)
  UNION ALL SELECT 'price_fact', 'pricing_id', 'unique',
                   (SELECT count(*) FROM (SELECT pricing_id FROM keys WHERE pricing_id IS NOT NULL
                                          GROUP BY pricing_id HAVING count(*) > 1))
)
SELECT relation, column_name, "check", failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks
"""

# ---------------------------------------------------------------------------
# Price trends: every seller's highest price above 0 per SKU and day.

_DAILY_PRICES = ALL_MARKETS_FACT_LONG_CTES + """,
prices AS (
  SELECT market, product_name, sku, spider_update_at AS day, 'own' AS seller, price_own AS p FROM staged
  UNION ALL
  SELECT market, product_name, sku, spider_update_at, 'own_connect', price_own_connect FROM staged
  UNION ALL
  SELECT c.market, c.product_name, c.sku, c.spider_update_at, c.competitor, c.p
  FROM comp c SEMI JOIN market_sellers m ON m.market = c.market AND m.kind = 'column' AND m.name = c.competitor
),
daily AS (
  SELECT market, product_name, sku, seller, day, max(p) AS p
  FROM prices WHERE p > 0 AND NOT isnan(p) AND day IS NOT NULL GROUP BY ALL
)
"""

# Every SKU's price at the end of every week, next to that of the week before.
PRICE_LEVEL_INDEX_SQL = _DAILY_PRICES + """,
weeks AS (
  SELECT CAST(w AS DATE) AS week_start
  FROM (SELECT unnest(generate_series((SELECT date_trunc('week', min(day)) FROM daily), DATE '2025-10-20',
                                      INTERVAL 7 DAY)) AS w)
),
ends AS (
  SELECT market, product_name, seller, sku, week_start, arg_max(p, day) AS p
  FROM daily JOIN weeks ON day < week_start + 7 WHERE day <= DATE '2025-10-26' GROUP BY ALL
),
weekly AS (
  SELECT e.market, e.product_name, e.seller, e.week_start, count(*) AS skus, count(b.p) AS matched_skus,
         exp(avg(ln(e.p / b.p))) AS change
  FROM ends e LEFT JOIN ends b ON b.market = e.market AND b.product_name = e.product_name AND b.seller = e.seller
    AND b.sku = e.sku AND b.week_start = e.week_start - 7
  GROUP BY ALL
)
SELECT *, 100 * exp(coalesce(sum(ln(change)) OVER (
  PARTITION BY market, product_name, seller ORDER BY week_start), 0)) AS price_index
FROM weekly
"""

# Every change of a leader against all later changes of every other seller of the SKU.
PRICE_FOLLOWERS_SQL = _DAILY_PRICES + """,
steps AS (
  SELECT *, lag(p) OVER (PARTITION BY market, product_name, sku, seller ORDER BY day) AS old
  FROM daily WHERE seller <> 'own_connect'
),
changes AS (SELECT *, p > old AS up FROM steps WHERE p <> old),
firsts AS (SELECT market, product_name, sku, seller, min(day) AS day FROM steps GROUP BY ALL),
pairs AS (
  SELECT l.market, l.seller AS leader, f.seller AS follower, l.product_name, l.sku, l.day, l.up,
         min(c.day - l.day) AS wait, arg_min(c.up, c.day) AS next_up
  FROM changes l
  JOIN firsts f ON f.market = l.market AND f.product_name = l.product_name AND f.sku = l.sku
    AND f.seller <> l.seller AND f.day <= l.day
  LEFT JOIN changes c ON c.market = l.market AND c.product_name = l.product_name AND c.sku = l.sku
    AND c.seller = f.seller AND c.day > l.day
  GROUP BY ALL
)
SELECT market, leader, follower, count(*) AS leader_changes, count(*) FILTER (WHERE wait <= 14) AS followed,
       count(*) FILTER (WHERE wait <= 14 AND up = next_up) AS same_direction, avg(wait) FILTER (WHERE wait <= 14) AS mean_days
FROM pairs GROUP BY ALL
"""

# Repairs of the feed: every unknown spelling is compared with every known name.

SPELLING_REPAIRS_SQL = """
WITH known AS (
  SELECT DISTINCT 'country' AS kind, market AS name FROM market_sellers
  UNION SELECT 'country', spelling FROM country_aliases
  UNION SELECT 'product', product_name FROM tracked_products
  UNION SELECT 'competitor', name FROM market_sellers WHERE kind = 'raw'
),
spelt AS (
  SELECT DISTINCT 'country' AS kind, country_name AS spelling FROM price_observations
  UNION SELECT 'product', product_name FROM price_observations
  UNION SELECT 'competitor', competitor_name FROM price_observations
),
near AS (
  SELECT s.kind, s.spelling, k.name, levenshtein(lower(trim(s.spelling)), lower(trim(k.name))) AS distance
  FROM spelt s JOIN known k ON k.kind = s.kind AND k.name IS NOT NULL
  WHERE s.spelling IS NOT NULL AND (s.kind, s.spelling) NOT IN (
    SELECT (kind, name) FROM known WHERE name IS NOT NULL)
),
best AS (
  SELECT kind, spelling, arg_min(name, (distance, name)) AS suggestion, min(distance) AS distance
  FROM near WHERE distance <= 2 GROUP BY ALL
),
repaired AS (
  SELECT b.*, o.observation_id, o.sku, o.salesprice_comp_r1 AS r1, o.salesprice_comp_all AS r2,
         CASE b.kind WHEN 'country' THEN b.suggestion ELSE o.country_name END AS country,
         CASE b.kind WHEN 'product' THEN b.suggestion ELSE o.product_name END AS product,
         CASE b.kind WHEN 'competitor' THEN b.suggestion ELSE o.competitor_name END AS competitor
  FROM price_observations o JOIN best b ON b.spelling =
    CASE b.kind WHEN 'country' THEN o.country_name WHEN 'product' THEN o.product_name ELSE o.competitor_name END
)
SELECT coalesce(ca.market, r.country) AS market, r.kind, r.spelling, r.suggestion,
       CAST(r.distance AS INTEGER) AS distance, count(DISTINCT r.observation_id) AS recovered
FROM repaired r LEFT JOIN country_aliases ca ON ca.spelling = r.country
WHERE r.product IN (SELECT product_name FROM tracked_products)
  AND (coalesce(ca.market, r.country), r.competitor) IN (SELECT (market, name) FROM market_sellers WHERE kind = 'raw')
  AND r.sku IS NOT NULL AND strpos(r.sku, '|') = 0
  AND ((r.r1 > 0 AND NOT isnan(r.r1)) OR (r.r2 > 0 AND NOT isnan(r.r2)))
GROUP BY ALL
"""

# The fact is carried twice: with all competitor prices, and with the plausible ones.
PRICE_REPAIR_SQL = ALL_MARKETS_FACT_LONG_CTES + """,
medians AS (
  SELECT market, product_name, sku, median(p) AS mid FROM (
    SELECT market, product_name, sku, price_own AS p FROM staged
    UNION ALL
    SELECT c.market, c.product_name, c.sku, c.p
    FROM comp c SEMI JOIN market_sellers m ON m.market = c.market AND m.kind = 'column' AND m.name = c.competitor)
  WHERE p > 0 AND NOT isnan(p) GROUP BY ALL
),
plausible AS (
  SELECT k.market, k.spider_update_at, k.product_name, k.sku, k.quantity, k.turnaround, k.material, k.size,
         k.cover, k.finishing, k.supplier, k.competitor, max(k.cp) AS p
  FROM kept k JOIN medians m ON m.market = k.market AND m.product_name = k.product_name AND m.sku = k.sku
  WHERE k.cp > 0 AND NOT isnan(k.cp) AND k.cp <= 5 * m.mid AND k.cp >= m.mid / 5 GROUP BY ALL
),
repaired AS (
  SELECT f.*, last_value(c.p IGNORE NULLS) OVER (
      PARTITION BY f.market, f.product_name, f.sku, f.seller
      ORDER BY f.spider_update_at NULLS FIRST, f.quantity NULLS FIRST, f.turnaround NULLS FIRST,
               f.material NULLS FIRST, f.size NULLS FIRST, f.cover NULLS FIRST,
               f.finishing NULLS FIRST, f.supplier NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fixed
  FROM fact_long f LEFT JOIN plausible c ON c.competitor = f.seller AND c.market = f.market
   AND c.spider_update_at IS NOT DISTINCT FROM f.spider_update_at
   AND c.product_name = f.product_name AND c.sku = f.sku
   AND c.quantity IS NOT DISTINCT FROM f.quantity AND c.turnaround IS NOT DISTINCT FROM f.turnaround
   AND c.material IS NOT DISTINCT FROM f.material AND c.size IS NOT DISTINCT FROM f.size
   AND c.cover IS NOT DISTINCT FROM f.cover AND c.finishing IS NOT DISTINCT FROM f.finishing
   AND c.supplier IS NOT DISTINCT FROM f.supplier
  WHERE f.kind = 'competitor'
)
""" + f"""
SELECT market, spider_update_at, product_name, sku, quantity, turnaround, material, size, cover, finishing,
       supplier, seller AS competitor, coalesce(NOT price_is_real, FALSE) AS carried, price, fixed AS repaired_price,
       {_VS.format(o='own_price')} AS own_vs, {_VS.format(o='own_price').replace('price T', 'fixed T')} AS repaired_own_vs
FROM repaired WHERE price IS DISTINCT FROM fixed
"""

_SERIES_SORT = """PARTITION BY market, product_name, sku
    ORDER BY spider_update_at NULLS FIRST, quantity NULLS FIRST, turnaround NULLS FIRST, material NULLS FIRST,
             size NULLS FIRST, cover NULLS FIRST, finishing NULLS FIRST, supplier NULLS FIRST"""

STREAMING_PRICE_POSITION_SQL = ALL_MARKETS_FACT_LONG_CTES + f""",
placed AS (
  SELECT *, row_number() OVER ({_SERIES_SORT.replace('sku\n', 'sku, seller\n')}) AS n,
         max(spider_update_at) FILTER (WHERE price_is_real) OVER (PARTITION BY market, product_name, sku, seller) AS seen
  FROM fact_long WHERE kind = 'competitor'
)
SELECT market, product_name, sku, seller AS competitor, spider_update_at, own_price AS price_own,
       own_connect_price AS price_own_connect, price AS price_competitor, seen AS last_seen,
       {_VS.format(o='own_price')} AS own_vs, {_VS.format(o='own_connect_price')} AS own_connect_vs
FROM placed QUALIFY n = max(n) OVER (PARTITION BY market, product_name, sku, seller)
"""

# Every fact row against every earlier observation of its series, once with those landed
# by the end of the next day and once with all.
RESTATED_POSITIONS_SQL = ALL_MARKETS_FACT_LONG_CTES.replace(
    "AS cp,", "AS cp, timezone('UTC', o.loaded_at) AS landed,", 1) + f""",
ranked AS (SELECT *, dense_rank() OVER ({_SERIES_SORT}) AS n FROM kept),
prices AS (
  SELECT market, product_name, sku, n, landed, 'own' AS seller, salesprice_comp_r1 AS p
  FROM ranked WHERE salesprice_comp_r1 IS NOT NULL
  UNION ALL SELECT market, product_name, sku, n, landed, competitor, cp FROM ranked WHERE cp > 0 AND NOT isnan(cp)
),
fact_rows AS (
  SELECT market, product_name, sku, n, spider_update_at AS d,
         bool_or(landed < spider_update_at + INTERVAL 2 DAY) AS reported
  FROM ranked WHERE spider_update_at IS NOT NULL GROUP BY ALL
),
known AS (
  SELECT f.market, f.product_name, f.sku, f.n, p.seller, max({{'n': p.n, 'p': p.p}}).p AS final,
         (max({{'n': p.n, 'p': p.p}}) FILTER (WHERE p.landed < f.d + INTERVAL 2 DAY)).p AS first
  FROM fact_rows f JOIN prices p ON p.market = f.market AND p.product_name = f.product_name AND p.sku = f.sku
   AND p.n <= f.n GROUP BY ALL
),
compared AS (
  SELECT f.market, f.d, s.seller, f.reported, c.first, c.final,
         {_VS.format(o='o.first').replace('price T', 'c.first T')} AS first_vs,
         {_VS.format(o='o.final').replace('price T', 'c.final T')} AS final_vs
  FROM fact_rows f JOIN sellers s ON s.market = f.market AND s.kind = 'competitor'
  LEFT JOIN known c ON c.market = f.market AND c.product_name = f.product_name AND c.sku = f.sku AND c.n = f.n
   AND c.seller = s.seller
  LEFT JOIN known o ON o.market = f.market AND o.product_name = f.product_name AND o.sku = f.sku AND o.n = f.n
   AND o.seller = 'own'
)
SELECT market, d AS spider_update_at, seller AS competitor, count(*) FILTER (WHERE reported) AS reported_rows,
       count(*) FILTER (WHERE NOT reported) AS late_rows,
       count(*) FILTER (WHERE reported AND first_vs <> final_vs) AS changed_positions,
       count(*) FILTER (WHERE reported AND first IS DISTINCT FROM final) AS changed_prices
FROM compared GROUP BY ALL
"""
