"""Plain-SQL statements of what the main jobs compute, for cross-checking.

Each constant is a standalone DuckDB query over the raw tables registered
as views under their own names. The test suite runs them next to the Spark
jobs and compares the results; they restate the rules independently of the
DataFrame code (different engine, different plan), so an error in one is
unlikely to be repeated in the other.
"""

from __future__ import annotations

# Day-first reading time: d/m/yyyy H:MM with optional :SS (1-2 digit day,
# month and hour; two-digit minute and second).
_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?$"


def _parsed(table: str, cols: str) -> str:
    """Rows of ``table`` with ``ts`` and ``period`` (null when the time is invalid)."""
    def part(i: int) -> str:
        return f"CASE WHEN regexp_full_match(datetime, '{_TIME}') THEN CAST(regexp_extract(datetime, '{_TIME}', {i}) AS INTEGER) END"

    sec = f"coalesce(TRY_CAST(nullif(regexp_extract(datetime, '{_TIME}', 6), '') AS INTEGER), 0)"
    return f"""
    SELECT {cols},
           CASE WHEN ok THEN make_timestamp(y, mo, d, h, mi, s) END AS ts,
           CASE WHEN ok THEN mo END AS period
    FROM (
      SELECT *, coalesce(y IS NOT NULL
                AND TRY_CAST(printf('%04d-%02d-%02d', y, mo, d) AS DATE) IS NOT NULL
                AND h < 24 AND mi < 60 AND s < 60, false) AS ok
      FROM (SELECT *, {part(3)} AS y, {part(2)} AS mo, {part(1)} AS d, {part(4)} AS h, {part(5)} AS mi,
                   {sec} AS s
            FROM {table}))"""


_LOAD = f"""
load_parsed AS (
  SELECT *, string_split_regex(node, '[-.]')[1] AS continent,
            string_split_regex(node, '[-.]')[2] AS country,
            string_split_regex(node, '[-.]')[3] AS state
  FROM ({_parsed("load_readings", "reading_id, meter_id, datetime, node, mwh, received_at")})
)"""

_PLANT = f"""
plant_parsed AS (
  SELECT *, string_split(asset, '_')[1] AS country
  FROM ({_parsed("plant_output", "reading_id, source, datetime, asset, mwh, received_at")})
  WHERE ts IS NOT NULL
),
missing_hours AS (SELECT DISTINCT source, ts FROM plant_parsed WHERE mwh IS NULL),
complete AS (
  SELECT DISTINCT p.reading_id, p.source, p.ts, p.period, p.asset, p.country, p.mwh
  FROM plant_parsed p ANTI JOIN missing_hours m ON p.source = m.source AND p.ts = m.ts
)"""

_CAPACITY = """
usable AS (
  SELECT * FROM asset_properties
  WHERE child_class = 'Generator' AND property IN ('Max Capacity', 'Units')
    AND NOT coalesce(contains(scenario, 'Exclude CSP') OR contains(scenario, 'Exclude 2016-2019 Generators')
                     OR contains(scenario, 'Include Nuclear Constraint'), false)
),
plant_stats AS (
  SELECT child_object AS asset,
    count(*) FILTER (WHERE property = 'Max Capacity') AS mc_rows,
    count(value) FILTER (WHERE property = 'Max Capacity') AS mc_vals,
    min(value) FILTER (WHERE property = 'Max Capacity') AS mc_min,
    max(value) FILTER (WHERE property = 'Max Capacity') AS mc_max,
    count(*) FILTER (WHERE property = 'Units') AS un_rows,
    count(value) FILTER (WHERE property = 'Units') AS un_vals,
    min(value) FILTER (WHERE property = 'Units') AS un_min,
    max(value) FILTER (WHERE property = 'Units') AS un_max
  FROM usable GROUP BY child_object
),
plant AS (
  SELECT asset,
    (CASE WHEN mc_rows > 0 AND mc_rows = mc_vals AND mc_min = mc_max THEN mc_min END)
    * (CASE WHEN un_rows > 0 AND un_rows = un_vals AND un_min = un_max THEN un_min END) AS capacity_mw
  FROM plant_stats
),
dispatchable AS (
  SELECT asset, string_split(string_split(asset, '_')[1], '-')[1] AS country,
         string_split(asset, '_')[2] AS fuel, capacity_mw
  FROM plant
  WHERE string_split(asset, '_')[2] NOT IN ('Sol', 'Win', 'oil')
),
cells AS (
  SELECT country, fuel, CASE WHEN count(capacity_mw) = count(*) THEN sum(capacity_mw) END AS cap
  FROM dispatchable GROUP BY country, fuel
),
capacity AS (
  SELECT c.country, f.fuel, coalesce(cells.cap, 0.0) AS capacity_mw
  FROM (SELECT DISTINCT country FROM dispatchable) c
  CROSS JOIN (SELECT DISTINCT fuel FROM dispatchable) f
  LEFT JOIN cells ON cells.country = c.country AND cells.fuel = f.fuel
  UNION ALL
  SELECT DISTINCT country, 'imports' AS fuel, 1e8 AS capacity_mw FROM dispatchable
),
countries AS (SELECT DISTINCT country FROM capacity),
periods AS (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS period)"""

_DEMAND = """
demand AS (
  SELECT country, period, sum(mwh) AS demand_mwh
  FROM (SELECT DISTINCT reading_id, country, period, mwh FROM load_parsed
        WHERE ts IS NOT NULL AND mwh IS NOT NULL AND state IS NULL)
  WHERE country IN (SELECT country FROM countries)
  GROUP BY country, period
)"""

_HYDRO = """
hydro_long AS (
  SELECT NAME, CAST(substr(label, 2) AS INTEGER) AS period, g
  FROM (SELECT DISTINCT * FROM hydro_profiles)
  UNPIVOT INCLUDE NULLS (g FOR label IN (M1, M2, M3, M4, M5, M6, M7, M8, M9, M10, M11, M12))
),
hydro AS (
  SELECT string_split(NAME, '_')[1] AS place, period,
         CASE WHEN count(g) = count(*) THEN sum(g) END AS generation_mwh
  FROM hydro_long GROUP BY ALL
)"""

_RENEWABLES = _HYDRO + """,
solar AS (SELECT country, period, sum(mwh) AS g FROM complete WHERE source = 'solar' GROUP BY ALL),
wind AS (SELECT country, period, sum(mwh) AS g FROM complete WHERE source = 'wind' GROUP BY ALL),
net AS (
  SELECT c.country, p.period,
         coalesce(d.demand_mwh, 0.0) - coalesce(s.g, 0.0) - coalesce(w.g, 0.0) - coalesce(h.generation_mwh, 0.0) AS net_mwh
  FROM countries c CROSS JOIN periods p
  LEFT JOIN demand d ON d.country = c.country AND d.period = p.period
  LEFT JOIN solar s ON s.country = c.country AND s.period = p.period
  LEFT JOIN wind w ON w.country = c.country AND w.period = p.period
  LEFT JOIN hydro h ON h.place = c.country AND h.period = p.period
)"""

_FUEL_PARAMS = """
fuel_long AS (UNPIVOT fuel_costs ON COLUMNS(* EXCLUDE (country)) INTO NAME fuel VALUE value),
fp AS (
  SELECT CASE WHEN fuel = 'Imports' THEN 'imports' ELSE fuel END AS fuel,
         max(value) FILTER (WHERE country = 'Price') AS price_per_mwh,
         max(value) FILTER (WHERE country = 'Emissions') AS kg_co2_per_mwh
  FROM fuel_long GROUP BY 1
)"""

_MARGINAL = _FUEL_PARAMS + """,
costs AS (
  SELECT s.scenario, fp.fuel, fp.price_per_mwh + fp.kg_co2_per_mwh * s.carbon_per_tonne / 1000.0 AS cost_per_mwh,
         fp.price_per_mwh, fp.kg_co2_per_mwh, s.carbon_per_tonne
  FROM scenario_params s CROSS JOIN fp
)"""

_COSTS = _MARGINAL + """,
offers AS (
  SELECT k.scenario, c.country, c.fuel, p.period, c.capacity_mw * 730.0 AS capacity_mwh, k.cost_per_mwh
  FROM capacity c JOIN costs k ON k.fuel = c.fuel CROSS JOIN periods p
),
dispatch AS (
  SELECT o.*, least(o.capacity_mwh, greatest(0.0, n.net_mwh - coalesce(sum(o.capacity_mwh) OVER (
           PARTITION BY o.scenario, o.country, o.period ORDER BY o.cost_per_mwh, o.fuel
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0))) AS mwh
  FROM offers o JOIN net n ON n.country = o.country AND n.period = o.period
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_MODEL = _with(_LOAD, _PLANT, _CAPACITY, _DEMAND, _RENEWABLES, _COSTS)

PLANT_CAPACITY = _with(_CAPACITY) + " SELECT asset, capacity_mw FROM plant"

COUNTRY_CAPACITY = _with(_CAPACITY) + " SELECT country, fuel, capacity_mw FROM capacity"

ENERGY_CAPACITY = _with(_CAPACITY) + " SELECT country, fuel, capacity_mw, capacity_mw * 730.0 AS capacity_mwh FROM capacity"

DEMAND_MONTHLY = _with(_LOAD, _CAPACITY, _DEMAND) + " SELECT country, period, demand_mwh FROM demand"

STATE_DEMAND_MONTHLY = _with(_LOAD) + """
SELECT country, state, period, sum(mwh) AS demand_mwh
FROM (SELECT DISTINCT reading_id, country, state, period, mwh FROM load_parsed
      WHERE ts IS NOT NULL AND mwh IS NOT NULL AND state IS NOT NULL)
GROUP BY ALL"""

HOURLY_NATIONAL_DEMAND = _with(_LOAD) + """
SELECT country, ts, sum(mwh) AS demand_mwh
FROM (SELECT DISTINCT reading_id, country, ts, mwh FROM load_parsed
      WHERE ts IS NOT NULL AND mwh IS NOT NULL AND state IS NULL)
GROUP BY ALL"""

LOAD_QUARANTINE = _with(_LOAD) + """
SELECT DISTINCT reading_id, node, datetime,
       CASE WHEN ts IS NULL THEN 'bad_datetime' ELSE 'null_mwh' END AS reason
FROM load_parsed WHERE ts IS NULL OR mwh IS NULL"""

SOLAR_MONTHLY = _with(_PLANT) + """
SELECT country, period, sum(mwh) AS generation_mwh FROM complete WHERE source = 'solar' GROUP BY ALL"""

WIND_MONTHLY = _with(_PLANT) + """
SELECT country, period, sum(mwh) AS generation_mwh FROM complete WHERE source = 'wind' GROUP BY ALL"""

PLANT_MONTHLY_OUTPUT = _with(_PLANT) + """
SELECT source, asset, period, sum(mwh) AS generation_mwh FROM complete GROUP BY ALL"""

OUTAGE_HOURS = _with(_PLANT) + """
SELECT source, ts, count(*) FILTER (WHERE mwh IS NULL) AS n_missing, count(*) AS n_dropped
FROM (SELECT DISTINCT reading_id, source, ts, mwh FROM plant_parsed)
GROUP BY ALL HAVING count(*) FILTER (WHERE mwh IS NULL) > 0"""

HYDRO_MONTHLY = _with(_HYDRO) + " SELECT place, period, generation_mwh FROM hydro"

NET_DEMAND = _MODEL + " SELECT country, period, net_mwh FROM net"

FUEL_PARAMS = _with(_FUEL_PARAMS) + " SELECT fuel, price_per_mwh, kg_co2_per_mwh FROM fp"

SUPPLY_OFFERS = _MODEL + " SELECT scenario, country, fuel, period, capacity_mwh, cost_per_mwh FROM offers"

MERIT_ORDER_DISPATCH = _MODEL + " SELECT scenario, country, fuel, period, mwh FROM dispatch"

ANNUAL_PRODUCTION = _MODEL + """
SELECT country, fuel, sum(mwh) AS modelled FROM dispatch WHERE scenario = 'isolated' GROUP BY ALL"""

SYSTEM_COST = _MODEL + """
SELECT scenario, fuel_cost, carbon_cost, 0.0 AS line_cost, fuel_cost + carbon_cost + 0.0 AS total_cost
FROM (SELECT d.scenario, sum(d.mwh * k.price_per_mwh) AS fuel_cost,
             sum(d.mwh * k.kg_co2_per_mwh / 1000.0 * k.carbon_per_tonne) AS carbon_cost
      FROM dispatch d JOIN costs k ON k.scenario = d.scenario AND k.fuel = d.fuel GROUP BY d.scenario)"""

SCENARIO_SWEEP = _MODEL + """
SELECT s.scenario, s.carbon_per_tonne, t.total_cost, t.kg_co2, t.unserved_mwh
FROM scenario_params s JOIN (
  SELECT d.scenario, sum(d.mwh * k.cost_per_mwh) AS total_cost, sum(d.mwh * k.kg_co2_per_mwh) AS kg_co2,
         sum(CASE WHEN d.fuel = 'imports' THEN d.mwh ELSE 0.0 END) AS unserved_mwh
  FROM dispatch d JOIN costs k ON k.scenario = d.scenario AND k.fuel = d.fuel GROUP BY d.scenario
) t ON t.scenario = s.scenario"""

EMISSIONS_REPORT = _MODEL + """
SELECT a.scenario, a.country, a.fuel, a.mwh, a.mwh * k.kg_co2_per_mwh AS kg_co2
FROM (SELECT scenario, country, fuel, sum(mwh) AS mwh FROM dispatch GROUP BY ALL) a
JOIN costs k ON k.scenario = a.scenario AND k.fuel = a.fuel"""

GEOGRAPHY = """
SELECT c.country, c.continent, k.continent AS continent_name
FROM country_codes c LEFT JOIN continent_codes k ON k.abbrev = c.continent"""

TRANSMISSION_EDGES = """
SELECT src, dst, line, distance_km FROM grid_links WHERE line <> 0 AND src <> dst"""

MARGINAL_COST = _with(_MARGINAL) + " SELECT scenario, fuel, cost_per_mwh FROM costs"

HISTORY_LONG = """
WITH history AS (SELECT DISTINCT * FROM power_history)
SELECT iso AS country, year, fuel, mwh
FROM history UNPIVOT INCLUDE NULLS (mwh FOR fuel IN (
  Bio, Coa, Cog, Csp, Gas, Geo, Hyd, Nuc, Oil, Oth, Pet, Sto, Was, Wav, Wof, imports))"""

DUPLICATE_READING_REPORT = """
SELECT feed, count(*) AS n_rows, count(DISTINCT reading_id) AS n_ids, count(*) - count(DISTINCT reading_id) AS n_repeated
FROM (SELECT 'load' AS feed, reading_id FROM load_readings UNION ALL SELECT source, reading_id FROM plant_output)
GROUP BY feed"""

PRICE_QUOTES = """
SELECT string_split_regex(child_object, '[-_]')[1] AS continent,
       CASE WHEN contains(p2, ' ') THEN split_part(p2, ' ', 1) ELSE 'default' END AS country,
       CASE WHEN contains(p2, ' ') THEN string_split(p2, ' ')[-1] ELSE p2 END AS fuel,
       value AS price
FROM (SELECT *, string_split_regex(child_object, '[-_]')[2] AS p2
      FROM (SELECT DISTINCT * FROM asset_properties WHERE child_class = 'Fuel' AND property = 'Price'))"""

PROPERTY_SHEET_ISSUES = """
SELECT asset, reason FROM (
  SELECT child_object AS asset,
    CASE WHEN count(*) FILTER (WHERE child_class <> 'Generator') > 0 THEN 'class_case'
         WHEN count(*) FILTER (WHERE child_class = 'Generator' AND property = 'Max Capacity') > 0
              AND count(*) FILTER (WHERE child_class = 'Generator' AND property = 'Units') = 0 THEN 'no_units'
         WHEN count(*) FILTER (WHERE child_class = 'Generator' AND value IS NULL) > 0 THEN 'null_value'
         WHEN min(value) FILTER (WHERE child_class = 'Generator' AND property = 'Max Capacity')
              <> max(value) FILTER (WHERE child_class = 'Generator' AND property = 'Max Capacity')
           OR min(value) FILTER (WHERE child_class = 'Generator' AND property = 'Units')
              <> max(value) FILTER (WHERE child_class = 'Generator' AND property = 'Units') THEN 'conflict'
    END AS reason
  FROM asset_properties
  WHERE lower(child_class) = 'generator' AND property IN ('Max Capacity', 'Units')
    AND NOT coalesce(contains(scenario, 'Exclude CSP') OR contains(scenario, 'Exclude 2016-2019 Generators')
                     OR contains(scenario, 'Include Nuclear Constraint'), false)
  GROUP BY child_object
) WHERE reason IS NOT NULL"""

_HOURLY = """
hourly AS (
  SELECT country, ts, period, sum(mwh) AS demand_mwh
  FROM (SELECT DISTINCT reading_id, country, ts, period, mwh FROM load_parsed
        WHERE ts IS NOT NULL AND mwh IS NOT NULL AND state IS NULL)
  GROUP BY ALL
),
peaks AS (
  SELECT h.country, h.period, p.peak_mwh, min(h.ts) AS peak_ts, p.hours
  FROM hourly h JOIN (SELECT country, period, max(demand_mwh) AS peak_mwh, count(*) AS hours
                      FROM hourly GROUP BY ALL) p
    ON p.country = h.country AND p.period = h.period AND h.demand_mwh = p.peak_mwh
  GROUP BY h.country, h.period, p.peak_mwh, p.hours
)"""

# Distinct readings with a parsed time, their delay in hours and whether it exceeds 24 hours.
_TIMED = """
timed AS (
  SELECT DISTINCT reading_id, meter_id, node, period,
         (epoch_us(received_at) - epoch_us(ts)) / 3.6e9 AS delay_hours
  FROM load_parsed WHERE ts IS NOT NULL
)"""

PEAK_DEMAND_MONTHLY = _with(_LOAD, _HOURLY) + " SELECT country, period, peak_mwh, peak_ts, hours FROM peaks"

CAPACITY_ADEQUACY = _with(_LOAD, _HOURLY, _CAPACITY) + """
SELECT f.country, p.period, f.firm_mw, p.peak_mwh,
       CASE WHEN p.peak_mwh <> 0 THEN f.firm_mw / p.peak_mwh - 1.0 END AS margin,
       f.firm_mw < p.peak_mwh AS short
FROM (SELECT country, sum(capacity_mw) AS firm_mw FROM capacity WHERE fuel <> 'imports' GROUP BY country) f
JOIN peaks p ON p.country = f.country"""

LATE_READING_REPORT = _with(_LOAD, _TIMED) + """
SELECT node, period, count(DISTINCT reading_id) AS n_late, max(delay_hours) AS max_delay_hours
FROM timed WHERE delay_hours > 24.0 GROUP BY node, period"""

METER_COVERAGE = _with(_LOAD, _TIMED) + """
SELECT node, period, count(DISTINCT meter_id) AS n_meters, count(DISTINCT reading_id) AS n_readings,
       count(DISTINCT reading_id) FILTER (WHERE delay_hours > 24.0) AS n_late
FROM timed GROUP BY node, period"""

HYDRO_ALIGNED = _with(_CAPACITY, _HYDRO) + """
SELECT c.country, p.period, coalesce(h.generation_mwh, 0.0) AS generation_mwh
FROM countries c CROSS JOIN periods p
LEFT JOIN hydro h ON h.place = c.country AND h.period = p.period"""

NODE_BALANCE = _MODEL + """
SELECT s.scenario, n.country, n.period, coalesce(g.generated, 0.0) AS generated, 0.0 AS inflow, 0.0 AS outflow,
       coalesce(g.generated, 0.0) - n.net_mwh AS surplus,
       coalesce(g.generated, 0.0) - n.net_mwh < -1e-6 * greatest(1.0, abs(n.net_mwh)) AS violated
FROM scenario_params s CROSS JOIN net n
LEFT JOIN (SELECT scenario, country, period, sum(mwh) AS generated FROM dispatch GROUP BY ALL) g
  ON g.scenario = s.scenario AND g.country = n.country AND g.period = n.period"""

UNSERVED_ENERGY = _MODEL + """
SELECT d.scenario, d.country, d.period, d.mwh AS unserved_mwh,
       CASE WHEN n.net_mwh <> 0 THEN d.mwh / n.net_mwh END AS share
FROM dispatch d JOIN net n ON n.country = d.country AND n.period = d.period
WHERE d.fuel = 'imports' AND d.mwh > 0"""

EMISSION_INTENSITY = _MODEL + """
SELECT scenario, country, mwh, kg_co2, CASE WHEN mwh <> 0 THEN kg_co2 / mwh END AS kg_per_mwh
FROM (SELECT d.scenario, d.country, sum(d.mwh) AS mwh, sum(d.mwh * k.kg_co2_per_mwh) AS kg_co2
      FROM dispatch d JOIN costs k ON k.scenario = d.scenario AND k.fuel = d.fuel
      WHERE d.fuel <> 'imports' GROUP BY d.scenario, d.country)"""

_COMPARISON = """,
history AS (SELECT DISTINCT * FROM power_history),
hist AS (
  SELECT iso AS country, year, fuel, historical
  FROM history UNPIVOT INCLUDE NULLS (historical FOR fuel IN (
    Bio, Coa, Cog, Csp, Gas, Geo, Hyd, Nuc, Oil, Oth, Pet, Sto, Was, Wav, Wof, imports))
),
annual AS (SELECT country, fuel, sum(mwh) AS modelled FROM dispatch WHERE scenario = 'isolated' GROUP BY ALL),
comparison AS (
  SELECT h.country, h.year, h.fuel, h.historical, a.modelled,
         CASE WHEN h.historical IS NULL OR a.modelled IS NULL THEN NULL
              WHEN h.historical = 0 AND a.modelled > 0 THEN 'inf'::DOUBLE
              WHEN h.historical = 0 AND a.modelled < 0 THEN '-inf'::DOUBLE
              WHEN h.historical = 0 THEN 'nan'::DOUBLE
              ELSE a.modelled / h.historical END AS ratio
  FROM hist h LEFT JOIN annual a ON a.country = h.country AND a.fuel = h.fuel
  WHERE NOT coalesce(h.historical = 0 AND coalesce(a.modelled, 0.0) = 0, false)
)"""

COMPARE_TO_HISTORY = _MODEL + _COMPARISON + " SELECT country, year, fuel, historical, modelled, ratio FROM comparison"

ASSET_ATTRIBUTES = """
SELECT asset, string_split(place, '-')[1] AS country,
       CASE WHEN contains(place, '-') THEN substr(place, strpos(place, '-') + 1) END AS state,
       parts[2] AS fuel,
       CASE WHEN len(parts) >= 3 THEN array_to_string(parts[3:], '_') END AS plant
FROM (SELECT asset, parts, parts[1] AS place
      FROM (SELECT DISTINCT child_object AS asset, string_split(child_object, '_') AS parts
            FROM asset_properties WHERE child_class = 'Generator'))"""

COUNTRY_CAPACITY_SKIP_NULLS = _with(_CAPACITY) + """,
known AS (SELECT country, fuel, sum(capacity_mw) AS cap FROM dispatchable GROUP BY ALL)
SELECT c.country, f.fuel, coalesce(k.cap, 0.0) AS capacity_mw
FROM (SELECT DISTINCT country FROM dispatchable) c
CROSS JOIN (SELECT DISTINCT fuel FROM dispatchable) f
LEFT JOIN known k ON k.country = c.country AND k.fuel = f.fuel
UNION ALL
SELECT DISTINCT country, 'imports', 1e8 FROM dispatchable"""

MODEL_DIMENSIONS = _with(_CAPACITY) + """
SELECT count(DISTINCT country) AS n_countries, count(DISTINCT fuel) AS n_fuels, 12 AS n_periods FROM capacity"""

_PRICES = """
quotes AS (""" + PRICE_QUOTES + """),
sheet_quotes AS (
  SELECT * FROM quotes
  WHERE fuel IN ('Bio', 'Coa', 'Cog', 'Csp', 'Gas', 'Geo', 'Hyd', 'Nuc', 'Oil', 'Oth', 'Pet', 'Sto', 'Was', 'Wav', 'Wof')
    AND price IS NOT NULL
),
oil AS (
  SELECT continent, fuel, median(price) AS price FROM sheet_quotes
  WHERE fuel = 'Oil' AND country <> 'default' GROUP BY ALL
),
named_defaults AS (
  SELECT k.abbrev AS continent, q.fuel, median(q.price) AS price
  FROM sheet_quotes q JOIN continent_codes k ON k.continent = q.continent
  WHERE q.country = 'default' GROUP BY ALL
),
continent_price AS (
  SELECT * FROM oil
  UNION ALL
  SELECT * FROM named_defaults d
  WHERE NOT EXISTS (SELECT 1 FROM oil o WHERE o.continent = d.continent AND o.fuel = d.fuel)
)"""

CONTINENT_PRICES = "WITH " + _PRICES + " SELECT continent, fuel, price FROM continent_price"

_COUNTRY_PRICE = """,
own AS (
  SELECT country, fuel, median(price) AS price
  FROM (SELECT DISTINCT country, fuel, price FROM quotes WHERE country <> 'default') GROUP BY ALL
),
country_price AS (
  SELECT c.country, f.fuel,
         CASE WHEN f.fuel = 'imports' THEN 1000.0 ELSE coalesce(o.price, d.price) END AS price
  FROM country_codes c
  CROSS JOIN (SELECT DISTINCT fuel FROM capacity) f
  LEFT JOIN own o ON o.country = c.country AND o.fuel = f.fuel
  LEFT JOIN continent_price d ON d.continent = c.continent AND d.fuel = f.fuel
)"""

COUNTRY_PRICES = _with(_CAPACITY) + "," + _PRICES + _COUNTRY_PRICE + " SELECT country, fuel, price FROM country_price"

HYDRO_PROFILES_LONG = _with(_HYDRO) + """
SELECT NAME AS name, period, string_split(NAME, '_')[1] AS place, g AS generation_mwh FROM hydro_long"""

RENEWABLES_ALIGNED = _with(_PLANT, _CAPACITY, _HYDRO) + """,
techs AS (SELECT unnest(['Sol', 'Win', 'Hyd']) AS tech),
generation AS (
  SELECT country, 'Sol' AS tech, period, sum(mwh) AS g FROM complete WHERE source = 'solar' GROUP BY ALL
  UNION ALL
  SELECT country, 'Win' AS tech, period, sum(mwh) AS g FROM complete WHERE source = 'wind' GROUP BY ALL
  UNION ALL
  SELECT place, 'Hyd' AS tech, period, generation_mwh FROM hydro
)
SELECT c.country, t.tech, p.period, coalesce(g.g, 0.0) AS generation_mwh
FROM countries c CROSS JOIN techs t CROSS JOIN periods p
LEFT JOIN generation g ON g.country = c.country AND g.tech = t.tech AND g.period = p.period"""

HOURLY_MERIT_ORDER_DISPATCH = _with(_LOAD, _PLANT, _CAPACITY, _HOURLY, _MARGINAL) + """,
hourly_renewables AS (
  SELECT country, ts, sum(mwh) AS g FROM complete WHERE source IN ('solar', 'wind') GROUP BY ALL
),
hourly_net AS (
  SELECT h.country, h.ts, h.period, h.demand_mwh - coalesce(r.g, 0.0) AS net_mwh
  FROM hourly h SEMI JOIN countries c ON c.country = h.country
  LEFT JOIN hourly_renewables r ON r.country = h.country AND r.ts = h.ts
),
hourly_dispatch AS (
  SELECT k.scenario, n.country, c.fuel, n.period,
         least(c.capacity_mw, greatest(0.0, n.net_mwh - coalesce(sum(c.capacity_mw) OVER (
           PARTITION BY k.scenario, n.country, n.ts ORDER BY k.cost_per_mwh, c.fuel
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0))) AS mwh
  FROM hourly_net n JOIN capacity c ON c.country = n.country JOIN costs k ON k.fuel = c.fuel
)
SELECT scenario, country, fuel, period, sum(mwh) AS mwh FROM hourly_dispatch GROUP BY ALL"""

# Offers of one fuel share a cost, so ordering them by country inside the
# pool leaves the pooled cost unchanged.
POOLED_CONTINENT_DISPATCH = _MODEL + """,
region AS (
  SELECT c.country, coalesce(k.continent, c.country) AS continent
  FROM countries c LEFT JOIN (SELECT DISTINCT country, continent FROM country_codes) k ON k.country = c.country
),
pool_net AS (
  SELECT r.continent, n.period, sum(n.net_mwh) AS net_mwh
  FROM net n JOIN region r ON r.country = n.country GROUP BY ALL
),
pool_dispatch AS (
  SELECT o.scenario, r.continent, o.period, o.cost_per_mwh, p.net_mwh,
         least(o.capacity_mwh, greatest(0.0, p.net_mwh - coalesce(sum(o.capacity_mwh) OVER (
           PARTITION BY o.scenario, r.continent, o.period ORDER BY o.cost_per_mwh, o.fuel, o.country
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0))) AS mwh
  FROM offers o JOIN region r ON r.country = o.country
  JOIN pool_net p ON p.continent = r.continent AND p.period = o.period
)
SELECT scenario, continent, period, any_value(net_mwh) AS net_mwh, sum(mwh * cost_per_mwh) AS cost
FROM pool_dispatch GROUP BY scenario, continent, period"""

ACCURACY_POINTS = _MODEL + _COMPARISON + """
SELECT country, year, fuel, ratio, historical FROM comparison
WHERE ratio < 10 AND NOT isnan(ratio) AND NOT isinf(ratio)"""

# One column per fuel column of the history sheet.
RATIO_MATRIX = _MODEL + _COMPARISON + """
SELECT country, year,
       max(ratio) FILTER (WHERE fuel = 'Bio') AS Bio,
       max(ratio) FILTER (WHERE fuel = 'Coa') AS Coa,
       max(ratio) FILTER (WHERE fuel = 'Cog') AS Cog,
       max(ratio) FILTER (WHERE fuel = 'Csp') AS Csp,
       max(ratio) FILTER (WHERE fuel = 'Gas') AS Gas,
       max(ratio) FILTER (WHERE fuel = 'Geo') AS Geo,
       max(ratio) FILTER (WHERE fuel = 'Hyd') AS Hyd,
       max(ratio) FILTER (WHERE fuel = 'Nuc') AS Nuc,
       max(ratio) FILTER (WHERE fuel = 'Oil') AS Oil,
       max(ratio) FILTER (WHERE fuel = 'Oth') AS Oth,
       max(ratio) FILTER (WHERE fuel = 'Pet') AS Pet,
       max(ratio) FILTER (WHERE fuel = 'Sto') AS Sto,
       max(ratio) FILTER (WHERE fuel = 'Was') AS Was,
       max(ratio) FILTER (WHERE fuel = 'Wav') AS Wav,
       max(ratio) FILTER (WHERE fuel = 'Wof') AS Wof,
       max(ratio) FILTER (WHERE fuel = 'imports') AS imports
FROM comparison GROUP BY country, year"""

CAPACITY_CHECK = _MODEL + """
SELECT scenario, country, fuel, period, mwh, capacity_mwh, capacity_mwh - mwh AS headroom,
       mwh < 0 OR capacity_mwh - mwh < 0 AS violated
FROM dispatch"""

PRODUCTION_TABLE = _MODEL + """
SELECT coalesce(d.mwh, 0.0) AS x1, c.country AS iso, f.fuel, p.period
FROM countries c CROSS JOIN (SELECT DISTINCT fuel FROM capacity) f CROSS JOIN periods p
LEFT JOIN dispatch d ON d.scenario = 'isolated' AND d.country = c.country AND d.fuel = f.fuel AND d.period = p.period"""

# Wide tables: one column per fuel of the fuel sheet plus imports, or per month.
CAPACITY_WIDE = _with(_CAPACITY) + """
SELECT country,
       coalesce(max(capacity_mw) FILTER (WHERE fuel = 'Bio'), 0.0) AS Bio,
       coalesce(max(capacity_mw) FILTER (WHERE fuel = 'Coa'), 0.0) AS Coa,
       coalesce(max(capacity_mw) FILTER (WHERE fuel = 'Cog'), 0.0) AS Cog,
       coalesce(max(capacity_mw) FILTER (WHERE fuel = 'Csp'), 0.0) AS Csp,
       coalesce(max(capacity_mw) FILTER (WHERE fuel = 'Gas'), 0.0) AS Gas,
       coalesce(max(capacity_mw) FILTER (WHERE fuel = 'Geo'), 0.0) AS Geo,
       coalesce(max(capacity_mw) FILTER (WHERE fuel = 'Hyd'), 0.0) AS Hyd,
       coalesce(max(capacity_mw) FILTER (WHERE fuel = 'Nuc'), 0.0) AS Nuc,
       coalesce(max(capacity_mw) FILTER (WHERE fuel = 'Oil'), 0.0) AS Oil,
       coalesce(max(capacity_mw) FILTER (WHERE fuel = 'Oth'), 0.0) AS Oth,
       coalesce(max(capacity_mw) FILTER (WHERE fuel = 'Pet'), 0.0) AS Pet,
       coalesce(max(capacity_mw) FILTER (WHERE fuel = 'Sto'), 0.0) AS Sto,
       coalesce(max(capacity_mw) FILTER (WHERE fuel = 'Was'), 0.0) AS Was,
       coalesce(max(capacity_mw) FILTER (WHERE fuel = 'Wav'), 0.0) AS Wav,
       coalesce(max(capacity_mw) FILTER (WHERE fuel = 'Wof'), 0.0) AS Wof,
       coalesce(max(capacity_mw) FILTER (WHERE fuel = 'imports'), 0.0) AS imports
FROM capacity GROUP BY country"""

COUNTRY_PRICES_WIDE = _with(_CAPACITY) + "," + _PRICES + _COUNTRY_PRICE + """
SELECT c.country,
       max(price) FILTER (WHERE fuel = 'Bio') AS Bio,
       max(price) FILTER (WHERE fuel = 'Coa') AS Coa,
       max(price) FILTER (WHERE fuel = 'Cog') AS Cog,
       max(price) FILTER (WHERE fuel = 'Csp') AS Csp,
       max(price) FILTER (WHERE fuel = 'Gas') AS Gas,
       max(price) FILTER (WHERE fuel = 'Geo') AS Geo,
       max(price) FILTER (WHERE fuel = 'Hyd') AS Hyd,
       max(price) FILTER (WHERE fuel = 'Nuc') AS Nuc,
       max(price) FILTER (WHERE fuel = 'Oil') AS Oil,
       max(price) FILTER (WHERE fuel = 'Oth') AS Oth,
       max(price) FILTER (WHERE fuel = 'Pet') AS Pet,
       max(price) FILTER (WHERE fuel = 'Sto') AS Sto,
       max(price) FILTER (WHERE fuel = 'Was') AS Was,
       max(price) FILTER (WHERE fuel = 'Wav') AS Wav,
       max(price) FILTER (WHERE fuel = 'Wof') AS Wof,
       max(price) FILTER (WHERE fuel = 'imports') AS imports
FROM (SELECT DISTINCT country FROM country_codes) c LEFT JOIN country_price p ON p.country = c.country
GROUP BY c.country"""

DEMAND_WIDE = _with(_LOAD, _CAPACITY, _DEMAND) + """
SELECT country,
       max(demand_mwh) FILTER (WHERE period = 1) AS m01,
       max(demand_mwh) FILTER (WHERE period = 2) AS m02,
       max(demand_mwh) FILTER (WHERE period = 3) AS m03,
       max(demand_mwh) FILTER (WHERE period = 4) AS m04,
       max(demand_mwh) FILTER (WHERE period = 5) AS m05,
       max(demand_mwh) FILTER (WHERE period = 6) AS m06,
       max(demand_mwh) FILTER (WHERE period = 7) AS m07,
       max(demand_mwh) FILTER (WHERE period = 8) AS m08,
       max(demand_mwh) FILTER (WHERE period = 9) AS m09,
       max(demand_mwh) FILTER (WHERE period = 10) AS m10,
       max(demand_mwh) FILTER (WHERE period = 11) AS m11,
       max(demand_mwh) FILTER (WHERE period = 12) AS m12
FROM demand GROUP BY country"""

# Exact distinct meters per country and period, the value the sketch-based
# meter count estimates.
DISTINCT_METERS = _with(_LOAD) + """
SELECT country, period, count(DISTINCT meter_id) AS meters FROM load_parsed WHERE ts IS NOT NULL GROUP BY ALL"""

# Query name -> SQL, for the queries these statements cover.
BY_QUERY = {
    "plant_capacity": PLANT_CAPACITY,
    "country_capacity": COUNTRY_CAPACITY,
    "energy_capacity": ENERGY_CAPACITY,
    "demand_monthly": DEMAND_MONTHLY,
    "state_demand_monthly": STATE_DEMAND_MONTHLY,
    "hourly_national_demand": HOURLY_NATIONAL_DEMAND,
    "load_quarantine": LOAD_QUARANTINE,
    "solar_monthly": SOLAR_MONTHLY,
    "wind_monthly": WIND_MONTHLY,
    "plant_monthly_output": PLANT_MONTHLY_OUTPUT,
    "outage_hours": OUTAGE_HOURS,
    "hydro_monthly": HYDRO_MONTHLY,
    "net_demand": NET_DEMAND,
    "fuel_params": FUEL_PARAMS,
    "supply_offers": SUPPLY_OFFERS,
    "merit_order_dispatch": MERIT_ORDER_DISPATCH,
    "annual_production": ANNUAL_PRODUCTION,
    "system_cost": SYSTEM_COST,
    "scenario_sweep": SCENARIO_SWEEP,
    "emissions_report": EMISSIONS_REPORT,
    "geography": GEOGRAPHY,
    "transmission_edges": TRANSMISSION_EDGES,
    "marginal_cost": MARGINAL_COST,
    "history_long": HISTORY_LONG,
    "duplicate_reading_report": DUPLICATE_READING_REPORT,
    "price_quotes": PRICE_QUOTES,
    "property_sheet_issues": PROPERTY_SHEET_ISSUES,
    "peak_demand_monthly": PEAK_DEMAND_MONTHLY,
    "capacity_adequacy": CAPACITY_ADEQUACY,
    "late_reading_report": LATE_READING_REPORT,
    "meter_coverage": METER_COVERAGE,
    "hydro_aligned": HYDRO_ALIGNED,
    "node_balance": NODE_BALANCE,
    "unserved_energy": UNSERVED_ENERGY,
    "emission_intensity": EMISSION_INTENSITY,
    "compare_to_history": COMPARE_TO_HISTORY,
    "asset_attributes": ASSET_ATTRIBUTES,
    "country_capacity_skip_nulls": COUNTRY_CAPACITY_SKIP_NULLS,
    "model_dimensions": MODEL_DIMENSIONS,
    "continent_prices": CONTINENT_PRICES,
    "country_prices": COUNTRY_PRICES,
    "hydro_profiles_long": HYDRO_PROFILES_LONG,
    "renewables_aligned": RENEWABLES_ALIGNED,
    "hourly_merit_order_dispatch": HOURLY_MERIT_ORDER_DISPATCH,
    "pooled_continent_dispatch": POOLED_CONTINENT_DISPATCH,
    "accuracy_points": ACCURACY_POINTS,
    "ratio_matrix": RATIO_MATRIX,
    "capacity_check": CAPACITY_CHECK,
    "production_table": PRODUCTION_TABLE,
    "capacity_wide": CAPACITY_WIDE,
    "country_prices_wide": COUNTRY_PRICES_WIDE,
    "demand_wide": DEMAND_WIDE,
    "history_validation": COMPARE_TO_HISTORY,
}
