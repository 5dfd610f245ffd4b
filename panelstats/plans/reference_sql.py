"""Reference SQL (DuckDB dialect) for the jobs in ``panelstats.plans.jobs``.

Each constant is a complete statement over views named ``register_lines``,
``deliveries`` and ``boundary_files``, written independently of the Spark
plans so tests can compare the two. Shared steps are composed from the
common table expressions below.
"""

from __future__ import annotations

# Whitespace as Python's str.isspace() sees it within Latin-1 (RE2 syntax).
WS = r"[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}]"

ARTICLE_RE = r"(?i)^([^\n]+)," + WS + r"+(el|la|los|las|els|les|l''|l´)$"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _pad(x: str) -> str:
    return f"CASE WHEN length({x}) >= 5 THEN {x} ELSE lpad({x}, 5, '0') END"


_CODE = f"NULLIF(regexp_extract(municipios, '^([0-9]+){WS}+', 1), '')"
_STRIPPED = _trim(f"regexp_replace(municipios, '^[0-9]+{WS}+', '')")
_NUM = "replace(replace(total, '.', ''), ',', '.')"


def _name(s: str) -> str:
    base = _trim(f"regexp_extract({s}, '{ARTICLE_RE}', 1)")
    art = f"regexp_extract({s}, '{ARTICLE_RE}', 2)"
    return (
        f"CASE WHEN regexp_matches({s}, '{ARTICLE_RE}') THEN "
        f"CASE WHEN lower({art}) IN ('l''', 'l´') THEN 'L''' || {base} "
        f"ELSE upper(left({art}, 1)) || lower(substr({art}, 2)) || ' ' || {base} END "
        f"WHEN contains({s}, '/') THEN {_trim(f'split_part({s}, chr(47), 1)')} "
        f"ELSE {s} END"
    )


# Raw lines, one per (batch_id, line_no), with their delivery.
LINES_CTE = """
raw AS (SELECT DISTINCT batch_id, source_file, line_no, municipios, sexo, periodo, total FROM register_lines),
labelled AS (
  SELECT r.*, d.province_code, d.published_at, d.batch_id IS NOT NULL AS delivered,
         {code} AS code, {stripped} AS stripped
  FROM raw r LEFT JOIN deliveries d ON d.batch_id = r.batch_id AND d.source_file = r.source_file
),
parsed AS (
  SELECT batch_id, line_no, source_file, code, {code5} AS code5,
         {name} AS name,
         {sex} AS sex,
         CASE WHEN regexp_full_match(periodo, '[0-9]+') THEN TRY_CAST(periodo AS INTEGER) END AS period,
         CASE WHEN regexp_full_match({num}, '[0-9]+([.][0-9]+)?') THEN CAST({num} AS DOUBLE) END AS total,
         COALESCE({code5} = {prov5}, false) AS is_subtotal,
         sexo, municipios, periodo, total AS total_text, published_at, province_code, delivered
  FROM labelled
),
checked AS (
  SELECT *, CASE
    WHEN NOT delivered THEN 'no_delivery'
    WHEN municipios IS NULL THEN 'no_label'
    WHEN sex IS NULL OR sex NOT IN ('Total', 'Hombres', 'Mujeres') THEN 'bad_sex'
    WHEN period IS NULL THEN 'bad_period'
    WHEN total_text IS NOT NULL AND total_text <> '' AND total IS NULL THEN 'bad_total'
  END AS reason
  FROM parsed
),
usable AS (SELECT * FROM checked WHERE reason IS NULL OR reason = 'bad_total')
""".format(
    code=_CODE,
    stripped=_STRIPPED,
    code5=_pad("code"),
    name=_name("stripped"),
    sex=_trim("sexo"),
    num=_NUM,
    prov5=_pad("province_code"),
)

PANEL_CTE = LINES_CTE + """,
cat AS (
  SELECT * FROM parsed WHERE NOT is_subtotal AND sexo IN ('Total', 'Hombres', 'Mujeres')
  QUALIFY row_number() OVER (PARTITION BY source_file, name, period, sexo ORDER BY line_no DESC) = 1
),
panel AS (
  SELECT * FROM (
    SELECT source_file, name, period,
           max(CASE WHEN sexo = 'Total' THEN total END) AS total,
           max(CASE WHEN sexo = 'Hombres' THEN total END) AS men,
           max(CASE WHEN sexo = 'Mujeres' THEN total END) AS women
    FROM cat GROUP BY source_file, name, period
  ) WHERE total IS NOT NULL
),
periods AS (
  SELECT source_file, period, count(*) AS areas FROM panel WHERE period IS NOT NULL GROUP BY ALL
),
prev_periods AS (
  SELECT source_file, period, lag(period) OVER (PARTITION BY source_file ORDER BY period) AS prev_period
  FROM periods
),
joined AS (
  SELECT p.*, pp.prev_period, q.total AS prev_total
  FROM panel p
  LEFT JOIN prev_periods pp ON pp.source_file = p.source_file AND pp.period = p.period
  LEFT JOIN panel q ON q.source_file = p.source_file AND q.name IS NOT DISTINCT FROM p.name
                    AND q.period = pp.prev_period
),
changes AS (
  SELECT *, CASE
    WHEN prev_total IS NULL OR total IS NULL THEN NULL
    WHEN prev_total = 0 THEN CASE WHEN total > 0 THEN 'inf'::DOUBLE WHEN total < 0 THEN '-inf'::DOUBLE END
    ELSE round_even((total - prev_total) / prev_total * 100 * 100, 0) / 100 + 0.0
  END AS change
  FROM joined
),
snapshot AS (
  SELECT source_file, period, mode, name, total, prev_total,
         CASE WHEN mode = 'level' OR prev_period IS NULL THEN total ELSE change END AS value,
         CASE WHEN mode = 'level' THEN 'level' WHEN prev_period IS NULL THEN 'level_fallback'
              ELSE 'change' END AS metric
  FROM changes, (VALUES ('level'), ('change')) m(mode)
  WHERE period IS NOT NULL
),
metric_rows AS (SELECT * FROM snapshot WHERE value IS NOT NULL),
report AS (
  SELECT source_file, period, mode, max(metric) AS metric,
         CAST(trunc(sum(total)) AS BIGINT) AS population,
         count(name) AS areas,
         CAST(trunc(avg(total)) AS BIGINT) AS mean_population,
         arg_min_null(name, (-total, name IS NULL, name)) AS largest_name,
         CAST(trunc(max(total)) AS BIGINT) AS largest_population,
         arg_min_null(name, (total, name IS NULL, name)) AS smallest_name,
         CAST(trunc(min(total)) AS BIGINT) AS smallest_population
  FROM metric_rows GROUP BY source_file, period, mode
),
lookup AS (
  SELECT source_file, name, code5 AS code FROM parsed
  WHERE sex = 'Total' AND NOT is_subtotal AND name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file, name ORDER BY line_no DESC) = 1
),
coded AS (
  SELECT m.source_file, m.period, m.mode, m.name, l.code, m.total, m.value, m.metric
  FROM metric_rows m JOIN lookup l ON l.source_file = m.source_file AND l.name = m.name
  WHERE l.code IS NOT NULL
),
ranges AS (
  SELECT source_file, period, mode, min(value) AS vmin, quantile_cont(value, 0.95) AS vmax,
         count(*) AS n_values
  FROM coded WHERE isfinite(value) GROUP BY ALL
)
"""

NATIONAL_CTE = LINES_CTE + """,
figures AS (
  SELECT * FROM usable WHERE NOT is_subtotal AND code5 IS NOT NULL AND total IS NOT NULL
),
merged AS (
  SELECT code5, sex, period,
         arg_max(name, (published_at, source_file, line_no)) AS name,
         arg_max(total, (published_at, source_file, line_no)) AS total,
         arg_max(source_file, (published_at, source_file, line_no)) AS source_file,
         max(published_at) AS published_at,
         count(*) AS versions
  FROM figures GROUP BY code5, sex, period
),
cpanel AS (
  SELECT code5, period,
         regexp_replace(substr(code5, 1, length(code5) - 3), '^0+', '') AS province_code,
         max(CASE WHEN sex = 'Total' THEN name END) AS name,
         max(CASE WHEN sex = 'Total' THEN total END) AS total,
         max(CASE WHEN sex = 'Hombres' THEN total END) AS men,
         max(CASE WHEN sex = 'Mujeres' THEN total END) AS women
  FROM merged GROUP BY code5, period
  HAVING bool_or(sex = 'Total')
),
axis AS (
  SELECT period, lag(period) OVER (ORDER BY period) AS prev_period
  FROM (SELECT DISTINCT period FROM cpanel WHERE period IS NOT NULL)
),
cchanges AS (
  SELECT p.code5, p.period, p.name, p.total, a.prev_period, q.total AS prev_total,
    CASE
      WHEN q.total IS NULL THEN NULL
      WHEN q.total = 0 THEN CASE WHEN p.total > 0 THEN 'inf'::DOUBLE WHEN p.total < 0 THEN '-inf'::DOUBLE END
      ELSE round_even((p.total - q.total) / q.total * 100 * 100, 0) / 100 + 0.0
    END AS change
  FROM cpanel p LEFT JOIN axis a ON a.period = p.period
  LEFT JOIN cpanel q ON q.code5 = p.code5 AND q.period = a.prev_period
)
"""

PARSE_REGISTER_LINES_SQL = "WITH " + LINES_CTE + """
SELECT batch_id, line_no, source_file, code, code5, name, sex, period, total, is_subtotal FROM parsed
"""

DEDUPE_DOUBLE_LOADS_SQL = """
SELECT DISTINCT batch_id, source_file, line_no, municipios, sexo, periodo, total FROM register_lines
"""

QUARANTINE_BAD_LINES_SQL = "WITH " + LINES_CTE + """
SELECT batch_id, line_no, source_file, municipios, sexo, periodo, total_text AS total, reason
FROM checked WHERE reason IS NOT NULL
"""

INGESTED_LINES_SQL = "WITH " + LINES_CTE + """
SELECT batch_id, line_no, source_file, published_at, code, code5, name, sex, period, total, is_subtotal
FROM checked WHERE reason IS NULL OR reason = 'bad_total'
"""

EXTRACT_AREA_CODES_SQL = """
WITH labels AS (SELECT DISTINCT municipios FROM register_lines WHERE municipios IS NOT NULL),
coded AS (SELECT municipios, {code} AS code FROM labels)
SELECT municipios, code, {code5} AS code5 FROM coded
""".format(code=_CODE, code5=_pad("code"))

NORMALIZE_AREA_NAMES_SQL = """
WITH labels AS (SELECT DISTINCT municipios FROM register_lines WHERE municipios IS NOT NULL),
s AS (SELECT municipios, {stripped} AS stripped FROM labels)
SELECT municipios, stripped, {name} AS name FROM s
""".format(stripped=_STRIPPED, name=_name("stripped"))

BUILD_PANEL_SQL = "WITH " + PANEL_CTE + """
SELECT source_file, name, period, total, men, women FROM panel
"""

PIVOT_CATEGORIES_SQL = "WITH " + LINES_CTE + """,
cat AS (
  SELECT * FROM parsed WHERE NOT is_subtotal AND code5 IS NOT NULL AND sexo IN ('Total', 'Hombres', 'Mujeres')
  QUALIFY row_number() OVER (PARTITION BY source_file, code5, period, sexo ORDER BY line_no DESC) = 1
),
wide AS (
  SELECT source_file, code5, period,
         max(CASE WHEN sexo = 'Total' THEN name END) AS name,
         max(CASE WHEN sexo = 'Total' THEN total END) AS total,
         max(CASE WHEN sexo = 'Hombres' THEN total END) AS men,
         max(CASE WHEN sexo = 'Mujeres' THEN total END) AS women
  FROM cat GROUP BY source_file, code5, period
)
SELECT source_file, code5, period, name, total, men, women FROM wide WHERE total IS NOT NULL
"""

SEX_BREAKDOWN_CHECK_SQL = "WITH wide AS (" + PIVOT_CATEGORIES_SQL + """)
SELECT source_file, code5, period, name, total, men, women, total - men - women AS difference
FROM wide WHERE men IS NOT NULL AND women IS NOT NULL AND men + women <> total
"""

SORT_PANEL_SQL = "WITH " + PANEL_CTE + """
SELECT source_file, name, period, total, men, women,
       row_number() OVER (PARTITION BY source_file ORDER BY name ASC NULLS LAST, period ASC NULLS LAST) AS position
FROM panel
"""

LIST_PERIODS_SQL = "WITH " + PANEL_CTE + "SELECT source_file, period, areas FROM periods"

PREVIOUS_PERIODS_SQL = "WITH " + PANEL_CTE + "SELECT source_file, period, prev_period FROM prev_periods"

PREVIOUS_PERIOD_JOIN_SQL = "WITH " + PANEL_CTE + """
SELECT source_file, name, period, total, men, women, prev_period, prev_total FROM joined
"""

PERCENT_CHANGE_SQL = "WITH " + PANEL_CTE + """
SELECT source_file, name, period, total, prev_period, prev_total, change FROM changes
"""

SELECT_METRIC_SQL = "WITH " + PANEL_CTE + """
SELECT source_file, period, mode, name, total, prev_total, value, metric FROM metric_rows
"""

PERIOD_SLICE_SQL = "WITH " + PANEL_CTE + """
SELECT p.source_file, p.name, p.period, p.total, p.men, p.women
FROM panel p JOIN (SELECT source_file, max(period) AS period FROM panel GROUP BY ALL) m
  ON m.source_file = p.source_file AND m.period = p.period
"""

PERIOD_REPORT_SQL = "WITH " + PANEL_CTE + """
SELECT source_file, period, mode, metric, population, areas, mean_population,
       largest_name, largest_population, smallest_name, smallest_population
FROM report
"""

SUMMARY_TOTALS_SQL = "WITH " + PANEL_CTE + """
SELECT source_file, period, mode, metric, population, areas, mean_population FROM report
"""

EXTREME_ENTITIES_SQL = "WITH " + PANEL_CTE + """
SELECT source_file, period, mode, largest_name, largest_population, smallest_name, smallest_population
FROM report
"""

RANKED_TABLE_SQL = "WITH " + PANEL_CTE + """
SELECT source_file, period, mode, metric,
       row_number() OVER (PARTITION BY source_file, period, mode ORDER BY total DESC, name ASC NULLS LAST) AS position,
       name, total AS population, CASE WHEN metric = 'change' THEN value END AS change
FROM metric_rows
"""

CODE_LOOKUP_SQL = "WITH " + PANEL_CTE + "SELECT source_file, name, code FROM lookup"

ATTACH_CODES_SQL = "WITH " + PANEL_CTE + """
SELECT source_file, period, mode, name, code, total, value, metric FROM coded
"""

VALUE_RANGE_SQL = "WITH " + PANEL_CTE + """
SELECT source_file, period, mode, vmin, vmax, n_values AS "values" FROM ranges
"""

SCALE_POSITIONS_SQL = "WITH " + PANEL_CTE + """
SELECT c.source_file, c.period, c.mode, c.name, c.code, c.value, r.vmin, r.vmax,
  CASE
    WHEN r.vmin IS NULL THEN NULL
    WHEN r.vmax = r.vmin THEN 0.0
    WHEN c.value = 'inf'::DOUBLE THEN 1.0
    WHEN c.value = '-inf'::DOUBLE THEN 0.0
    ELSE least(greatest((c.value - r.vmin) / (r.vmax - r.vmin), 0.0), 1.0)
  END AS position
FROM coded c LEFT JOIN ranges r USING (source_file, period, mode)
"""

VALIDATE_DELIVERIES_SQL = """
WITH per_line AS (SELECT batch_id, line_no, count(*) AS copies FROM register_lines GROUP BY ALL),
per_batch AS (
  SELECT batch_id, count(*) AS lines_present, sum(copies) AS rows_loaded, max(line_no) AS max_line,
         count(*) FILTER (WHERE line_no >= 2) AS from_two
  FROM per_line GROUP BY ALL
)
SELECT d.batch_id, d.source_file, d.declared_lines,
       CAST(coalesce(p.lines_present, 0) AS BIGINT) AS lines_present,
       CAST(coalesce(p.rows_loaded, 0) AS BIGINT) AS rows_loaded,
       coalesce(p.rows_loaded, 0) > coalesce(p.lines_present, 0) AS double_loaded,
       CAST(CASE WHEN p.max_line IS NULL OR p.max_line < 2 THEN 0 ELSE p.max_line - 1 - p.from_two END AS BIGINT) AS gaps,
       CASE WHEN coalesce(p.lines_present, 0) = 0 THEN 'missing'
            WHEN p.lines_present < d.declared_lines THEN 'short'
            WHEN p.lines_present > d.declared_lines THEN 'over'
            ELSE 'complete' END AS status
FROM deliveries d LEFT JOIN per_batch p USING (batch_id)
"""

OUT_OF_ORDER_ARRIVALS_SQL = """
WITH d AS (
  SELECT *, CASE WHEN kind = 'feed' THEN 'feed' ELSE 'export:' || coalesce(province_code, '') END AS series
  FROM deliveries WHERE received_at IS NOT NULL
),
counts AS (
  SELECT a.batch_id, count(DISTINCT b.batch_id) AS newer_before
  FROM d a JOIN d b ON a.series = b.series AND b.received_at < a.received_at AND b.published_at > a.published_at
  GROUP BY ALL
)
SELECT a.batch_id, a.source_file, a.kind, a.published_at, a.received_at, c.newer_before,
       CAST(floor((epoch_us(a.received_at) - epoch_us(a.published_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM d a JOIN counts c USING (batch_id)
"""

LATEST_EXPORT_PER_PROVINCE_SQL = "WITH " + PANEL_CTE + """,
line_counts AS (SELECT batch_id, count(DISTINCT line_no) AS lines FROM register_lines GROUP BY ALL),
chosen AS (
  SELECT d.province_code, d.source_file, d.published_at, c.lines
  FROM deliveries d JOIN line_counts c USING (batch_id) WHERE d.kind = 'export'
  QUALIFY row_number() OVER (PARTITION BY d.province_code ORDER BY d.published_at DESC, d.source_file DESC) = 1
),
spans AS (SELECT source_file, min(period) AS first_period, max(period) AS last_period FROM panel GROUP BY ALL)
SELECT c.province_code, c.source_file, c.published_at, c.lines, s.first_period, s.last_period
FROM chosen c LEFT JOIN spans s USING (source_file)
"""

LATEST_PROVINCE_PANELS_SQL = "WITH " + PANEL_CTE + """,
line_counts AS (SELECT batch_id, count(DISTINCT line_no) AS lines FROM register_lines GROUP BY ALL),
chosen AS (
  SELECT d.province_code, d.source_file
  FROM deliveries d JOIN line_counts c USING (batch_id) WHERE d.kind = 'export'
  QUALIFY row_number() OVER (PARTITION BY d.province_code ORDER BY d.published_at DESC, d.source_file DESC) = 1
)
SELECT c.province_code, p.source_file, p.name, p.period, p.total, p.men, p.women
FROM panel p JOIN chosen c USING (source_file)
"""

DEFAULT_DASHBOARD_VIEW_SQL = "WITH " + PANEL_CTE + """,
line_counts AS (SELECT batch_id, count(DISTINCT line_no) AS lines FROM register_lines GROUP BY ALL),
chosen AS (
  SELECT d.province_code, d.source_file
  FROM deliveries d JOIN line_counts c USING (batch_id) WHERE d.kind = 'export'
  QUALIFY row_number() OVER (PARTITION BY d.province_code ORDER BY d.published_at DESC, d.source_file DESC) = 1
),
latest AS (SELECT source_file, max(period) AS period FROM panel GROUP BY ALL)
SELECT c.province_code, r.source_file, r.period, r.population, r.areas, r.mean_population,
       r.largest_name, r.largest_population, r.smallest_name, r.smallest_population
FROM report r JOIN chosen c USING (source_file) JOIN latest l ON l.source_file = r.source_file AND l.period = r.period
WHERE r.mode = 'level'
"""

MERGE_REGISTER_REVISIONS_SQL = "WITH " + NATIONAL_CTE + """
SELECT code5, sex, period, name, total, source_file, published_at, versions FROM merged
"""

CURRENT_PANEL_SQL = "WITH " + NATIONAL_CTE + """
SELECT code5, period, province_code, name, total, men, women FROM cpanel
"""

CURRENT_PERCENT_CHANGE_SQL = "WITH " + NATIONAL_CTE + """
SELECT code5, period, name, total, prev_period, prev_total, change FROM cchanges
"""

PROVINCE_REPORT_SQL = "WITH " + NATIONAL_CTE + """
SELECT province_code, period,
       CAST(trunc(sum(total)) AS BIGINT) AS population,
       count(code5) AS areas,
       CAST(trunc(avg(total)) AS BIGINT) AS mean_population,
       arg_min(code5, (-total, code5)) AS largest_code,
       arg_min_null(name, (-total, code5)) AS largest_name,
       CAST(trunc(max(total)) AS BIGINT) AS largest_population,
       arg_min(code5, (total, code5)) AS smallest_code,
       arg_min_null(name, (total, code5)) AS smallest_name,
       CAST(trunc(min(total)) AS BIGINT) AS smallest_population
FROM cpanel WHERE period IS NOT NULL GROUP BY province_code, period
"""

POPULATION_ROLLUP_SQL = "WITH " + NATIONAL_CTE + """
SELECT period, 'national' AS level, CAST(NULL AS VARCHAR) AS unit, sum(total) AS total, sum(men) AS men,
       sum(women) AS women, count(code5) AS areas
FROM cpanel WHERE period IS NOT NULL GROUP BY period
UNION ALL
SELECT period, 'province', province_code, sum(total), sum(men), sum(women), count(code5)
FROM cpanel WHERE period IS NOT NULL GROUP BY period, province_code
UNION ALL
SELECT period, 'area', code5, sum(total), sum(men), sum(women), count(code5)
FROM cpanel WHERE period IS NOT NULL GROUP BY period, code5
"""

AREA_LIFECYCLE_SQL = "WITH " + NATIONAL_CTE + """,
years AS (SELECT DISTINCT period FROM cpanel WHERE period IS NOT NULL),
per_area AS (
  SELECT code5, min(period) AS first_period, max(period) AS last_period, count(*) AS periods
  FROM cpanel WHERE period IS NOT NULL GROUP BY code5
),
missing AS (
  SELECT a.code5, list(y.period ORDER BY y.period) AS missing_periods
  FROM per_area a JOIN years y ON y.period > a.first_period AND y.period < a.last_period
  WHERE NOT EXISTS (SELECT 1 FROM cpanel c WHERE c.code5 = a.code5 AND c.period = y.period)
  GROUP BY a.code5
)
SELECT a.code5, a.first_period, a.last_period, a.periods,
       coalesce(m.missing_periods, []::INTEGER[]) AS missing_periods
FROM per_area a LEFT JOIN missing m USING (code5)
"""

TOP_GROWTH_AREAS_SQL = "WITH " + NATIONAL_CTE + """,
finite AS (SELECT * FROM cchanges WHERE change IS NOT NULL AND isfinite(change))
SELECT period, 'growth' AS direction,
       CAST(row_number() OVER (PARTITION BY period ORDER BY change DESC, code5) AS INTEGER) AS rank,
       code5, name, total, change
FROM finite QUALIFY rank <= 10
UNION ALL
SELECT period, 'decline',
       CAST(row_number() OVER (PARTITION BY period ORDER BY change ASC, code5) AS INTEGER) AS rank,
       code5, name, total, change
FROM finite QUALIFY rank <= 10
"""

APPROX_AREA_COUNT_EXACT_SQL = "WITH " + NATIONAL_CTE + """
SELECT period, count(DISTINCT code5) AS areas_approx, count(DISTINCT name) AS names_approx
FROM cpanel WHERE period IS NOT NULL GROUP BY period
"""

HOMONYM_NAMES_SQL = "WITH " + LINES_CTE + """
SELECT name, count(DISTINCT code5) AS code_count, list(DISTINCT code5 ORDER BY code5) AS codes
FROM usable WHERE NOT is_subtotal AND code5 IS NOT NULL AND name IS NOT NULL
GROUP BY name HAVING count(DISTINCT code5) >= 2
"""

AREA_NAME_CHANGES_SQL = "WITH " + LINES_CTE + """
SELECT code5, count(DISTINCT name) AS name_count, list(DISTINCT name ORDER BY name) AS names,
       arg_max(name, (published_at, source_file, line_no)) AS latest_name
FROM usable WHERE NOT is_subtotal AND code5 IS NOT NULL AND name IS NOT NULL
GROUP BY code5 HAVING count(DISTINCT name) >= 2
"""

CODE_FORMAT_VARIANTS_SQL = "WITH " + LINES_CTE + """
SELECT code5, list(DISTINCT code ORDER BY code) AS forms, count(*) AS lines,
       count(DISTINCT source_file) AS files
FROM parsed WHERE NOT is_subtotal AND code5 IS NOT NULL
GROUP BY code5 HAVING count(DISTINCT code) >= 2
"""

SUBTOTAL_RECONCILIATION_SQL = "WITH " + LINES_CTE + """,
sub AS (
  SELECT source_file, sex, period, total AS subtotal FROM parsed WHERE is_subtotal
  QUALIFY row_number() OVER (PARTITION BY source_file, sex, period ORDER BY line_no DESC) = 1
),
area AS (
  SELECT source_file, sex, period, code5, total FROM parsed WHERE NOT is_subtotal AND code5 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file, sex, period, code5 ORDER BY line_no DESC) = 1
),
sums AS (SELECT source_file, sex, period, sum(total) AS areas_sum, count(total) AS areas FROM area GROUP BY ALL)
SELECT s.source_file, s.sex, s.period, s.subtotal,
       coalesce(a.areas_sum, 0.0) AS areas_sum, CAST(coalesce(a.areas, 0) AS BIGINT) AS areas,
       s.subtotal - coalesce(a.areas_sum, 0.0) AS difference,
       s.subtotal - coalesce(a.areas_sum, 0.0) = 0 AS matches
FROM sub s LEFT JOIN sums a ON a.source_file = s.source_file AND a.sex IS NOT DISTINCT FROM s.sex
                            AND a.period IS NOT DISTINCT FROM s.period
WHERE s.subtotal IS NOT NULL
"""

EXPORT_REVISION_SUMMARY_SQL = "WITH " + LINES_CTE + """,
fig AS (
  SELECT source_file, code5, sex, period, total FROM parsed
  WHERE NOT is_subtotal AND code5 IS NOT NULL AND total IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file, code5, sex, period ORDER BY line_no DESC) = 1
),
exports AS (SELECT source_file, province_code, published_at FROM deliveries WHERE kind = 'export'),
pairs AS (
  SELECT f.source_file, f.province_code,
         (SELECT p.source_file FROM exports p
          WHERE p.province_code IS NOT DISTINCT FROM f.province_code AND p.published_at < f.published_at
          ORDER BY p.published_at DESC, p.source_file DESC LIMIT 1) AS previous_file
  FROM exports f
  WHERE f.source_file IN (SELECT source_file FROM register_lines)
)
SELECT pr.source_file, pr.previous_file, pr.province_code,
  (SELECT count(*) FROM fig c JOIN fig o ON o.source_file = pr.previous_file AND c.code5 = o.code5
     AND c.sex IS NOT DISTINCT FROM o.sex AND c.period IS NOT DISTINCT FROM o.period
   WHERE c.source_file = pr.source_file AND c.total <> o.total) AS revised,
  (SELECT count(*) FROM fig c JOIN fig o ON o.source_file = pr.previous_file AND c.code5 = o.code5
     AND c.sex IS NOT DISTINCT FROM o.sex AND c.period IS NOT DISTINCT FROM o.period
   WHERE c.source_file = pr.source_file AND c.total = o.total) AS unchanged,
  (SELECT count(*) FROM fig c WHERE c.source_file = pr.source_file AND NOT EXISTS (
     SELECT 1 FROM fig o WHERE o.source_file = pr.previous_file AND c.code5 = o.code5
       AND c.sex IS NOT DISTINCT FROM o.sex AND c.period IS NOT DISTINCT FROM o.period)) AS added,
  (SELECT count(*) FROM fig o WHERE o.source_file = pr.previous_file AND NOT EXISTS (
     SELECT 1 FROM fig c WHERE c.source_file = pr.source_file AND c.code5 = o.code5
       AND c.sex IS NOT DISTINCT FROM o.sex AND c.period IS NOT DISTINCT FROM o.period)) AS dropped
FROM pairs pr WHERE pr.previous_file IS NOT NULL
"""

DETECT_RESENT_EXPORTS_SQL = """
WITH content AS (SELECT DISTINCT source_file, line_no, municipios, sexo, periodo, total FROM register_lines),
files AS (
  SELECT c.source_file, d.published_at, count(*) AS lines,
         list(struct_pack(l := c.line_no, m := c.municipios, s := c.sexo, p := c.periodo, t := c.total)
              ORDER BY c.line_no, c.municipios, c.sexo, c.periodo, c.total) AS body
  FROM content c LEFT JOIN deliveries d USING (source_file) GROUP BY c.source_file, d.published_at
),
ranked AS (
  SELECT *, first_value(source_file) OVER w AS original_file, first_value(published_at) OVER w AS original_published_at
  FROM files WINDOW w AS (PARTITION BY body ORDER BY published_at, source_file)
)
SELECT source_file, original_file, published_at, original_published_at, lines
FROM ranked WHERE source_file <> original_file
"""

REVISION_LOG_SQL = "WITH " + NATIONAL_CTE + """,
seq AS (
  SELECT code5, sex, period, source_file, published_at, line_no, total,
         lag(total) OVER (PARTITION BY code5, sex, period ORDER BY published_at, source_file, line_no) AS old_total,
         row_number() OVER (PARTITION BY code5, sex, period ORDER BY published_at, source_file, line_no) AS seq
  FROM figures
),
logged AS (SELECT * FROM seq WHERE seq = 1 OR old_total <> total)
SELECT code5, sex, period,
       row_number() OVER (PARTITION BY code5, sex, period ORDER BY seq) AS revision_no,
       source_file, published_at, line_no, old_total, total AS new_total
FROM logged
"""

PROVINCE_SHARE_SQL = "WITH " + NATIONAL_CTE + """,
ptot AS (
  SELECT province_code, period, sum(total) AS province_total
  FROM cpanel WHERE period IS NOT NULL GROUP BY province_code, period
)
SELECT p.code5, p.period, p.province_code, p.name, p.total, t.province_total,
       CASE WHEN t.province_total <> 0
            THEN round_even(p.total / t.province_total * 100 * 100, 0) / 100 + 0.0 END AS share
FROM cpanel p JOIN ptot t ON t.province_code = p.province_code AND t.period = p.period
"""

AREA_GROWTH_SUMMARY_SQL = "WITH " + NATIONAL_CTE + """
SELECT code5, min(period) AS first_period, max(period) AS last_period,
       arg_min(total, period) AS first_total, arg_max(total, period) AS last_total,
       count(*) AS periods,
       CASE WHEN max(period) > min(period) AND arg_min(total, period) > 0 THEN
         round_even((pow(arg_max(total, period) / arg_min(total, period),
                         1.0 / (max(period) - min(period))) - 1) * 100 * 100, 0) / 100 + 0.0
       END AS annual_growth
FROM cpanel WHERE period IS NOT NULL GROUP BY code5
"""

FEED_DAILY_VOLUME_SQL = """
WITH feed AS (
  SELECT batch_id, CAST(published_at AS DATE) AS day, declared_lines,
         coalesce(received_at > published_at + INTERVAL 1 DAY, false) AS late
  FROM deliveries WHERE kind = 'feed'
),
days AS (
  SELECT day, count(*) AS files, CAST(sum(declared_lines) AS BIGINT) AS declared FROM feed GROUP BY day
),
counted AS (
  SELECT f.day, count(*) AS lines, count(*) FILTER (WHERE f.late) AS late_lines
  FROM (SELECT DISTINCT batch_id, line_no FROM register_lines) l JOIN feed f USING (batch_id)
  GROUP BY f.day
)
SELECT d.day, d.files, d.declared, coalesce(c.lines, 0) AS lines, coalesce(c.late_lines, 0) AS late_lines
FROM days d LEFT JOIN counted c USING (day)
"""

ORACLES = {
    "parse_register_lines": PARSE_REGISTER_LINES_SQL,
    "dedupe_double_loads": DEDUPE_DOUBLE_LOADS_SQL,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES_SQL,
    "ingest_register_exports": INGESTED_LINES_SQL,
    "extract_area_codes": EXTRACT_AREA_CODES_SQL,
    "normalize_area_names": NORMALIZE_AREA_NAMES_SQL,
    "build_panel": BUILD_PANEL_SQL,
    "pivot_categories": PIVOT_CATEGORIES_SQL,
    "sex_breakdown_check": SEX_BREAKDOWN_CHECK_SQL,
    "sort_panel": SORT_PANEL_SQL,
    "list_periods": LIST_PERIODS_SQL,
    "previous_periods": PREVIOUS_PERIODS_SQL,
    "previous_period_join": PREVIOUS_PERIOD_JOIN_SQL,
    "percent_change": PERCENT_CHANGE_SQL,
    "select_metric": SELECT_METRIC_SQL,
    "period_slice": PERIOD_SLICE_SQL,
    "period_report": PERIOD_REPORT_SQL,
    "summary_totals": SUMMARY_TOTALS_SQL,
    "extreme_entities": EXTREME_ENTITIES_SQL,
    "ranked_table": RANKED_TABLE_SQL,
    "code_lookup": CODE_LOOKUP_SQL,
    "attach_codes": ATTACH_CODES_SQL,
    "value_range": VALUE_RANGE_SQL,
    "scale_positions": SCALE_POSITIONS_SQL,
    "validate_deliveries": VALIDATE_DELIVERIES_SQL,
    "out_of_order_arrivals": OUT_OF_ORDER_ARRIVALS_SQL,
    "latest_export_per_province": LATEST_EXPORT_PER_PROVINCE_SQL,
    "latest_province_panels": LATEST_PROVINCE_PANELS_SQL,
    "default_dashboard_view": DEFAULT_DASHBOARD_VIEW_SQL,
    "merge_register_revisions": MERGE_REGISTER_REVISIONS_SQL,
    "stream_register_upsert": MERGE_REGISTER_REVISIONS_SQL,
    "current_panel": CURRENT_PANEL_SQL,
    "current_percent_change": CURRENT_PERCENT_CHANGE_SQL,
    "province_report": PROVINCE_REPORT_SQL,
    "population_rollup": POPULATION_ROLLUP_SQL,
    "area_lifecycle": AREA_LIFECYCLE_SQL,
    "top_growth_areas": TOP_GROWTH_AREAS_SQL,
    "homonym_names": HOMONYM_NAMES_SQL,
    "area_name_changes": AREA_NAME_CHANGES_SQL,
    "code_format_variants": CODE_FORMAT_VARIANTS_SQL,
    "subtotal_reconciliation": SUBTOTAL_RECONCILIATION_SQL,
    "export_revision_summary": EXPORT_REVISION_SUMMARY_SQL,
    "detect_resent_exports": DETECT_RESENT_EXPORTS_SQL,
    "revision_log": REVISION_LOG_SQL,
    "province_share": PROVINCE_SHARE_SQL,
    "area_growth_summary": AREA_GROWTH_SUMMARY_SQL,
    "feed_daily_volume": FEED_DAILY_VOLUME_SQL,
}
