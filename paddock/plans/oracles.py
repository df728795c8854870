"""Reference SQL (DuckDB dialect) for the deterministic jobs.

Each constant states, independently of the Spark code, what a job returns,
over views named like the raw tables.  The tests run both and compare.
Shared fragments: the current row of each runner, the name normaliser and
NaN-to-NULL; timestamps are turned into dates from epoch microseconds so the
result never depends on a time zone setting.
"""

from __future__ import annotations


def norm(x: str) -> str:
    """lower, trim, drop non letter/digit/underscore/space, collapse spaces, '' -> NULL."""
    s = f"regexp_replace(lower({x}), '^\\s+|\\s+$', '', 'g')"
    s = f"regexp_replace({s}, '[^\\p{{L}}\\p{{Nd}}_\\s]', '', 'g')"
    s = f"regexp_replace({s}, '\\s+', ' ', 'g')"
    return f"NULLIF({s}, '')"


def nn(x: str) -> str:
    """NaN read as NULL."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def local_date(ts: str, offset_hours: int = 10) -> str:
    micros = offset_hours * 3_600_000_000
    return f"(DATE '1970-01-01' + CAST(floor((epoch_us({ts}) + {micros}) / 86400000000) AS INTEGER))"


def utc(ts: str) -> str:
    return f"CAST({ts} AT TIME ZONE 'UTC' AS TIMESTAMP)"


WON = "COALESCE(upper(trim(win_result)) = 'WINNER', false)::INTEGER"

# Columns of a market row other than its key, delivery time and file, in file order.
BODY_COLUMNS = [
    "market_start_time", "local_meeting_date", "scheduled_race_time", "actual_off_time", "track",
    "state_code", "race_no", "win_market_name", "place_market_id", "racing_type", "race_type",
    "distance", "tab_number", "selection_name", "win_result", "win_bsp", "place_result",
    "place_bsp", "win_bsp_volume", "win_preplay_max_price_taken", "win_preplay_min_price_taken",
    "win_preplay_last_price_taken", "win_preplay_weighted_average_price_taken",
    "win_preplay_volume", "win_inplay_max_price_taken", "win_inplay_min_price_taken",
    "win_last_price_taken", "win_inplay_volume", "place_preplay_volume",
    "best_avail_back_at_scheduled_off", "best_avail_lay_at_scheduled_off"]

DOUBLE_COLUMNS = ["distance", "win_bsp", "place_bsp", *BODY_COLUMNS[BODY_COLUMNS.index("win_bsp_volume"):]]

CURRENT = f"""cur AS (
  SELECT * FROM (SELECT * REPLACE ({', '.join(f'{nn(c)} AS {c}' for c in DOUBLE_COLUMNS)}) FROM market_history)
  QUALIFY row_number() OVER (PARTITION BY win_market_id, selection_id
    ORDER BY ingested_at DESC, source_file DESC,
             ({' + '.join(f'({c} IS NOT NULL)::INTEGER' for c in BODY_COLUMNS)}) DESC,
             {', '.join(f'{c} DESC NULLS LAST' for c in BODY_COLUMNS)}) = 1
)"""

UNIFIED = CURRENT + f""",
u AS (
  SELECT 'bfr_' || win_market_id AS race_id,
         'bfr_' || win_market_id || '_' || CAST(selection_id AS VARCHAR) AS runner_id,
         win_market_id, selection_id,
         COALESCE(local_meeting_date, {local_date('market_start_time')}) AS event_date,
         track, {norm('track')} AS track_name_norm, state_code,
         COALESCE(race_no, TRY_CAST(NULLIF(regexp_extract(win_market_name, '^R(\\d+)', 1), '') AS INTEGER)) AS race_no,
         {nn('distance')} AS distance, racing_type, race_type, tab_number, selection_name,
         {norm('selection_name')} AS horse_name_norm, win_result, {nn('win_bsp')} AS win_bsp,
         NULLIF(COALESCE({nn('win_preplay_last_price_taken')}, {nn('win_bsp')}), 0) AS win_odds,
         {nn('win_preplay_volume')} AS win_preplay_volume, place_result, source_file,
         {utc('ingested_at')} AS ingested_at, local_meeting_date, market_start_time,
         {nn('win_bsp_volume')} AS win_bsp_volume
  FROM cur
)"""

UNIFY_HISTORY = "WITH " + UNIFIED + """
SELECT race_id, runner_id, win_market_id, selection_id, event_date, track, track_name_norm,
       state_code, race_no, distance, racing_type, race_type, tab_number, selection_name,
       horse_name_norm, win_result, win_bsp, win_odds, win_preplay_volume, place_result,
       source_file, ingested_at
FROM u"""

SETTLED = UNIFIED + f""",
s AS (
  SELECT win_market_id, selection_id, event_date, horse_name_norm, win_bsp AS odds,
         {WON} AS won, win_bsp_volume
  FROM u WHERE horse_name_norm IS NOT NULL AND win_bsp IS NOT NULL AND win_bsp > 1.0
),
s2 AS (SELECT *, (won = 1 OR odds < 5.0)::INTEGER AS placed FROM s)"""

STATS = SETTLED + """,
hs AS (
  SELECT horse_name_norm, CAST(sum(won) AS BIGINT) AS total_wins, avg(won) AS win_rate,
         count(*) AS total_starts, avg(placed) AS place_rate, avg(odds) AS avg_odds,
         avg(win_bsp_volume) AS avg_volume
  FROM s2 GROUP BY horse_name_norm HAVING count(*) >= 3
)"""

HORSE_STATS = "WITH " + STATS + " SELECT * FROM hs"

RATINGS = STATS + """,
r1 AS (
  SELECT *, 0.35 * (100 * win_rate) + 0.30 * (100 * (1.0 / avg_odds) / (SELECT max(1.0 / avg_odds) FROM hs))
            + 0.20 * (100 * place_rate) + 0.10 * (5 * ln(1 + total_starts))
            + 0.05 * (3 * ln(1 + avg_volume)) AS raw
  FROM hs
),
r2 AS (SELECT *, (SELECT min(raw) FROM r1) AS lo, (SELECT max(raw) FROM r1) AS hi FROM r1),
hr AS (
  SELECT horse_name_norm,
         CASE WHEN raw IS NULL THEN NULL WHEN hi = lo THEN 20.0
              ELSE round_even(20 + 80 * (raw - lo) / (hi - lo), 1) END AS market_rating,
         win_rate, place_rate, total_wins, total_starts, avg_odds
  FROM r2
)"""

HORSE_RATINGS = "WITH " + RATINGS + " SELECT * FROM hr"

RATING_DISTRIBUTION = "WITH " + RATINGS + """
SELECT count(market_rating) AS n, min(market_rating) AS min,
       quantile_cont(market_rating, 0.25) AS q25, quantile_cont(market_rating, 0.5) AS median,
       quantile_cont(market_rating, 0.75) AS q75, max(market_rating) AS max
FROM hr WHERE market_rating IS NOT NULL"""

POINT_IN_TIME_RATING = "WITH " + SETTLED + """
SELECT a.win_market_id, a.selection_id, a.event_date, a.horse_name_norm,
       count(b.won) AS prior_starts, COALESCE(CAST(sum(b.won) AS BIGINT), 0) AS prior_wins,
       CASE WHEN count(b.won) > 0 THEN sum(b.won) / count(b.won) END AS prior_win_rate,
       CASE WHEN count(b.won) > 0 THEN avg(b.placed) END AS prior_place_rate,
       CASE WHEN count(b.won) > 0 THEN avg(b.odds) END AS prior_avg_odds
FROM s2 a LEFT JOIN s2 b
  ON a.horse_name_norm = b.horse_name_norm AND b.event_date < a.event_date
GROUP BY a.win_market_id, a.selection_id, a.event_date, a.horse_name_norm"""

RUN_ROWS = UNIFIED + """,
rr AS (
  SELECT * FROM u WHERE COALESCE(upper(trim(win_result)) <> 'REMOVED', true)
)"""

CAREER_TO_DATE = "WITH " + RUN_ROWS + f"""
SELECT win_market_id, selection_id, event_date,
       CAST(row_number() OVER w AS INTEGER) AS run_number,
       CAST(COALESCE(sum({WON}) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS prior_wins,
       CASE WHEN row_number() OVER w > 1
            THEN COALESCE(sum({WON}) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                 / (row_number() OVER w - 1) END AS prior_win_rate
FROM rr
WINDOW w AS (PARTITION BY selection_id ORDER BY event_date, win_market_id)"""

SPELL_FEATURES = "WITH " + RUN_ROWS + """,
d AS (
  SELECT win_market_id, selection_id, event_date,
         CAST(CASE WHEN row_number() OVER w = 1 THEN 999
              ELSE date_diff('day', lag(event_date) OVER w, event_date) END AS INTEGER) AS days_since_last_run
  FROM rr WINDOW w AS (PARTITION BY selection_id ORDER BY event_date, win_market_id)
),
e AS (
  SELECT *, COALESCE((days_since_last_run >= 90)::INTEGER, 0) AS is_spell FROM d
),
f AS (
  SELECT *, CAST(sum(is_spell) OVER (PARTITION BY selection_id ORDER BY event_date, win_market_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + 1 AS INTEGER) AS spell_index
  FROM e
)
SELECT *, CAST(row_number() OVER (PARTITION BY selection_id, spell_index
                                  ORDER BY event_date, win_market_id) AS INTEGER) AS run_in_prep
FROM f"""

MARKET_FEATURES_CTE = UNIFIED + """,
mk AS (
  SELECT local_meeting_date AS event_date, win_market_id AS market_id, selection_id,
         selection_name AS runner_name, track AS track_name, win_bsp AS odds,
         CASE WHEN win_bsp > 0 THEN 1.0 / win_bsp END AS implied_prob,
         win_preplay_volume AS matched,
         COALESCE(lower(trim(win_result)) IN ('winner', 'win', 'won', '1', 'true', 'yes'), false)::INTEGER AS w
  FROM u
  WHERE local_meeting_date IS NOT NULL AND COALESCE(trim(selection_name) <> '', true)
),
mk2 AS (
  SELECT *, CASE WHEN odds IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY market_id
              ORDER BY odds ASC NULLS LAST, selection_id) AS INTEGER) END AS odds_rank,
         COALESCE(sum(implied_prob) OVER (PARTITION BY market_id), 0.0) AS overround
  FROM mk
),
mf AS (
  SELECT event_date, market_id, selection_id, runner_name, track_name, odds, implied_prob,
         matched, odds_rank, overround,
         CASE WHEN (SELECT max(w) FROM mk) = 1 THEN w
              ELSE COALESCE((odds_rank = 1)::INTEGER, 0) END AS target_win
  FROM mk2
)"""

MARKET_FEATURES = "WITH " + MARKET_FEATURES_CTE + " SELECT * FROM mf"

PREP_MARKET_FEATURES = "WITH " + MARKET_FEATURES_CTE + """,
c1 AS (
  SELECT *, CAST(CASE WHEN row_number() OVER w = 1 THEN 999
              ELSE date_diff('day', lag(event_date) OVER w, event_date) END AS INTEGER) AS days_since_last_run
  FROM mf WINDOW w AS (PARTITION BY selection_id ORDER BY event_date, market_id)
),
c2 AS (SELECT *, COALESCE((days_since_last_run >= 90)::INTEGER, 0) AS is_spell FROM c1),
c3 AS (
  SELECT *, CAST(sum(is_spell) OVER (PARTITION BY selection_id ORDER BY event_date, market_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + 1 AS INTEGER) AS prep_run_number,
         min(odds) OVER (PARTITION BY market_id) AS fav
  FROM c2
),
c4 AS (
  SELECT *, CASE WHEN matched IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY market_id
              ORDER BY matched DESC NULLS LAST) AS INTEGER) END AS volume_rank
  FROM c3
)
SELECT market_id, selection_id, event_date, odds, target_win, days_since_last_run, is_spell,
       prep_run_number, (prep_run_number = 1)::INTEGER AS is_first_up,
       (prep_run_number = 2)::INTEGER AS is_second_up, (prep_run_number = 3)::INTEGER AS is_third_up,
       COALESCE((odds = fav)::INTEGER, 0) AS is_favourite, odds / fav AS odds_vs_favourite,
       volume_rank, COALESCE((volume_rank <= 3)::INTEGER, 0) AS is_high_volume
FROM c4"""

COLUMN_COVERAGE_COLUMNS = [
    ("win_market_id", False), ("selection_id", False), ("market_start_time", False),
    ("local_meeting_date", False), ("scheduled_race_time", False), ("actual_off_time", False),
    ("track", False), ("state_code", False), ("race_no", False), ("win_market_name", False),
    ("place_market_id", False), ("racing_type", False), ("race_type", False), ("distance", True),
    ("tab_number", False), ("selection_name", False), ("win_result", False), ("win_bsp", True),
    ("place_result", False), ("place_bsp", True), ("win_bsp_volume", True),
    ("win_preplay_max_price_taken", True), ("win_preplay_min_price_taken", True),
    ("win_preplay_last_price_taken", True), ("win_preplay_weighted_average_price_taken", True),
    ("win_preplay_volume", True), ("win_inplay_max_price_taken", True),
    ("win_inplay_min_price_taken", True), ("win_last_price_taken", True),
    ("win_inplay_volume", True), ("place_preplay_volume", True),
    ("best_avail_back_at_scheduled_off", True), ("best_avail_lay_at_scheduled_off", True),
    ("source_file", False), ("ingested_at", False),
]

COLUMN_COVERAGE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({nn(c) if is_double else c}) AS non_null, count(*) AS rows, "
    f"CASE WHEN count(*) > 0 THEN 100.0 * count({nn(c) if is_double else c}) / count(*) END AS pct "
    f"FROM market_history"
    for c, is_double in COLUMN_COVERAGE_COLUMNS)

TRACK_NAME_VARIANTS = f"""
SELECT {norm('track')} AS track_name_norm, count(DISTINCT track) AS variants, count(*) AS rows,
       list_sort(list(DISTINCT track) FILTER (WHERE track IS NOT NULL)) AS raw_examples
FROM market_history GROUP BY 1"""

RACE_NO_FROM_TIME = "WITH " + UNIFIED + """,
race AS (
  SELECT win_market_id, event_date, track_name_norm, race_no, market_start_time
  FROM u QUALIFY row_number() OVER (PARTITION BY win_market_id ORDER BY selection_id) = 1
)
SELECT win_market_id, event_date, track_name_norm, race_no,
       CAST(dense_rank() OVER (PARTITION BY event_date, track_name_norm
                               ORDER BY market_start_time ASC NULLS LAST, win_market_id) AS INTEGER) AS time_rank,
       COALESCE(race_no, CAST(dense_rank() OVER (PARTITION BY event_date, track_name_norm
                               ORDER BY market_start_time ASC NULLS LAST, win_market_id) AS INTEGER)) AS race_no_filled
FROM race"""


def latest_score(version: str | None) -> str:
    where = f"WHERE model_version = '{version}'" if version else ""
    return f"""sc AS (
  SELECT model_version, win_market_id, selection_id, {nn('model_prob')} AS p
  FROM runner_scores {where}
  QUALIFY row_number() OVER (PARTITION BY model_version, win_market_id, selection_id
                             ORDER BY scored_at DESC, score_id DESC) = 1
)"""


MODEL_VERSION = "wm-2023.12"

MODEL_FREE_CTE = UNIFIED + ",\n" + latest_score(MODEL_VERSION) + """,
j AS (
  SELECT u.*, sc.p FROM u LEFT JOIN sc USING (win_market_id, selection_id)
),
k AS (
  SELECT event_date, track, race_no, win_market_id, selection_id, selection_name, win_odds,
         CASE WHEN p IS NOT NULL AND sum(p) OVER r <> 0 THEN p / sum(p) OVER r END AS model_prob,
         COALESCE(CASE WHEN win_odds > 0 THEN 1.0 / win_odds END, 1.0 / count(*) OVER r) AS implied_prob
  FROM j WINDOW r AS (PARTITION BY event_date, win_market_id)
),
mfs AS (
  SELECT event_date, track, race_no, win_market_id, selection_id, selection_name, model_prob,
         CASE WHEN win_odds > 0 THEN win_odds ELSE 1.0 / implied_prob END AS win_odds,
         implied_prob, model_prob - implied_prob AS edge
  FROM k
)"""

MODEL_FREE_SCORE = "WITH " + MODEL_FREE_CTE + " SELECT * FROM mfs"

DAY_SUMMARY = "WITH " + MODEL_FREE_CTE + """
SELECT event_date, count(DISTINCT win_market_id) AS races, count(*) AS runners,
       count(model_prob) AS scored
FROM mfs GROUP BY event_date"""

TOP_N_PER_RACE = "WITH " + MODEL_FREE_CTE + """
SELECT win_market_id, selection_id, CAST(race_rank AS INTEGER) AS race_rank, event_date, edge,
       model_prob, win_odds
FROM (SELECT *, row_number() OVER (PARTITION BY win_market_id ORDER BY edge DESC, selection_id) AS race_rank
      FROM mfs WHERE edge > 0)
WHERE race_rank <= 2"""

EDGE_VARIANTS = "WITH " + UNIFIED + ",\n" + latest_score(MODEL_VERSION) + """
SELECT win_market_id, selection_id, p, win_odds, 1.0 / win_odds AS implied_prob,
       p - 1.0 / win_odds AS edge_prob, p - (1.0 / win_odds) * 1.05 AS edge_margin,
       win_odds - (1.0 / p) / 1.05 AS edge_odds
FROM u JOIN sc USING (win_market_id, selection_id)
WHERE p > 0 AND win_odds > 0"""

VERSIONED_CTE = UNIFIED + ",\n" + latest_score(None) + f""",
v AS (
  SELECT sc.model_version, sc.win_market_id, sc.selection_id, sc.p, u.event_date, u.win_odds,
         u.win_result, {WON.replace('win_result', 'u.win_result')} AS won
  FROM sc JOIN u USING (win_market_id, selection_id)
),
vb AS (
  SELECT *, CASE WHEN won = 1 THEN win_odds - 1.0 ELSE -1.0 END AS profit
  FROM v WHERE p IS NOT NULL AND win_odds IS NOT NULL AND win_odds > 0 AND p > 1.0 / win_odds
)"""

VALUE_BETTING = "WITH " + VERSIONED_CTE + """
SELECT m.model_version, COALESCE(b.bets, 0) AS bets, COALESCE(b.wins, 0) AS wins,
       COALESCE(b.profit, 0.0) AS profit,
       COALESCE(100.0 * b.profit / b.bets, 0.0) AS pot_pct,
       CASE WHEN b.bets > 0 THEN b.wins / b.bets END AS hit_rate
FROM (SELECT DISTINCT model_version FROM v) m
LEFT JOIN (SELECT model_version, count(*) AS bets, CAST(sum(won) AS BIGINT) AS wins,
                  sum(profit) AS profit FROM vb GROUP BY 1) b USING (model_version)"""

MARGIN_METRICS = "WITH " + VERSIONED_CTE + """,
mg AS (SELECT unnest([1.00, 1.02, 1.05, 1.10, 1.20]::DOUBLE[]) AS margin),
bt AS (
  SELECT v.model_version, mg.margin, CASE WHEN won = 1 THEN win_odds - 1.0 ELSE -1.0 END AS profit
  FROM v, mg WHERE p IS NOT NULL AND win_odds IS NOT NULL AND p > mg.margin / (win_odds + 1e-9)
)
SELECT m.model_version, mg.margin, COALESCE(b.bets, 0) AS bets, COALESCE(b.profit, 0.0) AS profit,
       COALESCE(100.0 * b.profit / b.bets, 0.0) AS pot_pct
FROM (SELECT DISTINCT model_version FROM v) m CROSS JOIN mg
LEFT JOIN (SELECT model_version, margin, count(*) AS bets, sum(profit) AS profit
           FROM bt GROUP BY 1, 2) b ON b.model_version = m.model_version AND b.margin = mg.margin"""

MONTHLY_CTE = VERSIONED_CTE + """,
mb AS (
  SELECT model_version, strftime(event_date, '%Y-%m') AS month, count(*) AS bets,
         CAST(sum(won) AS BIGINT) AS wins, 100.0 * avg(profit) AS pot_pct,
         CAST(count(*) AS DOUBLE) AS staked,
         COALESCE(sum(CASE WHEN won = 1 THEN win_odds END), 0.0) AS returned
  FROM vb WHERE event_date IS NOT NULL GROUP BY 1, 2
)"""

MONTHLY_BETTING = "WITH " + MONTHLY_CTE + " SELECT * FROM mb"

MONTH_EXTREMES = "WITH " + MONTHLY_CTE + """
SELECT model_version, count(*) AS months, avg(pot_pct) AS mean_pot,
       quantile_cont(pot_pct, 0.5) AS median_pot,
       count(*) FILTER (WHERE pot_pct > 0) AS profitable_months,
       count(*) FILTER (WHERE pot_pct < 0) AS losing_months,
       arg_min(month, (-pot_pct, month)) AS best_month,
       arg_min(month, (pot_pct, month)) AS worst_month
FROM mb GROUP BY model_version"""

COMPARE_MONTHS = "WITH " + MONTHLY_CTE + """,
ab AS (
  SELECT a.month, a.bets AS bets_a, b.bets AS bets_b, a.pot_pct AS pot_a, b.pot_pct AS pot_b,
         a.staked AS st_a, a.returned AS re_a, b.staked AS st_b, b.returned AS re_b
  FROM (SELECT * FROM mb WHERE model_version = 'wm-2023.12') a
  JOIN (SELECT * FROM mb WHERE model_version = 'wm-2025.01') b USING (month)
)
SELECT month, bets_a, bets_b, pot_a, pot_b, pot_b - pot_a AS pot_diff,
       100.0 * (sum(re_a) OVER () - sum(st_a) OVER ()) / sum(st_a) OVER () AS pooled_pot_a,
       100.0 * (sum(re_b) OVER () - sum(st_b) OVER ()) / sum(st_b) OVER () AS pooled_pot_b
FROM ab"""

SCORE_QUALITY = UNIFIED + ",\n" + latest_score(None) + """,
lab AS (
  SELECT sc.model_version, sc.p, (upper(trim(u.win_result)) = 'WINNER')::INTEGER AS y
  FROM sc JOIN u USING (win_market_id, selection_id)
  WHERE sc.p IS NOT NULL AND upper(trim(u.win_result)) IN ('WINNER', 'LOSER')
),
rk AS (
  SELECT *, (rank() OVER (PARTITION BY model_version ORDER BY p)
             + count(*) OVER (PARTITION BY model_version, p) - 1 + rank() OVER (PARTITION BY model_version ORDER BY p)) / 2.0 AS avg_rank
  FROM lab
)
SELECT model_version, count(*) AS n, CAST(sum(y) AS BIGINT) AS wins,
       CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
         (sum(CASE WHEN y = 1 THEN avg_rank END) - sum(y) * (sum(y) + 1) / 2.0)
         / (sum(y) * sum(1 - y)) END AS auc,
       avg(-(y * ln(least(greatest(p, 1e-15), 1 - 1e-15))
             + (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS log_loss,
       avg((p - y) * (p - y)) AS brier
FROM rk GROUP BY model_version"""
SCORE_QUALITY = "WITH " + SCORE_QUALITY

GLOBAL_PRICE_PERCENTILE = f"""
WITH x AS (SELECT {nn('starting_price')} AS sp FROM result_archive),
c AS (SELECT sp AS starting_price, count(*) AS rows FROM x WHERE sp IS NOT NULL GROUP BY 1),
t AS (SELECT *, COALESCE(sum(rows) OVER (ORDER BY starting_price ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below,
             sum(rows) OVER () AS n FROM c)
SELECT starting_price, rows, (below + (rows + 1) / 2.0) / n AS pct,
       (below + (rows + 1) / 2.0) / n < 0.1 AS pseudo_win
FROM t"""

BOOK_ROWS = """br AS (
  SELECT b.snapshot_id, b.market_id, b.fetched_at, b.total_matched, b.status AS market_status,
         b.inplay, r.selection_id, r.status AS runner_status,
         CASE WHEN COALESCE(len(r.available_to_back), 0) > 0 THEN r.available_to_back[1].price
              ELSE r.last_price_traded END AS win_odds,
         r.traded_volume AS tv
  FROM book_snapshots b, unnest(b.runners) AS t(r)
)"""

LATEST_ODDS = "WITH " + BOOK_ROWS + f"""
SELECT market_id, selection_id, {utc('fetched_at')} AS fetched_at, snapshot_id, win_odds,
       runner_status, market_status, inplay, total_matched
FROM br
QUALIFY row_number() OVER (PARTITION BY market_id, selection_id
                           ORDER BY fetched_at DESC, snapshot_id DESC, win_odds DESC NULLS LAST) = 1"""

CATALOGUE = """cat AS (
  SELECT * FROM market_catalogue
  QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY fetched_at DESC) = 1
)"""

RUNNER_NAME_LOOKUP = "WITH " + CATALOGUE + f""",
cr AS (SELECT c.market_id, r.selection_id, r.runner_name,
              regexp_replace(r.runner_name, '^\\d+\\. ', '') AS horse_name,
              c.event.venue AS venue, c.market_start_time
       FROM cat c, unnest(c.runners) AS t(r))
SELECT market_id, selection_id, runner_name,
       TRY_CAST(NULLIF(regexp_extract(runner_name, '^(\\d+)\\. ', 1), '') AS INTEGER) AS tab_no,
       horse_name, {norm('horse_name')} AS horse_name_norm,
       venue, {utc('market_start_time')} AS market_start_time
FROM cr"""

LIVE_SELECTIONS = "WITH " + BOOK_ROWS + ",\n" + CATALOGUE + ",\n" + latest_score(MODEL_VERSION) + f""",
lo AS (SELECT market_id, selection_id, {nn('win_odds')} AS win_odds FROM br
       QUALIFY row_number() OVER (PARTITION BY market_id, selection_id
                                  ORDER BY fetched_at DESC, snapshot_id DESC, win_odds DESC NULLS LAST) = 1),
nm AS (SELECT c.market_id, r.selection_id, max(r.runner_name) AS runner_name
       FROM cat c, unnest(c.runners) AS t(r) GROUP BY ALL),
ls AS (SELECT {local_date('c.market_start_time')} AS event_date,
              COALESCE(NULLIF(c.event.venue, ''), c.event.name) AS venue,
              TRY_CAST(NULLIF(regexp_extract(c.market_name, '^R(\\d+)', 1), '') AS INTEGER) AS race_no,
              market_id, selection_id, COALESCE(nm.runner_name, CAST(selection_id AS VARCHAR)) AS selection_name,
              win_odds, sc.p AS model_prob, CASE WHEN win_odds > 0 THEN 1 / (win_odds + 1e-9) END AS implied_prob
       FROM lo JOIN cat c USING (market_id) LEFT JOIN nm USING (market_id, selection_id)
       JOIN sc ON sc.win_market_id = lo.market_id AND sc.selection_id = lo.selection_id)
SELECT *, model_prob - 1.05 * implied_prob AS edge_margin FROM ls WHERE model_prob - 1.05 * implied_prob > 0"""

LINK_UNMATCHED = "WITH " + UNIFIED + f""",
a AS (SELECT DISTINCT * FROM result_archive),
a2 AS (SELECT *, {norm('venue')} AS venue_norm, {norm('horse')} AS hn FROM a)
SELECT race_date, venue, horse, race_distance, barrier, weight, finishing_position, starting_price,
       venue_norm, hn AS horse_name_norm
FROM a2
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.event_date = a2.race_date
                  AND u.track_name_norm = a2.venue_norm AND u.horse_name_norm = a2.hn)"""

IMPUTE_COLUMNS = ["win_bsp", "place_bsp", "distance", "win_bsp_volume",
                  "win_preplay_max_price_taken", "win_preplay_min_price_taken",
                  "win_preplay_last_price_taken", "win_preplay_weighted_average_price_taken",
                  "win_preplay_volume", "win_inplay_max_price_taken", "win_inplay_min_price_taken",
                  "win_last_price_taken", "win_inplay_volume", "place_preplay_volume",
                  "best_avail_back_at_scheduled_off", "best_avail_lay_at_scheduled_off"]


def _impute_value(c: str) -> str:
    v = nn(c)
    return f"NULLIF({v}, 0)" if c == "win_preplay_last_price_taken" else v


IMPUTE_GLOBAL_MEDIAN = "WITH " + CURRENT + ",\niv AS (SELECT win_market_id, selection_id, " + ", ".join(
    f"{_impute_value(c)} AS {c}" for c in IMPUTE_COLUMNS) + " FROM cur),\nmed AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.5) AS m_{c}" for c in IMPUTE_COLUMNS) + " FROM iv)\nSELECT win_market_id, selection_id, " + ", ".join(
    f"COALESCE({c}, m_{c}) AS {c}" for c in IMPUTE_COLUMNS) + " FROM iv, med"

DAY_CTE = MODEL_FREE_CTE + """,
day AS (
  SELECT * FROM mfs
  WHERE event_date = (SELECT max(event_date) FROM mfs WHERE model_prob IS NOT NULL)
)"""

DAY_RACES = "WITH " + DAY_CTE + " SELECT * FROM day"

CARD_TOP3 = "WITH " + DAY_CTE + """
SELECT win_market_id, CAST(card_rank AS INTEGER) AS card_rank, selection_id, selection_name,
       model_prob, win_odds
FROM (SELECT *, row_number() OVER (PARTITION BY win_market_id
                                   ORDER BY model_prob DESC, selection_id) AS card_rank
      FROM day WHERE model_prob IS NOT NULL)
WHERE card_rank <= 3"""

TOP_PICKS = "WITH " + DAY_CTE + """,
tp AS (
  SELECT * FROM day WHERE model_prob IS NOT NULL
  ORDER BY model_prob DESC, win_market_id, selection_id LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY model_prob DESC, win_market_id, selection_id) AS INTEGER) AS pick_rank,
       event_date, track, race_no, win_market_id, selection_id, selection_name, model_prob,
       CASE WHEN model_prob >= 0.25 THEN 'Very High' WHEN model_prob >= 0.15 THEN 'High'
            WHEN model_prob >= 0.10 THEN 'Medium' ELSE 'Low' END AS confidence,
       win_odds, implied_prob, edge,
       'Model rates this horse at ' || printf('%.1f', 100 * model_prob) || '% chance to win'
       || CASE WHEN implied_prob > 0 THEN
            '. Market odds imply ' || printf('%.1f', 100 * implied_prob) || '% chance'
            || CASE WHEN edge > 0 THEN '. +' || printf('%.1f', 100 * edge) || '% edge over market'
                    WHEN edge < 0 THEN '. ' || printf('%.1f', 100 * edge) || '% below market expectations'
                    ELSE '' END
          ELSE '' END || '.' AS summary
FROM tp"""

SELECTION_CTE = MODEL_FREE_CTE + """,
sel AS (
  SELECT *, model_prob - implied_prob * 1.05 AS edge_margin FROM mfs
  WHERE model_prob - implied_prob * 1.05 > 0
),
picked AS (
  SELECT CAST(row_number() OVER (ORDER BY event_date, edge_margin DESC, win_market_id, selection_id) AS INTEGER) AS position,
         event_date, track, race_no, win_market_id, selection_id, selection_name, win_odds,
         model_prob, implied_prob, edge_margin
  FROM sel
  ORDER BY event_date, edge_margin DESC, win_market_id, selection_id LIMIT 5000
)"""

SELECTIONS = "WITH " + SELECTION_CTE + " SELECT * FROM picked"

RACE_GROUPS = "WITH " + SELECTION_CTE + """
SELECT event_date, track, race_no, win_market_id, count(*) AS n_selections,
       max(edge_margin) AS best_edge,
       list(selection_id ORDER BY edge_margin DESC, selection_id) AS selection_ids
FROM picked GROUP BY event_date, track, race_no, win_market_id"""

DASHBOARD_COUNTS = "WITH " + SELECTION_CTE + """
SELECT count(*) AS n_total, count(*) FILTER (WHERE model_prob >= 0.20) AS n_prob_20,
       count(*) FILTER (WHERE edge_margin >= 0.10) AS n_edge_10,
       count(DISTINCT win_market_id) AS n_races, count(DISTINCT track) AS n_tracks
FROM picked"""

SNAPSHOT_SUMMARY = "WITH " + BOOK_ROWS + ",\n" + CATALOGUE + """,
lo AS (
  SELECT * FROM br QUALIFY row_number() OVER (PARTITION BY market_id, selection_id
                                              ORDER BY fetched_at DESC, snapshot_id DESC) = 1
),
j AS (SELECT lo.*, cat.event.venue AS venue FROM lo LEFT JOIN cat USING (market_id))
SELECT count(DISTINCT venue) AS tracks, count(DISTINCT market_id) AS markets, count(*) AS runners,
       count(*) FILTER (WHERE runner_status = 'ACTIVE') AS active,
       count(*) FILTER (WHERE market_status = 'OPEN') AS open_runners
FROM j"""

SPLIT_DATE = "DATE '2025-01-01'"

RATINGS_BEFORE = SETTLED.replace(
    "FROM u WHERE horse_name_norm IS NOT NULL",
    f"FROM u WHERE event_date < {SPLIT_DATE} AND horse_name_norm IS NOT NULL") + """,
hs AS (
  SELECT horse_name_norm, CAST(sum(won) AS BIGINT) AS total_wins, avg(won) AS win_rate,
         count(*) AS total_starts, avg(placed) AS place_rate, avg(odds) AS avg_odds,
         avg(win_bsp_volume) AS avg_volume
  FROM s2 GROUP BY horse_name_norm HAVING count(*) >= 3
)""" + RATINGS[len(STATS):]

INTERSECT_RATED_HORSES = "WITH " + RATINGS_BEFORE + f""",
rated AS (SELECT DISTINCT horse_name_norm FROM hr),
curr AS (SELECT DISTINCT horse_name_norm FROM u
         WHERE event_date >= {SPLIT_DATE} AND horse_name_norm IS NOT NULL)
SELECT (SELECT count(*) FROM rated) AS n_rated, (SELECT count(*) FROM curr) AS n_current,
       (SELECT count(*) FROM rated JOIN curr USING (horse_name_norm)) AS n_common,
       CASE WHEN (SELECT count(*) FROM curr) > 0 THEN
         (SELECT count(*) FROM rated JOIN curr USING (horse_name_norm)) / (SELECT count(*) FROM curr) END
         AS expected_join_rate"""

APPLY_RATINGS = "WITH " + RATINGS_BEFORE + f""",
later AS (SELECT win_market_id, selection_id, horse_name_norm FROM u WHERE event_date >= {SPLIT_DATE}),
j AS (
  SELECT l.win_market_id, l.selection_id, l.horse_name_norm,
         CASE WHEN hr.horse_name_norm IS NULL THEN 0 ELSE 1 END AS rated,
         COALESCE(hr.market_rating, (SELECT quantile_cont(market_rating, 0.5) FROM hr)) AS market_rating,
         COALESCE(hr.win_rate, 0.10) AS win_rate, COALESCE(hr.place_rate, 0.30) AS place_rate,
         COALESCE(hr.total_starts, 5) AS total_starts
  FROM later l LEFT JOIN hr ON l.horse_name_norm = hr.horse_name_norm
)
SELECT *, market_rating - avg(market_rating) OVER (PARTITION BY win_market_id) AS rating_advantage,
       (total_starts >= 10)::INTEGER AS is_experienced, (total_starts <= 3)::INTEGER AS is_novice,
       (win_rate > 0.20)::INTEGER AS is_strong_form, (place_rate > 0.50)::INTEGER AS is_consistent
FROM j"""

STAR_CTE = UNIFIED + f""",
st AS (
  SELECT u.*, 'bfm_' || substr(sha1(COALESCE(track_name_norm, '') || '|'
                                    || COALESCE(strftime(event_date, '%Y-%m-%d'), 'NaT')), 1, 10) AS meeting_id
  FROM u
),
races AS (
  SELECT st.race_id, st.meeting_id, st.win_market_id, c.win_market_name, st.race_no, st.distance,
         st.racing_type, st.race_type,
         TRY_CAST(strftime(st.event_date, '%Y-%m-%d') || ' ' || COALESCE(c.scheduled_race_time, '00:00:00') AS TIMESTAMP)
           AS scheduled_start,
         {utc('c.actual_off_time')} AS actual_off_time, st.event_date, st.selection_id
  FROM st JOIN cur c USING (win_market_id, selection_id)
  QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY selection_id) = 1
),
meetings AS (
  SELECT meeting_id, event_date, track, track_name_norm, state_code FROM st
  QUALIFY row_number() OVER (PARTITION BY meeting_id ORDER BY win_market_id, selection_id) = 1
)"""

BUILD_STAR_SCHEMA = "WITH " + STAR_CTE + """
SELECT race_id, meeting_id, win_market_id, win_market_name, race_no, distance, racing_type,
       race_type, scheduled_start, actual_off_time
FROM races"""

ROW_MANIFEST = "WITH " + STAR_CTE + """
SELECT 'meetings' AS table_name, count(*) AS rows, CAST(NULL AS BIGINT) AS distinct_races,
       min(event_date) AS min_date, max(event_date) AS max_date FROM meetings
UNION ALL
SELECT 'races', count(*), count(DISTINCT r.race_id), min(m.event_date), max(m.event_date)
FROM races r LEFT JOIN meetings m USING (meeting_id)
UNION ALL
SELECT 'runners', count(*), count(DISTINCT s.race_id), min(m.event_date), max(m.event_date)
FROM st s LEFT JOIN meetings m USING (meeting_id)"""

FLAT_CTE = """,
fd AS (SELECT * FROM book_snapshots
       QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY received_at) = 1),
fr AS (
  SELECT b.snapshot_id, b.market_id, b.fetched_at, r.selection_id, r.status AS runner_status,
         CASE WHEN COALESCE(len(r.available_to_back), 0) > 0 THEN r.available_to_back[1].price
              ELSE r.last_price_traded END AS win_odds,
         COALESCE(list_sum([COALESCE(t.size, 0) FOR t IN r.traded_volume]), 0.0) AS runner_matched,
         b.total_matched, b.status AS market_status, b.inplay
  FROM fd b, unnest(b.runners) AS u(r)
),
names AS (SELECT c.market_id, x.selection_id, x.runner_name FROM cat c, unnest(c.runners) AS t(x)),
rno AS (SELECT market_id, TRY_CAST(NULLIF(regexp_extract(market_name, '^R(\\d+)', 1), '') AS INTEGER) AS race_no
        FROM cat),
flat AS (
  SELECT fr.snapshot_id, fr.market_id, fr.fetched_at, fr.selection_id,
         names.runner_name AS selection_name, rno.race_no, fr.runner_status, fr.win_odds,
         fr.runner_matched, fr.total_matched, fr.market_status, fr.inplay
  FROM fr LEFT JOIN names ON names.market_id = fr.market_id AND names.selection_id = fr.selection_id
  LEFT JOIN rno ON rno.market_id = fr.market_id
)"""

FLATTEN_MARKET_BOOK = "WITH " + CATALOGUE + FLAT_CTE + f"""
SELECT snapshot_id, market_id, {utc('fetched_at')} AS fetched_at, selection_id, selection_name,
       race_no, runner_status, win_odds, runner_matched, total_matched, market_status, inplay
FROM flat"""

SOURCE_PRECEDENCE = "WITH " + UNIFIED + ",\n" + CATALOGUE + FLAT_CTE + f""",
live AS (
  SELECT {local_date('c.market_start_time')} AS event_date, f.market_id, f.selection_id,
         'live' AS source, f.win_odds
  FROM (SELECT * FROM flat QUALIFY row_number() OVER (PARTITION BY market_id, selection_id
                                                      ORDER BY fetched_at DESC, snapshot_id DESC) = 1) f
  JOIN cat c ON c.market_id = f.market_id
),
hist AS (SELECT event_date, win_market_id AS market_id, selection_id, 'history' AS source, win_odds FROM u)
SELECT * FROM live WHERE event_date IS NOT NULL
UNION ALL
SELECT * FROM hist
WHERE event_date IS NULL OR event_date NOT IN (SELECT event_date FROM live WHERE event_date IS NOT NULL)"""


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL."""
    return {
        "unify_history": UNIFY_HISTORY,
        "horse_stats": HORSE_STATS,
        "horse_ratings": HORSE_RATINGS,
        "rating_distribution": RATING_DISTRIBUTION,
        "point_in_time_rating": POINT_IN_TIME_RATING,
        "career_to_date": CAREER_TO_DATE,
        "spell_features": SPELL_FEATURES,
        "market_features": MARKET_FEATURES,
        "prep_market_features": PREP_MARKET_FEATURES,
        "column_coverage": COLUMN_COVERAGE,
        "track_name_variants": TRACK_NAME_VARIANTS,
        "race_no_from_time": RACE_NO_FROM_TIME,
        "model_free_score": MODEL_FREE_SCORE,
        "day_summary": DAY_SUMMARY,
        "top_n_per_race": TOP_N_PER_RACE,
        "edge_variants": EDGE_VARIANTS,
        "value_betting": VALUE_BETTING,
        "margin_metrics": MARGIN_METRICS,
        "monthly_betting": MONTHLY_BETTING,
        "month_extremes": MONTH_EXTREMES,
        "compare_months": COMPARE_MONTHS,
        "score_quality": SCORE_QUALITY,
        "impute_global_median": IMPUTE_GLOBAL_MEDIAN,
        "day_races": DAY_RACES,
        "card_top3": CARD_TOP3,
        "top_picks": TOP_PICKS,
        "selections": SELECTIONS,
        "race_groups": RACE_GROUPS,
        "dashboard_counts": DASHBOARD_COUNTS,
        "intersect_rated_horses": INTERSECT_RATED_HORSES,
        "apply_ratings": APPLY_RATINGS,
        "build_star_schema": BUILD_STAR_SCHEMA,
        "row_manifest": ROW_MANIFEST,
    }
