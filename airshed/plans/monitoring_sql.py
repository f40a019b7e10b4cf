"""DuckDB SQL equivalents of `plans.monitoring`."""

from airshed.plans.shared_sql import (
    RECENCY_RANK,
    FEATURES,
    HISTORY_CTES,
    IS_PLAUSIBLE,
    LANDED_CTES,
    MAX_TREE_DEPTH,
    OBS_DATE,
    each,
    aqi_label_expr,
    scored,
    timestamp,
)

_FEATURE_NAMES = f"""unnest([{each(FEATURES, "'{0}'")}])"""

# `outcomes`: matches each plausible point to its station's reading ten minutes later, where one exists.
OUTCOMES_CTE = """
    outcomes AS (
        SELECT p.file_id, o.file_id AS outcome_file_id, o.time_epoch AS outcome_epoch, o.aqi AS outcome_aqi
        FROM plausible p JOIN plausible o
          ON o.station_id = p.station_id AND o.time_epoch BETWEEN p.time_epoch + 540 AND p.time_epoch + 660
        QUALIFY row_number() OVER (
            PARTITION BY p.file_id ORDER BY abs(o.time_epoch - p.time_epoch - 600), o.time_epoch, o.file_id) = 1
    )"""

SCORE_OBSERVATIONS = f"""
WITH distinct_rows AS (SELECT DISTINCT * FROM observations), {scored("distinct_rows", "main")}
SELECT file_id, air_pos, station_id, aqi, pred_aqi, {timestamp("time_epoch + 600")} AS forecast_time,
       pred_aqi AS forecast_10min, pred_aqi - aqi AS residual, pred_class, {aqi_label_expr("pred_class")} AS pred_label,
       {aqi_label_expr("pred_aqi")} AS strict_label, {aqi_label_expr("aqi")} AS actual_label
FROM scored
"""

PREDICTION_ERROR_BY_DAY = f"""
WITH {HISTORY_CTES}, {scored("plausible", "main")}
SELECT station_id, {OBS_DATE} AS obs_date, count(*) AS points, count(*) FILTER (pred_class = aqi) AS hits,
       avg(pred_aqi - aqi) AS bias, avg(abs(pred_aqi - aqi)) AS mae, sqrt(avg((pred_aqi - aqi) ** 2)) AS rmse,
       max(abs(pred_aqi - aqi)) AS worst_error
FROM scored GROUP BY ALL
"""

PREDICTION_CONFUSION = f"""
WITH {HISTORY_CTES}, {scored("plausible", "main")},
cells AS (SELECT {aqi_label_expr("range // 6")} AS actual_label, {aqi_label_expr("range % 6")} AS pred_label FROM range(36)),
seen AS (SELECT {aqi_label_expr("aqi")} AS actual_label, {aqi_label_expr("pred_class")} AS pred_label, file_id FROM scored)
SELECT actual_label, pred_label, count(file_id) AS points,
       points / nullif(sum(points) OVER (PARTITION BY actual_label), 0) AS share_of_actual,
       points / nullif(sum(points) OVER (PARTITION BY pred_label), 0) AS share_of_predicted
FROM cells LEFT JOIN seen USING (actual_label, pred_label) GROUP BY actual_label, pred_label
"""

FORECAST_BACKTEST = f"""
WITH {HISTORY_CTES}, {scored("plausible", "main")}, {OUTCOMES_CTE}
SELECT file_id, station_id, time_epoch, pred_aqi AS forecast_10min, outcome_file_id, outcome_aqi,
       pred_aqi - outcome_aqi AS forecast_error, aqi - outcome_aqi AS persistence_error
FROM scored LEFT JOIN outcomes USING (file_id)
"""

COMPARE_STORED_MODELS = f"""
WITH {HISTORY_CTES}, {scored("plausible", "main", "large")}, {scored("plausible", "small", "small")}
SELECT station_id, count(*) AS points,
       sqrt(avg((large.pred_aqi - aqi) ** 2)) AS rmse_main, sqrt(avg((small.pred_aqi - aqi) ** 2)) AS rmse_small,
       count(*) FILTER (large.pred_class <> small.pred_class) AS disagreements,
       count(*) FILTER (large.pred_class = aqi AND small.pred_class <> aqi) AS only_main_right,
       count(*) FILTER (large.pred_class <> aqi AND small.pred_class = aqi) AS only_small_right,
       CASE sign(only_main_right - only_small_right) WHEN 1 THEN 'main' WHEN -1 THEN 'small' ELSE 'tie' END
           AS winner
FROM large JOIN small USING (file_id, station_id, aqi) GROUP BY station_id
"""

FEATURE_DRIFT = f"""
WITH {LANDED_CTES},
sides AS (
    SELECT false AS is_new, {FEATURES} FROM (SELECT DISTINCT * FROM observations)
    UNION ALL SELECT true, {FEATURES} FROM complete ANTI JOIN observations USING (file_id)
),
cells AS (UNPIVOT (SELECT * FROM sides WHERE {IS_PLAUSIBLE}) ON {FEATURES} INTO NAME feature VALUE value),
baseline AS (SELECT feature, list(value ORDER BY value) AS sorted FROM cells WHERE NOT is_new GROUP BY feature),
deciles AS (SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM baseline),
binned AS (
    SELECT feature, is_new, coalesce(len([cut FOR cut IN cuts IF cut < value]), 0) AS bin
    FROM cells LEFT JOIN deciles USING (feature)
),
bins AS (
    SELECT feature, count(*) FILTER (NOT is_new) AS in_baseline, count(*) FILTER (is_new) AS in_new,
           (sum(in_baseline) OVER (PARTITION BY feature))::BIGINT AS baseline_rows,
           (sum(in_new) OVER (PARTITION BY feature))::BIGINT AS new_rows,
           (in_baseline + 0.5) / (baseline_rows + 5) AS old_share, (in_new + 0.5) / (new_rows + 5) AS new_share
    FROM (SELECT feature, unnest(range(10)) AS bin FROM (SELECT {_FEATURE_NAMES} AS feature))
    LEFT JOIN binned USING (feature, bin) GROUP BY feature, bin
)
SELECT feature, baseline_rows, new_rows,
       sum((new_share - old_share) * ln(new_share / old_share)) FILTER (baseline_rows > 0 AND new_rows > 0) AS psi
FROM bins GROUP BY ALL
"""

EXPLAIN_LATEST_PREDICTION = f"""
WITH {HISTORY_CTES}, latest AS (SELECT * FROM points QUALIFY {RECENCY_RANK} = 1), {scored("latest", "main")},
roots AS (SELECT * FROM forest_nodes WHERE model_name = 'main' AND node_no = 0),
steps AS ({" UNION ALL ".join(f"FROM scored_{depth}" for depth in range(1, MAX_TREE_DEPTH + 1))}),
credits AS (SELECT {FEATURES}, credited AS feature, sum(credit) AS credit FROM steps GROUP BY ALL),
cells AS (SELECT *, {_FEATURE_NAMES} AS feature, unnest([{FEATURES}]) AS feature_value FROM scored)
SELECT station_id, feature, file_id, feature_value,
       coalesce(credit, 0) / (SELECT count(*) FROM roots) AS contribution,
       (SELECT avg(node_value) FROM roots) AS base_value, pred_aqi
FROM cells LEFT JOIN credits USING ({FEATURES}, feature)
"""
