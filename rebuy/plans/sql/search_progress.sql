-- Running best completed value, its trial and family, after each trial.
WITH t AS (
  SELECT *, CASE WHEN state = 'COMPLETE' AND value IS NOT NULL THEN value END AS v,
         min(started_at) OVER (PARTITION BY study) AS study_start
  FROM search_trials
),
best AS (
  SELECT a.study, a.number, b.v AS best_value, b.number AS best_number, b.family AS best_family,
         row_number() OVER (PARTITION BY a.study, a.number ORDER BY b.v DESC, b.number) AS rk
  FROM t a JOIN t b ON a.study = b.study AND b.number <= a.number AND b.v IS NOT NULL
)
SELECT t.study, t.number, t.state, t.v AS last_value, best.best_value, best.best_number, best.best_family,
       (epoch_us(t.finished_at) - epoch_us(t.study_start)) / 1e6 AS elapsed_seconds
FROM t LEFT JOIN best ON best.study = t.study AND best.number = t.number AND best.rk = 1
