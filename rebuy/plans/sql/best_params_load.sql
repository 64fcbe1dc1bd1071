-- Best completed trial per study.
SELECT study, number, value, family, params
FROM (SELECT *, row_number() OVER (PARTITION BY study ORDER BY value DESC, number) AS rk
      FROM search_trials WHERE state = 'COMPLETE' AND value IS NOT NULL)
WHERE rk = 1
