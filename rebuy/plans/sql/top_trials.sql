-- Ten best completed trials per study, values rounded half-even.
SELECT study, CAST(rank AS INTEGER) AS rank, number, round_even(value, 4) AS value, family, params
FROM (SELECT *, row_number() OVER (PARTITION BY study ORDER BY value DESC, number) AS rank
      FROM search_trials WHERE state = 'COMPLETE' AND value IS NOT NULL)
WHERE rank <= 10
