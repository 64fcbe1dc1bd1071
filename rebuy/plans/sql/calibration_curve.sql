-- Ten right-closed uniform bins per model; empty bins omitted.
SELECT model, CAST(bin AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS customers, avg(p) AS mean_p,
       avg(CAST(y AS DOUBLE)) AS frac_pos
FROM (SELECT model, p, y,
             (p > 0.1)::INT + (p > 0.2)::INT + (p > 0.3)::INT + (p > 0.4)::INT + (p > 0.5)::INT
             + (p > 0.6)::INT + (p > 0.7)::INT + (p > 0.8)::INT + (p > 0.9)::INT AS bin
      FROM model_scores)
GROUP BY model, bin
