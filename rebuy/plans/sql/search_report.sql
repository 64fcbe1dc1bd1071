-- Winner, time taken and ten best trials of each search.
WITH top AS (
  SELECT study, list({'number': number, 'value': value, 'params': params} ORDER BY rank) AS top_10_trials
  FROM ({top_trials}) GROUP BY study
),
spans AS (
  SELECT study, count(*) AS n_trials,
         round((epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 60e6, 1) AS elapsed_minutes
  FROM search_trials GROUP BY study
),
features AS (
  SELECT ['recency', 'tenure', 'frequency', 'n_lines', 'n_products', 'monetary', 'avg_ticket', 'avg_line', 'avg_qty',
          'std_revenue', 'is_uk', 'buys_per_month', 'day_of_week_mode', 'hour_mode', 'weekend_ratio', 'ipi_mean',
          'ipi_std', 'ipi_cv', 'revenue_trend', 'freq_last30d', 'freq_last60d', 'freq_last90d', 'product_diversity',
          'revenue_per_product', 'recency_x_freq', 'monetary_per_tenure', 'n_countries', 'log_monetary',
          'log_std_revenue', 'log_avg_ticket'] AS features
)
SELECT study, n_trials, number AS best_number, value AS best_cv_auc, family AS best_model_type, params AS best_params,
       value - 0.803 AS cv_gain, 30 AS n_features, features, elapsed_minutes, top_10_trials
FROM ({best_params_load}) JOIN spans USING (study) JOIN top USING (study), features
