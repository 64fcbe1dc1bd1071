"""DataFrame-to-DataFrame operators: cleaning, features, labels, reports,
evaluation, sampling, models and tuning."""
