"""Jobs: each reads the input tables under a data folder and returns the result
DataFrame of one analysis. Signature: `job(spark, data_dir) -> DataFrame`."""
