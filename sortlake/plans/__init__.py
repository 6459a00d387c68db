"""The app's jobs. Each public job takes ``(spark, source_dir)``: it reads
the app tables of a Parquet source folder, runs its Spark plan and returns
the result as a DataFrame (reading back what it wrote when it writes)."""
