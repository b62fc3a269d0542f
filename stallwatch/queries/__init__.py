"""Every job and report as a function of `(spark, data_dir)`, for notebooks and ad-hoc work.

`data_dir` holds the input tables as `<name>.parquet`. Outputs are written to the session's scratch folder and kept
for the lifetime of the application. The price history and the models are built once per session and shared by all
queries. To choose your own paths, use the jobs in `stallwatch.plans`.
"""
