"""Market functionality scoring on Apache Spark.

``marketscore.jobs`` holds the runnable jobs (session, data folder) -> DataFrame;
``python -m marketscore --help`` lists the command-line tasks that write tables.
"""
