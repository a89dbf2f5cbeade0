"""Predefined queries. Each takes a Spark session and an archive path, runs one job and returns the result.

Jobs that write output use a new scratch folder under ``spark.checkpoint.dir``, so queries are safe to rerun.
To persist their outputs, call the jobs in ``kinreach.plans`` and ``kinreach.streaming`` directly.
"""
