"""Subscription revenue reporting on Spark.

``recurra.plans`` holds the reports and queries (each a function of
``(spark, source)``); ``recurra.operators`` the DataFrame building blocks they
chain; ``recurra.functions`` the column expressions; ``recurra.sources`` table
loading with declared schemas; ``recurra.streaming`` the file-stream jobs.
"""
