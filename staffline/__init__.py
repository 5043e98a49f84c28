"""staffline: HR compensation statements and headcount movement on Spark.

See ``staffline.jobs`` for every report as a job over a folder of tables,
``staffline.plans`` for the composable plans behind them, and ``python -m
staffline --list`` to run one from a shell.
"""
