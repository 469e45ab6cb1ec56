"""Business jobs and reports, one module per subject area.

Each module holds plain DataFrame functions plus ``run_*`` entry points of
``(spark, base)`` that read the tables under ``base`` and run one job.
"""
