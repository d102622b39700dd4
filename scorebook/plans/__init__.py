"""The queries: each module holds DataFrame-to-DataFrame transformations and
job functions ``(spark, root)`` that read the input tables under ``root``."""
