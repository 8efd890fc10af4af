"""The named jobs, each a function of ``(spark, root)`` over a folder of input tables."""
