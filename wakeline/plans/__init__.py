"""Analytical jobs over the racing feeds.

Every public job takes ``(spark, data_root)`` and returns a DataFrame;
jobs that maintain a table also have a ``run_*`` or ``merge_*`` function
that writes it.
"""
