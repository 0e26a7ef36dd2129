"""Predefined jobs that combine sources, operators and models.

Each job is a function of ``(spark, data_dir)``, where ``data_dir`` contains the input tables
defined in :mod:`ratewatch.sources.tables`. Jobs that write output also take an ``output_dir``,
which defaults to a new directory in the cluster's shared workspace.
"""
