"""Batch jobs, each composed from the operators.

Every job takes a session and a ``source`` (an input directory, or an ``Inputs`` with one location
per table) and returns a DataFrame. Jobs that write tables also take an ``output`` directory, which
defaults to a temporary directory that lasts for the lifetime of the Spark application.
"""
