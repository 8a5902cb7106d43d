"""Scalar expressions shared by the operators.

Expressions are built as Spark SQL strings, so rules can be declared as plain data and each
expression is passed to Catalyst in a single call.
"""
