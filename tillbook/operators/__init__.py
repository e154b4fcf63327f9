"""Core analytics: functions and models that take and return DataFrames.

Each domain has its own subpackage; the modules at this level are shared building blocks.
"""
