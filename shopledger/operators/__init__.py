"""Operators: functions from DataFrames to a DataFrame, each one lazy plan."""
