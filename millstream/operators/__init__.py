"""Operators: DataFrame -> DataFrame transformations over readings and records."""
