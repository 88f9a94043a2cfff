"""Plans: named jobs that read the captured tables and compose sources, operators and sinks.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
captured tables, and returns a DataFrame (lazy; nothing is collected).
"""
