"""millstream: industrial sensor-data processing on Apache Spark.

Captured device traffic (JSON envelopes from the message bus, metering MQTT
payloads, Modbus register blocks, OPC UA samples, wide CSV exports and
third-party JSON) is turned into one long table of readings; analytics
(time and count windows, anonymisation, pay-per-use billing, rule-based
grading) run as DataFrame transformations; sinks shape the results for
time-series stores, document stores, webhooks and message topics.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes filters down; Python runs on
executors only inside streaming state functions, user-supplied steps and
external writers.
"""

__version__ = "0.1.0"
