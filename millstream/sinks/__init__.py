"""Sinks: shaping steps (pure DataFrame functions) plus thin writers for stores, topics and webhooks."""
