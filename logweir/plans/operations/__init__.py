"""Operational monitoring of the topic, its consumers and their hosts."""
