"""Column builders: alert rules, dates and message text."""
