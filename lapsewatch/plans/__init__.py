"""End-to-end jobs built from the operators: the alert cycle and intake."""
