"""Measure the disclosure risk of a table or its de-identified release."""
