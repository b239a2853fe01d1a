"""DuckDB reference queries for the transfer jobs."""

ALL_PATIENTS = "SELECT * FROM patients"

CLAIMS_WITHOUT_EMPTY_TEXT = """
SELECT * REPLACE (nullif(encounter_id, '') AS encounter_id, nullif(payer, '') AS payer) FROM claims
"""
