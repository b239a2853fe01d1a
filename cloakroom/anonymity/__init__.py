"""K-anonymity protections applied on top of the four de-identification rules.

An *equivalence class* is a set of rows with the same values in all *quasi-identifiers*, the
attributes an outsider might know about a person. Null is treated as a regular value in each.
"""
