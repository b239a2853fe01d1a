"""De-identify streaming data with Structured Streaming.

Every job can be stopped at any point and resumed from its checkpoint without losing or duplicating
rows. No job uses a watermark, since late or duplicate rows must be handled regardless of delay.
"""
