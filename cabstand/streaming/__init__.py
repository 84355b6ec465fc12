"""Streaming jobs that update stored results as trip files and feed messages arrive.

Trips can arrive months late and must not be dropped, so no job uses a watermark. Instead, state is
kept small by aggregating by calendar period, or stored in Parquet when every message is needed.
"""
