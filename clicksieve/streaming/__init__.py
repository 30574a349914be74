"""Streaming jobs that incrementally update warehouse tables.

None of them sets a watermark. Clicks can arrive days late, and a single future-dated click would advance a watermark
past all legitimate traffic. Results are therefore independent of arrival order, batch boundaries and restarts.
"""
