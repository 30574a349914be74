"""Data sources and sinks: input tables, click logs, the warehouse and exports."""
