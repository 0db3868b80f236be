"""Data sources and sinks: source tables, ERP responses, exports and the table store."""
