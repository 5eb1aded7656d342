"""End-to-end plans: the daily feature table, the forecast flow and runnable jobs over a table folder."""
