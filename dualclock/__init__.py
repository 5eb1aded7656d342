"""dualclock: daily fraud-loss features on Spark for events whose labels arrive late.

A card payment has two clocks: when it happened and when its fraud label became
known. The operators here turn transaction tables into point-in-time daily
features, correct recent totals for labels that have not arrived yet, score and
model the daily series with MLlib, and process camera frames and object
detections in batch or as Structured Streaming jobs.
"""

__version__ = "0.1.0"
