"""aerolake: weather and air-quality lakehouse jobs on Spark.

Hourly feed payloads land as bronze tables, roll up into daily and hour-of-day
silver tables, and join into a scored gold table with health alerts, allergy
risk and an outdoor score. Every job is a Spark DataFrame plan.
"""

__version__ = "0.1.0"
