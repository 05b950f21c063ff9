"""riftlens: Spark-native analytics for ranked two-team match data.

The library turns stored ladder pages, match histories and raw match / timeline
JSON documents into player tables and minute-by-minute team state, reports how
gold, kill and objective leads relate to winning across game time and skill
tiers, and trains and applies a win-probability model.  Every step is a lazy
``DataFrame -> DataFrame`` function built from Spark SQL built-ins.
"""

__version__ = "0.1.0"
