"""ledgerlake: retail-bank and workforce data jobs on Spark DataFrames."""
