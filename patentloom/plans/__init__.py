"""Table builders and analyses: functions that take DataFrames or a ``Register`` and return a DataFrame."""
