"""Sources and sinks: typed table loads, the run log, change channels and HTTP landing."""
