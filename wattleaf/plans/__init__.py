"""The metering jobs, each a function of DataFrames."""
