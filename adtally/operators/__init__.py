"""DataFrame transformations used to build the report. They do not read sources or publish output."""
