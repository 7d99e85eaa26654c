"""The star schema and its reports, implemented as transformations of the current records."""
