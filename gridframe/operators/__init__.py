"""DataFrame operators that process many time series at once.

Operators take the columns that identify a series as `keys`. Hourly tables store their timestamp in
`date`. No operator shuffles an entire series to a single task.
"""
