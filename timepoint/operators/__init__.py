"""Core DataFrame-to-DataFrame transformations.

The data may be heavily skewed towards one agency, route, stop or duplicated row, so none of these
is used alone as a window partition key or to collect a group. Only groups with a physical or
calendar bound are assumed to be small: stops per trip, polls per feed per day, editions or days
per agency, and seconds per hour.
"""
