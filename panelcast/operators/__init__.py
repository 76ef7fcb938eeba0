"""DataFrame-to-DataFrame operators.

Every operator takes its key columns through ``by`` (court by default), so one
job handles any number of independent panels.
"""
