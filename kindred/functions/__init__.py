"""Column functions: ids and codes, dates, contact cleaning and export."""
