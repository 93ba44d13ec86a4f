"""Reports for data curators on gaps in matching and identity resolution.

Nothing in this package affects the refresh output.
"""
