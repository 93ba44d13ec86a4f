"""Metrics for collaboration and its impact.

The input is *authorships*: one row per article, author and institution, with the article's date,
citation count and type. Printed and resolved authorships share a schema, so either can be used.
"""
