"""Retail analyses implemented as DataFrame transformations.

Parameter names indicate the grain: ``raw`` holds unprocessed invoice lines, ``clean`` holds cleaned lines
(both sales and returns), ``sales`` holds cleaned lines with a non-negative total, ``invoices`` holds net
invoice totals and ``daily`` has one row per trading day.
"""
