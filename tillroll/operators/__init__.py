"""Generic DataFrame operators with no invoice-specific logic.

All handle data skew: work stays distributed when one key, value or point accounts for a large share of the rows.
"""
