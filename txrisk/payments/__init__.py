"""Payment risk analysis: lookups, velocity, travel, behaviour, scoring, alerts and fraud rings.

Functions that take ``payments`` expect one row per ``transaction_id``, as returned by
:func:`txrisk.sources.tables.read_payments`.
"""
