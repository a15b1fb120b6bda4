"""User behaviour analytics: sessions, navigation, search, market baskets and retention.

Unlike the standard reports, these jobs deduplicate input rows.
"""
