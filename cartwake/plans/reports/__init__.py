"""Standard category, session, page and area reports, and their filter conditions."""

DEFAULT_RUN_ID = "adhoc"
PURCHASE_PATH = (1, 2, 3, 4, 5, 6, 7)
