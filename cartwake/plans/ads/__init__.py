"""Batch analyses of the ad-click log, and click-counting logic shared with the streaming jobs."""
