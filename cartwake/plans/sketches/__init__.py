"""Approximate metrics from bounded-size sketches, for when exact computation is too expensive."""
