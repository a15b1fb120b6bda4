"""Readers for the e-commerce source tables and the ad-click topic."""
